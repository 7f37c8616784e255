"""Small tables of edge-case values, skewed so that one hot key holds about a third of the rows.

All names, addresses and malformed strings are synthetic test data.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from orderloom.model import EXTRACT

BLANK_VALUES = [None, "", " "]

TEXTS = [
    *BLANK_VALUES,
    "Oak planks",
    "oak planks ",
    'Brass pipes, 3/4" size',
    '"quoted"',
    '""',
    "ends in \\",
    'slash \\" quote',
    "two\nlines",
    "two\r\nlines\r",
    "\n",
    "\ttabbed ",
    "#hash",
    "nul\x00inside",
    "﻿marked",
    "a|b",
    "null",
    "Ａ wide",
    "\U0001f4e6 crate",
]

NAMES = [
    "Avlo Ltd",
    "AVLO LTD",
    " avlo-ltd.",
    "Avol Ltd",
    "Avlon Ltda",
    "Brenia & Co",
    "Brenia & Co ",
    "Brénia & Co",
    "d'avlo-éren 3MAX_co.ltd",
    "ÉCOLE \U0001f4e6 SUPPLY",
    "ÉCOLE \U0001f4e7 SUPPLY",
    "Завод Север",
    "Завод Сервер",
    "A",
    "BC",
    "...",
    "line\nbreak ltd",
    "N" * 255,
    "N" * 256,
    " ",
    "",
]

TOWNS = [*BLANK_VALUES, "Avlo", "avlo", "Île Bren", "Ａ", "\U0001f4e6"]

ADDRESSES = [
    *BLANK_VALUES,
    "12-A, Main Road, -, Northton, Freedonia",
    "7,,Quay,Shed 2,Avlo,Brenia",
    ",,a,b,c,,d,,e,f",
    "-,-,-, ,X",
    "Dock 4, Harbour",
    " a\n, b,c\t , d\n, e\r",
    "a,b,c," + "\U0001f4e6" * 100 + ",e",
    "a,b,c," + "t" * 101 + "," + "c" * 101,
    "a,b," + "s" * 499 + ",d,e",
]

PHONES = [
    *BLANK_VALUES,
    "212-3456, 5712-9876",
    "5712-3456",
    "571 234 56",
    "000-0000",
    "12-34",
    "9" * 51,
]
EMAILS = [
    *BLANK_VALUES,
    "a@avlo.example",
    " A@AVLO.EXAMPLE",
    "É@x.example",
    "é@x.example",
    "n/a",
]
STATUSES = [
    *BLANK_VALUES,
    "Pending",
    "Pending",
    "Paid",
    "Paid",
    "Paid",
    "pending",
    "Pending ",
    "Void",
]
REASONS = [*BLANK_VALUES, "Price query", "price query", "Ａ", "\U0001f4e6"]

ORDER_REFS = [
    *BLANK_VALUES,
    "PO",
    "po 4-2",
    "PO000042",
    "PO42\n",
    "PO４２",
    "0",
    "0" * 40 + "7",
    "9223372036854775807",
    "9223372036854775808",
]

AMOUNT_TEXTS = [
    *BLANK_VALUES,
    *"0 -0 +5 5. .5 . - 1.2.3 n/a t.b.c. 2.675 -2.675 -0.004 -0.005 1e3 1E+2 1e-2 5e-3".split(),
    *"1e e5 1e400 -1e400 0e400 1e-400 1e99999999999 1e-99999999999 1d 1f 0x10 NaN Infinity".split(),
    *"999999999.994 999999999.995 -999999999.995 0.0000005 0.00000049 1_000 4O5 (80) 80-".split(),
    *"3,410.75 1.234,56 12,5 12,345 123456789012345678.123456 999999999999999999.9999995".split(),
    "Zk 3,410.75",
    "Zk. 700",
    " 12.5 ",
    "\t12.5",
    "12,5\n",
    "12\n",
    "１２",
    "0" * 60 + "1.5",
    "0.00" + "4" + "9" * 60,
    "9" * 60,
]

DATE_TEXTS = [
    *BLANK_VALUES,
    *"06-07-2024 6/7/2024 06-jul-2024 06-JUL-2024 2024-07-06 2024-JUL-06 2024.7.6 06072024".split(),
    *"06JUL2024 06jul2024 20240706 20121213 01022024 29-02-2024 29-02-2023 31-02-2024".split(),
    *"07-13-2024 06-07-24 soon 2024-07 0000-01-01 01-01-0000 01010000 00000101 01-01-0001".split(),
    *"10-10-1582 31-12-9999 -06-07-2024 06-07-2024. 6JUL2024 06JULY2024 06-SEPT-2024".split(),
    *"006-07-2024 06-007-2024 06-07-02024 06-ABC-2024 00-07-2024 2024-00-10 06-MAYMAY-2024".split(),
    "6 July 2024",
    "2024 september 6",
    " 06-07-2024 ",
    " 20240706 ",
    "06-07-2024\n",
    "\t06-07-2024",
    "06é07\U0001f4e62024",
    "06\n07\n2024",
    "06-07-2024 10:00",
    "０6-07-2024",
]

AMOUNTS = [
    None,
    *map(
        Decimal,
        "0 0.000001 -0.004 0.005 -250 999999999.995 50000 100000 250000".split(),
    ),
    *map(Decimal, "123456789012345678.123456 123456789012345678.123457".split()),
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(self, hot_value, typical_value, edge_cases):
        """Return the hot value a third of the time, otherwise the typical value or an edge case."""
        return self.random.choices(
            [hot_value, typical_value, self.random.choice(edge_cases)], [3, 4, 2]
        )[0]

    def ids(self, count: int) -> list[int]:
        """Generate unique ids across the 64-bit range, in random order."""
        ids = {-(2**63), 2**63 - 10_000, *range(-2, count // 2)}
        while len(ids) < count:
            ids.add(self.random.randrange(-(2**63), 2**62))
        return self.random.sample(sorted(ids), count)

    def day(self) -> date:
        return date(2022, 11, 1) + timedelta(self.random.randrange(820))

    def amount(self) -> Decimal | None:
        return self.pick(
            Decimal("100.10"), Decimal(self.random.randrange(10**7)) / 1000, AMOUNTS
        )

    def supplier(self, supplier_id: int) -> dict:
        choice = self.random.choice
        n = self.random.randrange(400)
        return {
            "supplier_id": supplier_id,
            "supplier_name": self.pick("Twin Ltd", f"Firm {n}", NAMES),
            "contact_name": choice(TEXTS),
            "address": choice(ADDRESSES),
            "town": self.pick("Hotton", f"Town {n % 5}", TOWNS),
            "country": choice([*BLANK_VALUES, "Brenia", "Freedonia"]),
            "contact_number": self.pick(None, f"555-{n % 90:04}", PHONES),
            "email": self.pick(
                None, f"{self.random.randrange(90)}@firm.example", EMAILS
            ),
        }

    def order(self, order_id: int, supplier_ids: list[int]) -> dict:
        choice = self.random.choice
        boundary_dates = [
            date(2024, 1, 1),
            date(2024, 8, 31),
            date(2024, 9, 1),
            date(2023, 12, 31),
        ]
        return {
            "order_id": order_id,
            "supplier_id": self.pick(
                supplier_ids[0],
                choice(supplier_ids),
                [*supplier_ids[:9], 2**63 - 9_999],
            ),
            "order_ref": self.pick(
                "42", str(self.random.randrange(150)), ORDER_REFS[1:]
            ),
            "order_date": self.pick(
                date(2024, 3, 9), self.day(), [*boundary_dates, date(987, 6, 5)]
            ),
            "order_total_amount": self.amount(),
            "order_description": choice([*TEXTS, "d" * 501]),
            "order_status": choice(
                [*BLANK_VALUES, "Closed", "Closed", "Closed", "closed", "Open"]
            ),
        }

    def parent(self, order_ids: list[int]) -> int:
        return self.pick(
            order_ids[0],
            self.random.choice(order_ids),
            [*order_ids[:30], 2**63 - 9_998],
        )

    def item(self, item_id: int, order_ids: list[int]) -> dict:
        return {
            "item_id": item_id,
            "order_id": self.parent(order_ids),
            "item_description": self.random.choice(TEXTS),
            "item_amount": self.amount(),
        }

    def invoice(self, invoice_id: int, order_ids: list[int]) -> dict:
        choice = self.random.choice
        nearby_dates = [date(2024, 3, 9) + timedelta(days) for days in range(-9, 10)]
        aging_boundaries = [
            date(2024, 11, 30) - timedelta(days)
            for days in (-1, 0, 30, 31, 60, 61, 90, 91)
        ]
        return {
            "invoice_id": invoice_id,
            "order_id": self.parent(order_ids),
            "invoice_reference": self.pick(
                "TBA", f"I{self.random.randrange(200)}", TEXTS
            ),
            "invoice_date": self.pick(
                choice(nearby_dates),
                self.day(),
                [None, None, *aging_boundaries, *nearby_dates[9:10] * 9],
            ),
            "invoice_status": choice(STATUSES),
            "invoice_hold_reason": choice(REASONS),
            "invoice_amount": self.amount(),
            "invoice_description": choice(TEXTS),
        }

    def extract_text(self) -> dict:
        choice = self.random.choice
        n = self.random.randrange(400)

        def pick_amount_text() -> str | None:
            return self.pick(
                "100.10", f"{self.random.randrange(10**7) / 100:,.2f}", AMOUNT_TEXTS
            )

        def pick_date_text() -> str | None:
            formatted = (
                self.day()
                .strftime(choice(["%d-%m-%Y", "%d-%b-%Y", "%Y-%m-%d"]))
                .upper()
            )
            return self.pick("09-03-2024", formatted, DATE_TEXTS)

        return {
            "order_ref": self.pick(
                "PO42", f"PO{self.random.randrange(150)}", ORDER_REFS
            ),
            "order_date": pick_date_text(),
            "supplier_name": self.pick(
                "Hot Ltd", f"Firm {n}", [None, "Twin Ltd", *NAMES]
            ),
            "supp_contact_name": self.pick("Kim", None, [*TEXTS, "c" * 256]),
            "supp_address": self.pick(ADDRESSES[3], None, ADDRESSES),
            "supp_contact_number": self.pick(PHONES[3], None, PHONES),
            "supp_email": self.pick(EMAILS[3], None, [*EMAILS, "e" * 256]),
            "order_total_amount": pick_amount_text(),
            "order_description": self.pick(
                "Oak planks", None, [*TEXTS, "d" * 500, "d" * 5_000]
            ),
            "order_status": self.pick(
                "Closed", "Open", [*BLANK_VALUES * 4, "s" * 100, "s" * 101]
            ),
            "order_line_amount": pick_amount_text(),
            "invoice_reference": self.pick(
                None, choice(["TBA", f"I{n}"]), [*TEXTS, "r" * 101]
            ),
            "invoice_date": pick_date_text(),
            "invoice_status": choice([*STATUSES * 4, "s" * 101]),
            "invoice_hold_reason": choice([*REASONS * 6, "h" * 256]),
            "invoice_amount": pick_amount_text(),
            "invoice_description": choice([*TEXTS * 2, "d" * 501]),
        }

    def extract(self, count: int) -> list[dict]:
        monday = datetime(2024, 3, 11, tzinfo=UTC)
        boundary_times = [
            None,
            monday - timedelta(microseconds=1),
            monday - timedelta(hours=720),
            monday - timedelta(hours=720, microseconds=1),
            datetime(2024, 1, 1, tzinfo=UTC),
            datetime(2023, 12, 31, 23, 59, 59, tzinfo=UTC),
            datetime(2024, 12, 1, tzinfo=UTC),
            datetime(1969, 12, 28, 23, 59, 59, 500, tzinfo=UTC),
        ]
        rows: list[dict] = []
        for src_seq in self.ids(count):
            timestamp = monday + timedelta(
                seconds=self.random.randrange(-9 * 10**6, 25 * 10**6)
            )
            row = {
                "recorded_at": self.pick(monday, timestamp, boundary_times),
                **self.extract_text(),
            }
            if rows and self.random.random() < 0.15:
                row = self.random.choice([rows[0], self.random.choice(rows)])
            batch_id = self.pick(
                1, self.random.randrange(count // 3), [-5, 2**63 - 100]
            )
            rows.append({**row, "src_seq": src_seq, "batch_id": batch_id})
        return rows

    def line(self) -> str:
        def format_csv_field(value: str | None) -> str:
            omit_quotes = (
                not set(value or "") & set('",') and self.random.random() < 0.7
            )
            return (
                (value or "")
                if omit_quotes
                else '"' + (value or "").replace('"', '""') + '"'
            )

        record = ",".join(map(format_csv_field, self.extract_text().values()))
        header = ",".join(map(format_csv_field, EXTRACT.text_columns))
        malformed = [
            record[:-9],
            record + ",",
            record.replace('"', ""),
            f' {record}"',
            header.upper(),
        ]
        return self.pick(
            record, record, ["", " ", header, "," * 16, "END 12", *malformed]
        )

    def file_lines(self, count: int) -> list[dict]:
        file_names = [
            "big.csv",
            "big.csv",
            "Z.csv",
            "a.csv",
            "Ａ.csv",
            "\U0001f4e6.csv",
        ]
        lines = [
            {
                "file_name": self.random.choice(file_names),
                "line_no": line_no,
                "line": self.line(),
            }
            for line_no in range(count, 0, -1)
        ]
        return [
            *lines,
            *lines[::7],
            {"file_name": "blank.csv", "line_no": 1, "line": ""},
        ]


def generate_edge_case_tables(
    seed: int = 1, size: int = 1_500
) -> dict[str, list[dict]]:
    """Generate rows for all six tables, in the format that ``write_data_folder`` expects."""
    generator = _EdgeCaseGenerator(seed)
    supplier_ids = generator.ids(size // 10)
    order_ids = generator.ids(size)
    suppliers = [generator.supplier(supplier_id) for supplier_id in supplier_ids]
    suppliers[0]["supplier_name"] = "Hot Ltd"
    return {
        "suppliers": suppliers,
        "orders": [generator.order(order_id, supplier_ids) for order_id in order_ids],
        "items": [
            generator.item(item_id, order_ids) for item_id in generator.ids(size)
        ],
        "invoices": [
            generator.invoice(invoice_id, order_ids)
            for invoice_id in generator.ids(size)
        ],
        "extract": generator.extract(2 * size),
        "file_lines": generator.file_lines(size // 3),
    }
