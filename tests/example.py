"""A synthetic seven-row extract whose expected results were calculated by hand."""

from __future__ import annotations

_ACME = (
    "ACME CO.LTD",
    "Contact A",
    "12-A, Main Road, -, Northton, Freedonia",
    "212-3456, 5712-9876",
)
_ACME_NEW_ADDRESS = (
    "ACME CO.LTD",
    "Contact X",
    "1, New Road, Annex, Southton, Freedonia",
    "999-0000",
)
_ONEIL = ("o'neil-sons", "Contact B", "5,,Hill St,Unit 2,Easton,Freedonia", "5712-3456")
_ZED = ("Zed", None, "Dock 4, Harbour", "212 3456")

_COLUMNS = """
    supplier_name supp_contact_name supp_address supp_contact_number order_ref order_date
    order_total_amount order_status order_line_amount invoice_reference invoice_status
    invoice_amount
""".split()

_ROWS = [
    (*_ACME, "PO001", "06-07-2024", "10,000", "Open", None, None, None, None),
    (
        *_ACME_NEW_ADDRESS,
        "PO001",
        "06-JUL-2024",
        "10,000",
        "Open",
        "6,000",
        "INV1",
        "Paid",
        "6,000",
    ),
    (
        *_ACME,
        "PO001",
        "2024-07-06",
        "10000",
        "Open",
        "4,000",
        "INV1",
        "Pending",
        "4,000",
    ),
    (*_ACME, "PO001-1", "31-08-2024", None, "Open", "1O0", "INV2", None, "n/a"),
    (
        *_ONEIL,
        "PO011",
        "01-01-2024",
        "-2,500.505",
        "Closed",
        "Rs. 500",
        "INV3",
        "pending",
        "1.2.3",
    ),
    (*_ONEIL, "PO012", "01-09-2024", "7000", "Closed", "", "INV4", "Paid", "7000"),
    (*_ZED, "PO013", "15-05-2024", "300", "Open", "300", None, "Paid", "300"),
]

VALID_ROWS = [
    {"src_seq": src_seq, "batch_id": 1, **dict(zip(_COLUMNS, row))}
    for src_seq, row in enumerate(_ROWS, 1)
]

INVALID_ROWS = [
    {**VALID_ROWS[0], "src_seq": 8, "batch_id": 2, "order_ref": "PO"},
    {**VALID_ROWS[0], "src_seq": 9, "batch_id": 2, "order_date": "soon"},
    {
        **VALID_ROWS[0],
        "src_seq": 10,
        "batch_id": 2,
        "supplier_name": "",
        "order_date": None,
    },
    {**VALID_ROWS[0], "src_seq": 11, "batch_id": 2, "supplier_name": "n" * 256},
]
