"""Job tests using small synthetic tables and hand-calculated results, including edge cases."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from orderloom.jobs import all_jobs
from orderloom.model import EXTRACT
from tests.example import INVALID_ROWS, VALID_ROWS
from tests.support import assert_same_rows, write_data_folder, make_records

CENT = Decimal("0.01")

SUPPLIERS = make_records(
    "supplier_id supplier_name town country",
    (1, "ash ltd", "Avlo", "Brenia"),
    (2, "Birch", "Avlo", "Brenia"),
    (3, "Cedar", "", "Brenia"),
)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(day_number)


def noon_on_day(day_number: int) -> datetime:
    return datetime(2023, 12, 31, 12, tzinfo=UTC) + timedelta(day_number)


# Supplier 1 has a two-row and a single-row purchase order. Order 5 has no matching supplier.
LEDGER = {
    "suppliers": SUPPLIERS,
    "orders": make_records(
        "order_id supplier_id order_ref order_date order_total_amount order_status",
        (1, 1, "10", day(5), 100, "Open"),
        (2, 1, "10", day(6), 100, None),
        (3, 1, "11", day(40), 50, "Open"),
        (4, 2, "10", day(5), 100, "Closed"),
        (5, 9, "12", day(5), None, None),
        (6, 3, "13", day(5), 30, None),
    ),
    "items": make_records(
        "item_id order_id item_amount", (1, 1, 60), (2, 2, 40), (3, 4, 300), (4, 99, 7)
    ),
    "invoices": make_records(
        "invoice_id order_id invoice_reference invoice_date invoice_status invoice_amount",
        (1, 1, "b", day(31), "Paid", 60),
        (2, 2, "a", day(32), "Pending", 40),
        (3, 3, "a", day(39), "", 50 + CENT),
        (4, 4, "a", day(70), "pending", 300),
        (5, 5, None, None, "Pending", 5),
        (6, 99, "z", day(1), "Pending", 1),
    ),
}


@pytest.fixture
def check(spark, tmp_path_factory):
    """Return a helper that runs a job on the given tables and asserts its full output."""

    def assert_job_output(job_name: str, tables: dict, *expected_rows: tuple) -> None:
        data_dir = write_data_folder(tmp_path_factory.mktemp(job_name), **tables)
        result_df = all_jobs()[job_name](spark, data_dir)
        assert_same_rows(result_df, expected_rows)

    return assert_job_output


def make_one_order_per_supplier(*supplier_ids: int) -> list[dict]:
    return make_records(
        "order_id supplier_id order_date", *((n, n, day(1)) for n in supplier_ids)
    )


def test_order_details_include_all_orders_and_paginate_invoice_references(check):
    references = [f"I{number:03}" for number in range(101)]
    invoices = make_records(
        "invoice_id order_id invoice_reference",
        *((-n, 1, r) for n, r in enumerate(references)),
    )
    order_fields = (10, "05-JAN-2024", "Ash Ltd", "100.00".rjust(15), "Open")
    check(
        "order_details",
        {"suppliers": SUPPLIERS, "orders": LEDGER["orders"][::4], "invoices": invoices},
        (1, 1, *order_fields, "|".join(references[:100])),
        (1, 2, *order_fields, "I100"),
        (5, 1, 12, "05-JAN-2024", None, None, None, "No Invoices"),
    )


def test_orders_nearest_median_include_both_middle_totals(check):
    columns = "order_id supplier_id order_ref order_date order_total_amount"
    orders = [
        (n, 1, "1", day(1), total)
        for n, total in enumerate([1, 10, 10, 13, 20, 90, None])
    ]
    median, distance = Decimal("11.5"), Decimal("1.5")
    tables = {"orders": make_records(columns, *orders)}
    check("order_total_median", tables, (6, 10, 13, median, distance, 3))
    check(
        "orders_nearest_median",
        tables,
        (*orders[1], median, -distance),
        (*orders[2], median, -distance),
        (*orders[3], median, distance),
    )


def test_median_order_is_computed_per_region(check):
    check(
        "median_order_by_region",
        LEDGER,
        ("Avlo", 4, 100, 1, "10", day(5), 100, "ash ltd", "b"),
        (None, 1, 30, 6, "13", day(5), 30, "Cedar", "No Invoices"),
    )


def test_column_max_length_is_inclusive(check):
    suppliers = make_records(
        "supplier_id supplier_name town", (1, "é" * 255, "t" * 100), (2, "", "t" * 101)
    )
    check(
        "validate_columns",
        {"suppliers": suppliers},
        ("po_suppliers", 2, "supplier_name", "missing"),
        ("po_suppliers", 2, "town", "too_long"),
    )


def test_conflict_detection_ignores_nulls(check):
    check(
        "conflicting_order_rows",
        LEDGER,
        (1, "10", 2, True, False, False, day(5), day(6), 100, 100),
    )


def test_duplicate_order_rows_require_matching_child_totals(check):
    orders = make_records(
        "order_id supplier_id order_ref order_date",
        *((n, 1, "7", day(1)) for n in (4, 5, 6)),
    )
    items = make_records(
        "item_id order_id item_amount", (1, 4, 9), (2, 5, 8), (3, 6, 4), (4, 6, 5)
    )
    duplicate = (6, 4, 2, 1, "7", day(1), None, None, None, 9, None)
    check("repeated_order_rows", {"orders": orders, "items": items}, duplicate)


def test_duplicated_order_total_counts_once_as_overstatement(check):
    check(
        "supplier_month_overstatement",
        {"orders": LEDGER["orders"][:3]},
        (1, day(1), 2, 1, 200, 100, 100),
        (1, day(32), 1, 1, 50, 50, 0),
    )


def test_split_orders_are_between_half_limit_and_limit_within_three_days(check):
    day_totals = [
        (1, 5_000),
        (4, 10_000 - CENT),
        (8, 9_000),
        (9, 10_000),
        (9, 5_000 - CENT),
    ]
    orders = (
        (n, 1, str(n), day(number), total)
        for n, (number, total) in enumerate(day_totals)
    )
    tables = {
        "orders": make_records(
            "order_id supplier_id order_ref order_date order_total_amount", *orders
        )
    }
    check("split_purchase_orders", tables, (1, day(1), day(4), 2, 15_000 - CENT))


def test_benford_anomaly_requires_minimum_invoice_count(check):
    invoice_rows = [(1, 900)] * 110 + [(2, 90)] * 109 + [(2, 10 - CENT)]
    invoices = make_records(
        "invoice_id order_id invoice_amount",
        *((n, *row) for n, row in enumerate(invoice_rows)),
    )
    chi_square_per_invoice = 1 / math.log10(10 / 9) - 1
    check(
        "invoice_digit_test",
        {"orders": make_one_order_per_supplier(1, 2), "invoices": invoices},
        (1, 110, round(110 * chi_square_per_invoice, 3), 9, True),
        (2, 109, round(109 * chi_square_per_invoice, 3), 9, False),
    )


def test_suggests_repairs_for_malformed_amounts_but_not_words(check):
    repairs = {
        "3.40E+03": ("3.4003", "3400"),
        "Rs.500": ("0.5", "500"),
        "Zk. 700/-": ("0.7", "700"),
        "-$80": ("80", "-80"),
        "(1,200.50)": ("1200.5", "-1200.5"),
        "€1.234,56": ("1.23456", "1234.56"),
        "12,50 EUR": ("1250", "12.5"),
        "4O5": ("45", "405"),
        "SO0": ("0", "500"),
    }
    raw_amounts = [
        *repairs,
        "SOS",
        "Ill",
        "lol",
        "n/a",
        "7.1.4",
        "1E+99",
        "$80",
        "3,400",
    ]
    extract = make_records(
        "src_seq supplier_name order_ref invoice_amount",
        *((n, "A", "1", text) for n, text in enumerate(raw_amounts)),
    )
    check(
        "suggest_amount_repairs",
        {"extract": extract},
        *(
            (n, "invoice_amount", text, *map(Decimal, amounts), text == "3.40E+03")
            for n, (text, amounts) in enumerate(repairs.items())
        ),
    )


def test_order_accrues_at_each_month_end_until_invoiced(check):
    check(
        "month_end_accruals",
        LEDGER,
        (date(2024, 1, 31), "Avlo", 2, 340, day(5)),
        (date(2024, 2, 29), "Avlo", 1, 300, day(5)),
    )


def test_audit_selects_invoice_whose_running_total_reaches_sampling_point(check):
    amounts = [50_000 - CENT, CENT, -70, 100_000 - CENT, 250_000]
    invoices = make_records("invoice_id invoice_amount", *enumerate(amounts, 1))
    check(
        "sample_invoices_for_audit",
        {"invoices": invoices},
        (2, None, CENT, 50_000, 1),
        (5, None, 250_000, 400_000 - CENT, 3),
    )


def test_duplicate_invoices_are_at_most_seven_days_apart(check):
    invoices = make_records(
        "invoice_id order_id invoice_reference invoice_date invoice_amount",
        (1, 1, "A", day(1), 10),
        (2, 1, "A", day(2), 10),
        (3, 1, "B", day(8), 10),
        (4, 1, "C", day(16), 10),
        (5, 1, "D", day(16), 10 + CENT),
        (6, 2, "E", day(16), 10),
    )
    tables = {"orders": make_one_order_per_supplier(1, 2), "invoices": invoices}
    check("duplicate_invoices", tables, (3, 1, "B", day(8), 10, 2, 1))


def test_follow_up_requires_exact_pending_or_null_status(check):
    expected_row = (
        1,
        "ash ltd",
        None,
        None,
        1,
        40,
        1,
        50 + CENT,
        day(32),
        None,
        "To follow up",
    )
    check("follow_up_worklist", LEDGER, expected_row)
    check(
        "action_status_by_region",
        LEDGER,
        ("Avlo", "2024-01", 1, 0, 2, 40, None, 360),
        ("Avlo", "2024-02", 0, 1, 0, None, 50 + CENT, None),
        (None, "2024-01", 0, 1, 0, None, None, None),
    )


def test_aging_bucket_upper_bounds_are_inclusive(check):
    dates = [
        None,
        *(
            date(2024, 11, 30) - timedelta(age)
            for age in (-1, 0, 30, 31, 60, 61, 90, 91)
        ),
    ]
    columns = "invoice_id order_id invoice_date invoice_status invoice_amount"
    invoices = make_records(
        columns, *((n, 1, dt, "Pending", 5) for n, dt in enumerate(dates))
    )
    buckets = [
        ("undated", 1, None),
        ("future", 1, -1),
        ("0-30", 2, 30),
        ("31-60", 2, 60),
    ]
    buckets += [("61-90", 2, 90), ("91+", 1, 91)]
    check(
        "pending_invoice_aging",
        {
            "suppliers": SUPPLIERS,
            "orders": make_one_order_per_supplier(1),
            "invoices": invoices,
        },
        *(
            ("Avlo", None, label, count, 1, 5 * count, max_age)
            for label, count, max_age in buckets
        ),
    )


def test_invoice_lag_quantiles_use_nearest_rank(check):
    lags = [-2, 0, 1, 2, 3, 4, 5, 6, 7, 8, 76]
    invoices = make_records(
        "invoice_id order_id invoice_date", *((lag, 1, day(1 + lag)) for lag in lags)
    )
    tables = {"orders": make_one_order_per_supplier(1), "invoices": invoices}
    check("invoice_lag_by_supplier", tables, (1, 11, 1, 10.0, 4, 8, 76))


def test_tied_purchase_orders_have_same_rank(check):
    check(
        "purchase_order_summary",
        LEDGER,
        (1, "10", "Avlo", 1, 2, day(5), 100, "a|b", 100, "To follow up"),
        (2, "10", "Avlo", 1, 1, day(5), 100, "a", 300, "No Action"),
        (1, "11", "Avlo", 3, 1, day(40), 50, "a", 50 + CENT, "To verify"),
        (3, "13", None, 1, 1, day(5), 30, "No Invoices", None, "To verify"),
    )


def test_reconciliation_flags_one_cent_overbilling(check):
    check(
        "reconcile_purchase_orders",
        LEDGER,
        (1, "10", 100, 100, 100, 0, 0, "matched"),
        (1, "11", 50, None, 50 + CENT, None, CENT, "over"),
        (2, "10", 100, 300, 300, 200, 200, "over"),
        (9, "12", None, None, 5, None, None, "no_total"),
        (3, "13", 30, None, None, None, None, "uninvoiced"),
    )


def test_shared_invoice_reference_groups_orders_only_within_supplier(check):
    check(
        "settlement_groups",
        LEDGER,
        (1, "10", 1, 2, 150, 150 + CENT),
        (1, "11", 1, 2, 150, 150 + CENT),
        (2, "10", 4, 1, 100, 300),
        (9, "12", 5, 1, None, 5),
        (3, "13", 6, 1, 30, None),
    )


def test_exactly_ten_times_the_median_is_an_outlier(check):
    totals = [10, 10 + CENT, 100, 1_000 - CENT, 1_000, 0, -5]
    orders = make_records(
        "order_id supplier_id order_total_amount",
        *((n, 1, t) for n, t in enumerate(totals)),
    )
    check(
        "order_total_outliers",
        {"orders": orders},
        (0, 1, 10, 5, 100, "low"),
        (4, 1, 1_000, 5, 100, "high"),
    )


def test_abc_class_cumulative_share_thresholds_are_inclusive(check):
    items = make_records(
        "item_id order_id item_amount",
        (1, 1, 15),
        (2, 2, 40),
        (3, 3, 40),
        (4, 4, 5),
        (5, 4, -9),
    )
    check(
        "supplier_spend_concentration",
        {"orders": make_one_order_per_supplier(1, 2, 3, 4), "items": items},
        (2, 40, 1, 40, 0.4, "A"),
        (3, 40, 2, 80, 0.8, "A"),
        (1, 15, 3, 95, 0.95, "B"),
        (4, 5, 4, 100, 1.0, "C"),
    )


def test_spend_share_denominator_includes_suppliers_outside_top_five(check):
    ids = range(1, 7)
    tables = {
        "suppliers": make_records(
            "supplier_id supplier_name town", *((n, "Same", "Avlo") for n in ids)
        ),
        "orders": make_one_order_per_supplier(*ids),
        "items": make_records(
            "item_id order_id item_amount", *((n, n, 50 if n == 6 else 10) for n in ids)
        ),
    }
    check(
        "top_suppliers_by_region",
        tables,
        ("Avlo", 2024, 1, 6, "Same", 50, 0.5),
        *(("Avlo", 2024, n + 1, n, "Same", 10, 0.1) for n in range(1, 5)),
    )


def test_rollup_does_not_double_count_suppliers_or_child_rows(check):
    check(
        "spend_rollup",
        LEDGER,
        ("month", "Brenia", "Avlo", "2024-01", 3, 2, 2, 400, 400),
        ("month", "Brenia", "Avlo", "2024-02", 1, 1, 1, None, 50 + CENT),
        ("month", "Brenia", None, "2024-01", 1, 1, 1, None, None),
        ("town", "Brenia", "Avlo", None, 4, 2, 3, 400, 450 + CENT),
        ("town", "Brenia", None, None, 1, 1, 1, None, None),
        ("country", "Brenia", None, None, 5, 3, 4, 400, 450 + CENT),
        ("all", None, None, None, 5, 3, 4, 400, 450 + CENT),
    )


def test_identity_keys_continue_from_each_table_max_without_gaps(check):
    existing_tables = {
        "suppliers": make_records("supplier_id supplier_name", (40, "Zed")),
        "orders": make_one_order_per_supplier(70),
    }
    check(
        "assign_identity_keys",
        {"extract": VALID_ROWS[:2] + VALID_ROWS[5:] + INVALID_ROWS, **existing_tables},
        (1, 41, 71, None, None),
        (2, 41, 72, 1, 1),
        (6, 42, 73, None, 2),
        (7, 40, 74, 2, None),
    )


def test_one_invalid_row_aborts_its_batch(check):
    new_supplier_row = {
        **VALID_ROWS[1],
        "src_seq": 0,
        "batch_id": 2,
        "supplier_name": "New",
    }
    check(
        "migrate_orders_all_or_nothing",
        {"extract": [*VALID_ROWS, new_supplier_row, INVALID_ROWS[1]]},
        (1, "committed", 7, 0, None, 3, 7, 5, 5),
        (2, "aborted", 2, 1, 9, 0, 0, 0, 0),
    )


def test_control_totals_report_dropped_rows_and_amounts(check):
    rejected_row = {**INVALID_ROWS[0], "invoice_amount": "12"}
    check(
        "reconcile_load_totals",
        {"extract": [*VALID_ROWS, rejected_row]},
        (1, 7, 7, 0, Decimal("39800.505"), 0, Decimal("10310.5"), 17_000, 300, 0),
        (2, 1, 0, 1, 0, 10_000, 0, 0, 0, 12),
    )


def test_streaming_load_aggregates_by_supplier(check):
    check(
        "stream_load_deliveries",
        {
            "extract": VALID_ROWS + INVALID_ROWS,
            "suppliers": make_records("supplier_id supplier_name", (1, "Zed")),
        },
        ("ACME CO.LTD", True, "Contact A", "Northton", 4, 3, 3, 30_000, 10_010, 10_000),
        (
            "o'neil-sons",
            True,
            "Contact B",
            "Easton",
            2,
            1,
            2,
            Decimal("9500.505"),
            Decimal("0.5"),
            7_000,
        ),
        ("Zed", False, None, None, 1, 1, 0, 300, 300, None),
    )


def test_compares_latest_extract_row_with_latest_stored_row(check):
    extract = make_records(
        "src_seq supplier_name order_ref order_date order_total_amount order_status",
        (1, "ash ltd", "PO010", "05-01-2024", "100", "Open"),
        (2, "ash ltd", "10", "06-01-2024", "100.00", ""),
        (3, "ash ltd", "PO011", "09-02-2024", "50", "open"),
        (4, "Ash ltd", "PO011", "09-02-2024", "50", "Open"),
    )
    check(
        "compare_extract_with_stored",
        LEDGER | {"extract": extract},
        ("ash ltd", "10", "same", day(6), 100, None, 2, day(6), 100, None),
        ("ash ltd", "11", "changed", day(40), 50, "open", 3, day(40), 50, "Open"),
        ("Ash ltd", "11", "new", day(40), 50, "Open", None, None, None, None),
    )


def test_reverting_to_previous_contact_creates_new_version(check):
    extract = make_records(
        "src_seq supplier_name recorded_at supp_contact_name",
        (1, "Ash", noon_on_day(1), "Kim"),
        (2, "Ash", noon_on_day(2), ""),
        (3, "Ash", noon_on_day(4), "Kim"),
        (4, "Ash", noon_on_day(3), "Sam"),
        (5, "Ash", None, "Lee"),
    )
    check(
        "supplier_contact_history",
        {"extract": extract},
        ("Ash", 1, noon_on_day(1), noon_on_day(3), "Kim", None, None, None, 2),
        ("Ash", 2, noon_on_day(3), noon_on_day(4), "Sam", None, None, None, 1),
        ("Ash", 3, noon_on_day(4), None, "Kim", None, None, None, 1),
    )


def test_similar_names_have_edit_distance_at_most_two(check):
    names = [
        "Northton Ltd",
        "NORTHTON, LTD.",
        "Norhtton Ltd",
        "Northton Inc",
        "--",
        "...",
    ]
    check(
        "similar_supplier_names",
        {"suppliers": make_records("supplier_id supplier_name", *enumerate(names))},
        *(
            (a, b, names[a], names[b], distance)
            for a, b, distance in [(0, 1, 0), (0, 2, 2), (1, 2, 2)]
        ),
    )


def test_invoice_matching_deadline_is_inclusive(check):
    after_deadline = noon_on_day(31) + timedelta(microseconds=1)
    extract = make_records(
        "src_seq supplier_name order_ref recorded_at invoice_reference",
        (1, "Ash", "PO1", noon_on_day(1), None),
        (2, "Ash", "PO2", noon_on_day(1), None),
        (3, "Ash", "PO3", noon_on_day(2), None),
        (4, "Ash", "PO1", noon_on_day(31), "I"),
        (5, "Ash", "PO2", after_deadline, "I"),
    )
    check(
        "stream_orders_awaiting_invoice",
        {"extract": extract},
        (1, "Ash", 1, noon_on_day(1), noon_on_day(31), "invoiced"),
        (2, "Ash", 2, noon_on_day(1), None, "overdue"),
        (3, "Ash", 3, noon_on_day(2), None, "waiting"),
    )


def test_redelivered_rows_do_not_duplicate_items_or_invoices(check):
    extract = make_records(
        """src_seq recorded_at order_ref order_total_amount order_status order_line_amount
        invoice_reference invoice_amount""",
        (1, noon_on_day(1), "PO07", "90", "Open", None, None, None),
        (2, noon_on_day(2), "PO07-1", None, None, "45", "I", "45"),
        (3, noon_on_day(2), "PO07-2", None, None, "45", "I", "45"),
        (4, noon_on_day(3), "PO07-2", "n/a", "Closed", "45.00", "I", None),
        (5, None, "PO07", "10", "Void", None, None, None),
        (6, noon_on_day(1), "PO-71", None, None, None, None, None),
    )
    check(
        "assemble_purchase_orders",
        {
            "extract": [
                row | {"supplier_name": "Ash", "order_date": "1-1-2024"}
                for row in extract
            ]
        },
        ("Ash", 7, day(1), 90, "Closed", 2, 90, 2, 45, 5),
        ("Ash", 71, day(1), None, None, 0, None, 0, None, 1),
    )


def test_profile_distinguishes_null_from_empty_and_breaks_ties_by_code_point(check):
    names = [None, "", " ", "b", "b", "B", "B", "é🙂é"]
    check(
        "profile_extract_columns",
        {"extract": make_records("src_seq supplier_name", *enumerate(names))},
        ("supplier_name", 1, 1, 6, 4, 3, "B", 2),
        *(
            (c, 8, 0, 0, 0, None, None, 0)
            for c in EXTRACT.text_columns
            if c != "supplier_name"
        ),
    )


def test_misparsed_amount_reports_first_matching_reason(check):
    misparsed = [
        ("-4O5", 45, "sign"),
        ("(80)", 80, "sign"),
        ("Rs.5O", Decimal("0.5"), "stray_dot"),
        ("3E2,5", 325, "letter"),
        ("1.234,567", Decimal("1.234567"), "decimal_comma"),
        ("12,50", 1250, "decimal_comma"),
    ]
    raw_amounts = [
        *(text for text, _, _ in misparsed),
        "1,250",
        "80-",
        "Zk 5",
        "-1.2.3",
        "n/a",
        "",
    ]
    check(
        "amount_cleaning_losses",
        {"extract": make_records("src_seq invoice_amount", *enumerate(raw_amounts))},
        *((src_seq, "invoice_amount", *loss) for src_seq, loss in enumerate(misparsed)),
    )


def test_collision_requires_distinct_references_with_same_parsed_number(check):
    rows = [
        ("PO001-1", "Ash"),
        ("PO011", "Birch"),
        ("PO011", "Birch"),
        ("po7", "Ash"),
        ("PO7", ""),
        ("PO8", "Ash"),
        ("PO8", "Birch"),
        *(
            (reference, "Ash")
            for reference in ("TBA", "none", "9" * 20, "PO" + "9" * 20)
        ),
    ]
    check(
        "order_ref_collisions",
        {"extract": make_records("order_ref supplier_name", *rows)},
        (11, 2, "PO001-1|PO011", 3, 2, True),
        (7, 2, "PO7|po7", 2, 1, False),
    )


def test_month_grid_zero_fills_missing_months_through_august(check):
    orders = make_records(
        "order_id supplier_id order_date order_total_amount",
        (1, 1, day(0), 999),
        (2, 1, day(1), 100),
        (3, 1, day(31), None),
        (4, 1, date(2024, 8, 31), 30),
        (5, 1, date(2024, 9, 1), 999),
        (6, 9, day(1), 999),
    )
    check(
        "supplier_month_grid",
        {"suppliers": SUPPLIERS[:2], "orders": orders},
        (1, date(2024, 1, 1), "ash ltd", 2, 100, 100, None),
        (1, date(2024, 2, 1), "ash ltd", 0, 0, 100, -100),
        *((1, date(2024, month, 1), "ash ltd", 0, 0, 100, 0) for month in range(3, 8)),
        (1, date(2024, 8, 1), "ash ltd", 1, 30, 130, 30),
        (2, date(2024, 1, 1), "Birch", 0, 0, 0, None),
        *((2, date(2024, month, 1), "Birch", 0, 0, 0, 0) for month in range(2, 9)),
    )


def test_directory_matches_short_phone_number_inside_long_one(check):
    suppliers = make_records(
        "supplier_id supplier_name contact_number",
        (1, "o'neil-SMITH ltd", "555-0101, 5550-0102"),
        (2, "Birch", "5555-0103"),
        (3, "", "none"),
    )
    check(
        "supplier_directory",
        {"suppliers": suppliers},
        (1, "O'Neil-Smith Ltd", "555-0101", "5550-0102"),
        (2, "Birch", "555-0103", "5555-0103"),
        (3, None, "N/A", "N/A"),
    )


def test_streaming_monthly_totals_require_name_and_date_but_not_amount(check):
    extract = make_records(
        "src_seq supplier_name order_date order_total_amount",
        (1, "Ash", "31-01-2024", "1,000"),
        (2, "Ash", "2024-01-05", "-5"),
        (3, "Ash", "01-FEB-2024", "n/a"),
        (4, "ASH", "05-01-2024", "7"),
        (5, "Ash", "30-02-2024", "999"),
        (6, "", "05-01-2024", "999"),
    )
    check(
        "stream_supplier_month_totals",
        {"extract": extract},
        (day(1), "Ash", 2, 1005, day(31)),
        (day(32), "Ash", 1, None, day(32)),
        (day(1), "ASH", 1, 7, day(5)),
    )


def test_streaming_conversion_failures_count_non_empty_values_per_utc_day(check):
    midnight = noon_on_day(2) - timedelta(hours=12)
    extract = make_records(
        "src_seq recorded_at order_ref order_date",
        (1, midnight, "PO1", " "),
        (2, noon_on_day(2), "TBA", ""),
        (3, None, "TBA", "never"),
    )
    null_columns = (
        "order_total_amount",
        "order_line_amount",
        "invoice_date",
        "invoice_amount",
    )
    check(
        "stream_conversion_failures",
        {"extract": extract},
        (day(2), "order_ref", 2, 2, 1, 0.5),
        (day(2), "order_date", 2, 1, 1, 1.0),
        *((day(2), column, 2, 0, 0, None) for column in null_columns),
    )


def test_streaming_order_line_falls_in_four_sliding_windows_starting_on_mondays(check):
    monday = noon_on_day(29) - timedelta(hours=12)
    extract = make_records(
        "src_seq recorded_at supplier_name order_line_amount",
        (1, monday - timedelta(microseconds=1), "ash ltd", "10"),
        (2, monday, "Birch", "5"),
        (3, monday, "Cedar", "1"),
        (4, monday, "unknown", "2"),
        (5, monday, "Birch", "n/a"),
        (6, None, "Birch", "999"),
    )
    check(
        "stream_region_spend",
        {"suppliers": SUPPLIERS, "extract": extract},
        (day(1), "Avlo", 1, 10, 10),
        *((day(start), "Avlo", 2, 15, 10) for start in (8, 15, 22)),
        (day(29), "Avlo", 1, 5, 5),
        *((day(start), None, 2, 3, 2) for start in (8, 15, 22, 29)),
    )


def test_streaming_extract_deduplicates_on_event_time_and_text_columns(spark, tmp_path):
    extract = make_records(
        "src_seq batch_id recorded_at order_ref order_status",
        (1, 1, noon_on_day(1), "PO1", None),
        (2, 2, noon_on_day(1), "PO1", ""),
        (3, 2, noon_on_day(1), None, "PO1"),
        (4, 2, noon_on_day(2), "PO1", None),
        (5, 2, None, "PO1", " "),
        (6, 3, None, "PO1", " "),
    )
    deduplicated_df = all_jobs()["stream_deduplicate_extract"](
        spark, write_data_folder(tmp_path, extract=extract)
    )
    assert_same_rows(
        deduplicated_df.select("recorded_at", "order_ref", "order_status"),
        [
            (noon_on_day(1), "PO1", None),
            (noon_on_day(1), None, "PO1"),
            (noon_on_day(2), "PO1", None),
            (None, "PO1", " "),
        ],
    )
