"""Tests for the contents, row order and text output of the three reports on example data."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from orderloom.model import INVOICES, ORDERS, SUPPLIERS
from orderloom.plans.loading.load import LINEAGE
from orderloom.plans.loading.migrations import migrate_orders
from orderloom.plans.reports.full_run import load_and_report
from orderloom.plans.reports.median_order import median_order_details
from orderloom.plans.reports.order_summary import order_summary_report
from orderloom.plans.reports.printing import (
    print_median_order,
    print_order_summary,
    print_supplier_summary,
)
from orderloom.plans.reports.supplier_summary import supplier_monthly_summary
from orderloom.sources.store import Store
from tests.example import VALID_ROWS
from tests.support import (
    assert_matches_sql,
    write_data_folder,
    expected_result,
    collect_tuples,
)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("example")
    migrate_orders(
        spark, write_data_folder(data_dir, extract=VALID_ROWS), str(data_dir / "store")
    )
    return str(data_dir / "store")


def normalize_report_rows(report_df) -> list[str]:
    return [
        " ".join(";".join(str(v).strip() for v in row).split())
        for row in collect_tuples(report_df)
    ]


def read_part_files(report_dir: Path) -> str:
    return b"".join(
        path.read_bytes() for path in sorted(report_dir.glob("part-*"))
    ).decode()


def test_order_summary(spark, loaded):
    assert normalize_report_rows(order_summary_report(spark, loaded)) == [
        "Easton;12;2024-09;O'Neil-Sons;7,000.00;Closed;INV4;7,000.00;No Action",
        "Easton;11;2024-01;O'Neil-Sons;2,500.51;Closed;INV3;None;No Action",
        "Northton;11;2024-08;Acme Co.Ltd;None;Open;INV2;None;To verify",
        "Northton;1;2024-07;Acme Co.Ltd;10,000.00;Open;INV1;10,000.00;To follow up",
        "Northton;1;2024-07;Acme Co.Ltd;10,000.00;Open;None;None;To verify",
        "None;13;2024-05;Zed;300.00;Open;None;None;To verify",
    ]


def test_median_order_tie_resolves_to_lower_order(spark, loaded):
    report_df = median_order_details(spark, loaded)
    assert normalize_report_rows(report_df) == [
        "12;01-SEP-2024;O'Neil-Sons;7,000.00;Closed;INV4"
    ]


def test_supplier_summary_date_range_is_inclusive(spark, loaded):
    assert normalize_report_rows(supplier_monthly_summary(spark, loaded)) == [
        "July 2024;ACME CO.LTD;Contact A;212-3456;5712-9876;3;30,000.00",
        "January 2024;o'neil-sons;Contact B;712-3456;5712-3456;1;2,500.51",
        "May 2024;Zed;None;N/A;N/A;1;300.00",
        "August 2024;ACME CO.LTD;Contact A;212-3456;5712-9876;1;None",
    ]
    day = date(2024, 9, 1)
    assert supplier_monthly_summary(spark, loaded, day, day).count() == 1


def test_print_median_order_writes_text_and_fails_if_output_exists(
    spark, loaded, out_dir
):
    print_median_order(spark, loaded, out_dir)
    assert read_part_files(Path(out_dir, "median_order")).splitlines() == [
        "Order Reference: 12",
        "Order Date: 01-SEP-2024",
        "Supplier Name: O'Neil-Sons",
        "Order Total Amount:        7,000.00",
        "Order Status: Closed",
        "Invoice References: INV4",
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        print_median_order(spark, loaded, out_dir)


def test_median_order_without_supplier_has_no_fallback(spark, tmp_path):
    orders = [
        {"order_id": n, "supplier_id": n % 2, "order_total_amount": n}
        for n in (1, 2, 3, 4)
    ]
    data_dir = write_data_folder(
        tmp_path, orders=orders, suppliers=[{"supplier_id": 1}]
    )
    lines = collect_tuples(print_median_order(spark, data_dir))
    assert lines == [(1, "No order found near the median order total amount.")]


@pytest.mark.parametrize(
    ("printer", "report"),
    [
        (print_order_summary, order_summary_report),
        (print_supplier_summary, supplier_monthly_summary),
    ],
)
def test_part_files_and_rows_preserve_report_sort_order(
    spark, as_if_large, sample_dir, out_dir, printer, report
):
    expected_lines = [
        line
        for _, line in sorted(
            collect_tuples(expected_result(printer.__name__, sample_dir))
        )
    ]
    printer(spark, sample_dir, out_dir)
    (report_dir,) = Path(out_dir).iterdir()
    assert len(list(report_dir.glob("part-*"))) > 1
    assert read_part_files(report_dir) == "".join(
        f"{line}\n" for line in expected_lines
    )

    for row, line in zip(
        collect_tuples(report(spark, sample_dir)), expected_lines, strict=True
    ):
        assert all(f": {value or ''} |" in line for value in row[:2])


def test_load_and_report_includes_existing_and_new_rows(
    spark, awkward_dir, tmp_path, out_dir
):
    lines_df = load_and_report(spark, awkward_dir, out_dir)

    store = Store(spark, out_dir)
    suppliers, orders, invoices = (
        store.read(t.with_columns(**LINEAGE))
        .orderBy("src_seq", t.key)
        .toArrow()
        .to_pylist()
        for t in (SUPPLIERS, ORDERS, INVOICES)
    )
    position_by_order_id = {order["order_id"]: i for i, order in enumerate(orders)}
    for row in orders + invoices:
        row["order_id"] = position_by_order_id.get(row["order_id"], -1)
    data_dir = write_data_folder(
        tmp_path / "all", suppliers=suppliers, orders=orders, invoices=invoices
    )

    for report in ("order_summary", "supplier_summary", "median_order"):
        assert_matches_sql(
            lines_df.filter(lines_df.report == report), f"print_{report}", data_dir
        )
        assert read_part_files(Path(out_dir, "reports", "000001", report))


def test_load_and_report_is_idempotent(spark, tmp_path, out_dir):
    data_dir = write_data_folder(tmp_path / "in", extract=VALID_ROWS)
    first, second = (
        sorted(collect_tuples(load_and_report(spark, data_dir, out_dir)))
        for _ in range(2)
    )
    assert first == second and len(first) == 6 + 4 + 6
