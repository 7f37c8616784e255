"""End-to-end pipeline: load the extract, then write the three reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import INVOICES, ORDERS, SUPPLIERS
from orderloom.operators.reuse import run_concurrently, union_by_name
from orderloom.plans.loading.load import LINEAGE, load_extract
from orderloom.plans.loading.setup import open_store
from orderloom.plans.reports.median_order import median_order
from orderloom.plans.reports.printing import (
    write_median_order,
    write_order_summary,
    write_supplier_summary,
)
from orderloom.plans.reports.supplier_summary import PERIOD_END, PERIOD_START
from orderloom.sources.folders import HadoopPath
from orderloom.sources.store import Store
from orderloom.sources.tables import Tables


def print_reports(store: Store, start: date, end: date, out_dir: str) -> DataFrame:
    """Write all reports from one committed snapshot of the tables, each to its own directory."""
    orders = store.read(ORDERS.with_columns(**LINEAGE))
    suppliers = store.read(SUPPLIERS)
    invoices = store.read(INVOICES)
    # Orders that predate the first load have a null src_seq, so they sort first.
    oldest_first = ("src_seq", "order_id")
    writers = {
        "order_summary": lambda: write_order_summary(
            orders, suppliers, invoices, out_dir
        ),
        "supplier_summary": lambda: write_supplier_summary(
            orders, suppliers, start, end, out_dir
        ),
        "median_order": lambda: write_median_order(
            median_order(orders, suppliers, invoices, oldest_first), out_dir
        ),
    }
    results = zip(writers, run_concurrently(store.spark, *writers.values()))
    return union_by_name(
        lines.selectExpr(f"'{name}' AS report", "*") for name, lines in results
    )


def load_and_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_id: str | None = None,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Load the extract into the store at ``out_dir`` and write the three reports from it.

    Each call writes to the next numbered directory under ``out_dir/reports``, so previous output
    is preserved and a failed run is safe to retry.
    """
    tables = Tables(spark, data_dir)
    store = open_store(tables, out_dir)
    load_extract(store, tables.extract, load_id)
    previous_runs = filter(
        str.isdecimal, HadoopPath(spark, f"{store.root}/reports").names()
    )
    run_number = max(map(int, previous_runs), default=0) + 1
    return print_reports(store, start, end, f"{store.root}/reports/{run_number:06d}")
