"""Text writers that render the three reports as numbered lines.

Each report is written by parallel tasks. Reading its part files in part-number order yields the
lines in ``line_no`` order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.sql import quoted
from orderloom.operators.ordering import SortKeys, as_ordered
from orderloom.operators.reuse import checkpoint
from orderloom.plans.reports import median_order, order_summary, supplier_summary
from orderloom.plans.reports.layout import ReportColumn, format_line
from orderloom.plans.reports.supplier_summary import PERIOD_END, PERIOD_START
from orderloom.sources.folders import new_folder_path
from orderloom.sources.tables import Tables

# Fallback message written when there is no median order.
NO_MEDIAN_ORDER = "No order found near the median order total amount."


def print_rows(
    df: DataFrame, columns: Sequence[ReportColumn], sort_keys: SortKeys, path: str
) -> DataFrame:
    """Write one text line per row to a new directory; return ``line_no`` and ``line``.

    Lines are formatted only after the shuffle, and break any ties left by ``sort_keys``.
    """
    formatted = df.repartitionByRange(*sort_keys).selectExpr(
        "*", f"{format_line(columns)} AS line"
    )
    lines = as_ordered(
        formatted.sortWithinPartitions(*sort_keys, "line").select("line")
    )
    lines.rows.select("line").write.text(path)
    return lines.numbered("line_no").select("line_no", "line")


def print_record(
    record: DataFrame, columns: Sequence[ReportColumn], empty_message: str, path: str
) -> DataFrame:
    """Write one line per column of at most one row; return ``line_no`` and ``line``."""
    fields = f"first(array({', '.join(column.labelled for column in columns)}))"
    formatted = record.selectExpr(
        f"coalesce({fields}, array({quoted(empty_message)})) AS texts"
    )
    exploded = formatted.selectExpr("posexplode(texts) AS (place, line)")
    lines = checkpoint(exploded.selectExpr("bigint(place + 1) AS line_no", "line"))
    lines.select("line").write.text(path)
    return lines


def write_order_summary(
    orders: DataFrame, suppliers: DataFrame, invoices: DataFrame, out_dir: str
) -> DataFrame:
    """Write the report to ``out_dir/order_summary`` and return the numbered lines."""
    summary = order_summary.aggregate_invoice_groups(orders, suppliers, invoices)
    sort_keys = order_summary.report_sort_order()
    return print_rows(
        summary, order_summary.COLUMNS, sort_keys, f"{out_dir}/order_summary"
    )


def write_supplier_summary(
    orders: DataFrame, suppliers: DataFrame, start: date, end: date, out_dir: str
) -> DataFrame:
    """Write the report to ``out_dir/supplier_summary`` and return the numbered lines."""
    summary = supplier_summary.aggregate_by_contact_and_month(
        orders, suppliers, start, end
    )
    # Many suppliers may share a name, so also range partition on the formatted line to avoid skew.
    sort_keys = [
        *supplier_summary.report_order(),
        F.expr(format_line(supplier_summary.COLUMNS)),
    ]
    return print_rows(
        summary, supplier_summary.COLUMNS, sort_keys, f"{out_dir}/supplier_summary"
    )


def write_median_order(order: DataFrame, out_dir: str) -> DataFrame:
    """Write the report to ``out_dir/median_order`` and return the numbered lines."""
    return print_record(
        order, median_order.COLUMNS, NO_MEDIAN_ORDER, f"{out_dir}/median_order"
    )


def print_order_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the order summary as labelled lines to ``out_dir/order_summary``."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_folder_path(spark, "reports")
    return write_order_summary(
        tables.orders, tables.suppliers, tables.invoices, out_dir
    )


def print_supplier_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Write the monthly supplier summary as labelled lines to ``out_dir/supplier_summary``."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_folder_path(spark, "reports")
    return write_supplier_summary(tables.orders, tables.suppliers, start, end, out_dir)


def print_median_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the median order's details, or a fallback message, to ``out_dir/median_order``."""
    tables = Tables(spark, data_dir)
    order = median_order.median_order(tables.orders, tables.suppliers, tables.invoices)
    return write_median_order(order, out_dir or new_folder_path(spark, "reports"))
