"""Data quality issues caused by storing one order row per extract row.

Every row of a purchase order repeats its total, rerunning a load duplicates the rows, and the
monthly supplier summary sums them all. These jobs measure the impact.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import month_start
from orderloom.functions.sql import exprs
from orderloom.model import MONEY_SUM, ORDERS
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import share
from orderloom.plans.relations import PURCHASE_ORDER_COLUMNS, with_totals
from orderloom.plans.reports.supplier_summary import (
    PERIOD_END,
    PERIOD_START,
    filter_by_period,
)
from orderloom.sources.tables import Tables

# Columns that should be consistent across all rows of a purchase order.
HEADER_COLUMNS = {
    "date": "order_date",
    "total": "order_total_amount",
    "status": "order_status",
}


def find_header_conflicts(orders: DataFrame) -> DataFrame:
    """Return one row per purchase order with conflicting non-null values in a header column."""
    conflict_exprs = (
        f"(min({c}) < max({c})) IS TRUE AS {name}_differs"
        for name, c in HEADER_COLUMNS.items()
    )
    return (
        orders.groupBy(*PURCHASE_ORDER_COLUMNS)
        .agg(
            *exprs(
                "count(*) AS order_rows",
                *conflict_exprs,
                "min(order_date) AS first_date",
                "max(order_date) AS last_date",
                "min(order_total_amount) AS lowest_total",
                "max(order_total_amount) AS highest_total",
            )
        )
        .filter(" OR ".join(f"{name}_differs" for name in HEADER_COLUMNS))
    )


def find_duplicate_order_rows(
    orders: DataFrame, items: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return order rows that duplicate an earlier row's values, item total and invoice total."""
    content_fields = ", ".join([*ORDERS.columns[1:], "item_total", "invoice_total"])
    order_rows = share(
        with_totals(orders, item=items, invoice=invoices).selectExpr(
            "order_id", f"struct({content_fields}) AS content"
        )
    )
    content_counts = order_rows.groupBy("content").agg(
        *exprs("min(order_id) AS first_id", "count(*) AS copies")
    )
    return (
        lookup_join(
            order_rows, content_counts.filter("copies > 1"), "content", "order_id"
        )
        .filter("order_id != first_id")
        .selectExpr("order_id", "first_id", "copies", "content.*")
    )


def compute_overstatement(
    orders: DataFrame, start: date = PERIOD_START, end: date = PERIOD_END
) -> DataFrame:
    """Compare monthly supplier totals before and after deduplicating by purchase order."""
    return (
        filter_by_period(orders, start, end)
        .groupBy(
            *exprs(
                *PURCHASE_ORDER_COLUMNS, f"{month_start('order_date')} AS order_month"
            )
        )
        .agg(
            *exprs(
                "count(*) AS n",
                "sum(order_total_amount) AS summed",
                "max(order_total_amount) AS once",
            )
        )
        .groupBy("supplier_id", "order_month")
        .agg(
            *exprs(
                "sum(n) AS order_rows",
                "count(*) AS purchase_orders",
                f"CAST(sum(summed) AS {MONEY_SUM}) AS reported_total",
                "sum(once) AS purchase_order_total",
                f"CAST(sum(summed - once) AS {MONEY_SUM}) AS overstated_by",
            )
        )
    )


def conflicting_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchase orders whose stored rows have conflicting dates, totals or statuses."""
    return find_header_conflicts(Tables(spark, data_dir).orders)


def repeated_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored order rows that appear to have been loaded more than once."""
    tables = Tables(spark, data_dir)
    return find_duplicate_order_rows(tables.orders, tables.items, tables.invoices)


def supplier_month_overstatement(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Report how much double counting inflates each monthly total in the supplier summary."""
    return compute_overstatement(Tables(spark, data_dir).orders, start, end)
