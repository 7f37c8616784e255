"""Month-end accruals: amounts ordered but not yet invoiced."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import months_since
from orderloom.functions.sql import exprs
from orderloom.model import MONEY_SUM
from orderloom.plans.relations import REGION, with_supplier
from orderloom.sources.tables import Tables

FIRST_MONTH = date(2023, 1, 1)
LAST_MONTH = date(2024, 12, 1)


def compute_accruals(
    suppliers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    invoices: DataFrame,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Return open order counts and balances per month end and region.

    A balance changes only in a month with an invoice, so each order reduces to a few intervals.
    Identical intervals are aggregated per region before being exploded into individual months.
    """
    start_date = f"DATE '{first_month}'"
    last_index = months_since(f"DATE '{last_month}'", start_date)

    def month_index(date_column: str) -> str:
        return f"greatest({months_since(date_column, start_date)}, 0)"

    ordered = items.selectExpr("order_id", "0 AS month", "item_amount AS amount")
    invoiced = invoices.filter("invoice_date IS NOT NULL").selectExpr(
        "order_id",
        f"{month_index('invoice_date')} AS month",
        "-invoice_amount AS amount",
    )
    order_window = "OVER (PARTITION BY order_id ORDER BY month)"
    intervals = (
        ordered.union(invoiced)
        .filter(f"amount IS NOT NULL AND month <= {last_index}")
        .groupBy("order_id", "month")
        .agg(*exprs("sum(amount) AS amount"))
        .selectExpr(
            "order_id",
            "month",
            f"coalesce(lead(month) {order_window} - 1, {last_index}) AS through",
            f"sum(amount) {order_window} AS balance",
        )
        .filter("balance > 0")
    )
    region_intervals = (
        with_supplier(orders, suppliers, REGION)
        .join(intervals, "order_id")
        .groupBy(
            *exprs(
                "region",
                f"greatest(month, {month_index('order_date')}) AS since",
                "through",
            )
        )
        .agg(
            *exprs(
                "count(*) AS n", "sum(balance) AS balance", "min(order_date) AS oldest"
            )
        )
        .filter("since <= through")
    )
    return (
        region_intervals.selectExpr("*", "explode(sequence(since, through)) AS month")
        .groupBy(
            *exprs(f"last_day(add_months({start_date}, month)) AS month_end", "region")
        )
        .agg(
            *exprs(
                "sum(n) AS open_orders",
                f"CAST(sum(balance) AS {MONEY_SUM}) AS open_amount",
                "min(oldest) AS oldest_order_date",
            )
        )
    )


def month_end_accruals(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Return the ordered but uninvoiced amount per region at every month end in a period."""
    tables = Tables(spark, data_dir)
    return compute_accruals(
        tables.suppliers,
        tables.orders,
        tables.items,
        tables.invoices,
        first_month,
        last_month,
    )
