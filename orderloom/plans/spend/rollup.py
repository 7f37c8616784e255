"""Rollup of order counts and amounts by country, town and month, with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import month_start, period
from orderloom.functions.sql import exprs
from orderloom.model import MONEY_SUM
from orderloom.plans.relations import PURCHASE_ORDER_COLUMNS, with_totals
from orderloom.sources.tables import Tables

_MONEY_AGGREGATES = tuple(
    f"CAST(sum({c}) AS {MONEY_SUM}) AS {c}" for c in ("item_total", "invoice_total")
)


def rollup(
    suppliers: DataFrame, orders: DataFrame, items: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Aggregate at the month, town, country and overall levels with exact distinct counts.

    Each supplier belongs to one town, so its counts are additive across locations but not across
    months. Order rows are therefore aggregated only per month and for all time, whereas Spark's
    ``rollup`` with two distinct counts would expand each row twelve times.
    """
    expanded = with_totals(orders, item=items, invoice=invoices).selectExpr(
        "*", f"explode(array({month_start('order_date')}, NULL)) AS month"
    )
    supplier_totals = (
        expanded.groupBy(*PURCHASE_ORDER_COLUMNS, "month")
        .agg(*exprs("count(*) AS order_rows", *_MONEY_AGGREGATES))
        .groupBy("supplier_id", "month")
        .agg(
            *exprs(
                "sum(order_rows) AS order_rows",
                "count(*) AS purchase_orders",
                *_MONEY_AGGREGATES,
            )
        )
    )
    levels = "explode(if(month IS NULL, array('town', 'country', 'all'), array('month'))) AS level"
    return (
        supplier_totals.join(suppliers, "supplier_id")
        .selectExpr("*", levels)
        .groupBy(
            *exprs(
                "level",
                "if(level = 'all', NULL, country) AS country",
                "if(level IN ('month', 'town'), town, NULL) AS town",
                f"{period('month')} AS order_period",
            )
        )
        .agg(
            *exprs(
                "sum(order_rows) AS order_rows",
                "count(*) AS supplier_count",
                "sum(purchase_orders) AS purchase_orders",
                *_MONEY_AGGREGATES,
            )
        )
    )


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total orders, items and invoices by town and month, by town, by country and overall."""
    tables = Tables(spark, data_dir)
    return rollup(tables.suppliers, tables.orders, tables.items, tables.invoices)
