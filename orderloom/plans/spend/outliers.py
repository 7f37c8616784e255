"""Outlier detection for order totals that suggest missing digits or a misplaced decimal point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.joins import lookup_join
from orderloom.operators.quantiles import exact_median
from orderloom.sources.tables import Tables

OUTLIER_FACTOR = 10


def find_outlier_totals(orders: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return order rows flagged as ``high`` or ``low`` relative to their supplier's median.

    Non-positive totals are excluded from both the medians and the result.
    """
    totals = orders.filter("order_total_amount > 0").select(
        "order_id", "supplier_id", "order_total_amount"
    )
    medians = exact_median(totals, "order_total_amount", "order_id", ["supplier_id"])
    return (
        lookup_join(totals, medians, "supplier_id", "order_id")
        .selectExpr(
            *totals.columns,
            "value_count AS supplier_rows",
            "median AS supplier_median",
            f"""CASE WHEN order_total_amount >= {factor} * median THEN 'high'
                     WHEN {factor} * order_total_amount <= median THEN 'low'
                END AS direction""",
        )
        .filter("direction IS NOT NULL")
    )


def order_total_outliers(
    spark: SparkSession, data_dir: str, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Flag order totals that are ``factor`` times above or below their supplier's exact median."""
    return find_outlier_totals(Tables(spark, data_dir).orders, factor)
