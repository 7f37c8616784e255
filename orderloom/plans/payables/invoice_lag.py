"""Order-to-invoice lag statistics per supplier."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.quantiles import exact_day_quantiles
from orderloom.plans.relations import with_order
from orderloom.sources.tables import Tables


def compute_lag_statistics(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute exact lag statistics per supplier id.

    Invoices dated before their order are included, and are also counted in ``early_rows``.
    """
    dated_invoices = invoices.filter("invoice_date IS NOT NULL")
    lags = with_order(dated_invoices, orders, "supplier_id", "order_date").selectExpr(
        "supplier_id", "datediff(invoice_date, order_date) AS days"
    )
    return exact_day_quantiles(
        lags,
        ["supplier_id"],
        "days",
        {
            "median_days": Fraction(1, 2),
            "p90_days": Fraction(9, 10),
            "max_days": Fraction(1),
        },
        "sum(day_rows) AS invoice_rows",
        "sum(if(days < 0, day_rows, 0)) AS early_rows",
        "sum(days * day_rows) / sum(day_rows) AS mean_days",
    )


def invoice_lag_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplier's mean, median, p90 and maximum days from order to invoice."""
    tables = Tables(spark, data_dir)
    return compute_lag_statistics(tables.invoices, tables.orders)
