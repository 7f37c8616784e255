"""Predict the number of days from an order to its first invoice.

The metric is absolute error in days, so the model uses medians. It predicts the supplier's median,
shrunk towards the median of the order's size class, which is in turn shrunk towards the overall
median. The fewer orders a median is based on, the stronger the shrinkage.
"""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join
from orderloom.operators.quantiles import exact_day_quantiles
from orderloom.operators.reuse import share
from orderloom.sources.tables import Tables

TRAIN_BEFORE = date(2024, 7, 1)

# Prior weights, as pseudo-counts of orders, for shrinking the size class and supplier medians.
SIZE_PRIOR_ORDERS = 20
SUPPLIER_PRIOR_ORDERS = 1


def compute_days_to_first_invoice(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each order row with its size class and the days to its first dated invoice, if any."""
    first_invoices = invoices.groupBy("order_id").agg(
        F.expr("min(invoice_date) AS first_invoice")
    )
    return orders.join(first_invoices, "order_id", "left").selectExpr(
        "order_id",
        "supplier_id",
        "order_date",
        "coalesce(floor(log1p(abs(order_total_amount))), -1) AS size_class",
        "datediff(first_invoice, order_date) AS actual_days",
    )


def _compute_median_lags(training_df: DataFrame, by: str, prefix: str) -> DataFrame:
    quantiles = {f"{prefix}_days": Fraction(1, 2)}
    return exact_day_quantiles(
        training_df, [by], "actual_days", quantiles, f"sum(day_rows) AS {prefix}_orders"
    )


def _shrinkage_expr(prefix: str, prior: str, prior_weight: int) -> str:
    group_weight = f"coalesce({prefix}_orders / ({prefix}_orders + {prior_weight}), 0)"
    return f"({group_weight} * coalesce({prefix}_days, 0) + (1 - {group_weight}) * {prior})"


def predict_lags(
    orders: DataFrame, invoices: DataFrame, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on invoiced orders before ``train_before`` and score all orders from that date on."""
    lags = share(compute_days_to_first_invoice(orders, invoices))
    lags = lags.selectExpr("*", f"order_date < DATE '{train_before}' AS is_history")
    training_df = lags.filter("is_history AND actual_days IS NOT NULL")

    overall_median = (
        _compute_median_lags(training_df, "is_history", "overall")
        .selectExpr("max(overall_days)")
        .scalar()
    )
    scoring_df = lags.filter("NOT is_history")
    enriched_df = scoring_df.withColumn("overall_days", overall_median)
    for group_col, prefix in (("size_class", "size"), ("supplier_id", "supplier")):
        medians = share(_compute_median_lags(training_df, group_col, prefix))
        enriched_df = lookup_join(
            enriched_df, medians, group_col, "order_id", "left", like=scoring_df
        )

    size_estimate = _shrinkage_expr(
        "size", "coalesce(overall_days, 0)", SIZE_PRIOR_ORDERS
    )
    supplier_estimate = _shrinkage_expr(
        "supplier", size_estimate, SUPPLIER_PRIOR_ORDERS
    )
    return enriched_df.selectExpr(
        "order_id",
        "actual_days",
        f"greatest({supplier_estimate}, 0d) AS predicted_days",
    )


def predict_invoice_lag(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the days to first invoice for recent orders, alongside actuals where known."""
    tables = Tables(spark, data_dir)
    return predict_lags(tables.orders, tables.invoices, train_before)
