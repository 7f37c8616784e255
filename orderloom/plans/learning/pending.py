"""Predict which invoices will be pending.

A logistic regression models the effect of an invoice's size, its lateness and whether it exceeds
the ordered amount. A per-supplier offset is then added, shrunk towards zero for suppliers with few
invoices. The features are binned, so the training data is aggregated to counts in one pass and the
solver never rescans it.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.invoices import IS_PAID, IS_PENDING
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import checkpoint, materialize
from orderloom.plans.relations import with_order, with_totals
from orderloom.sources.tables import Tables

TRAIN_BEFORE = date(2024, 9, 1)

# Order-to-invoice lag imputed when a date is missing.
DEFAULT_LAG_DAYS = 14
_LAG = f"coalesce(datediff(invoice_date, order_date), {DEFAULT_LAG_DAYS})"

FEATURES = {
    "size": "floor(2 * log1p(greatest(invoice_amount, 0))) / 2",
    "lateness": f"floor(log1p(greatest({_LAG}, 0)))",
    "lacks_amount": "invoice_amount IS NULL",
    "is_credit": "invoice_amount < 0",
    "exceeds_items": "invoice_amount > item_total",
    "exceeds_order": "invoice_amount > order_total_amount",
}

# Prior variance of the per-supplier offsets, on the log-odds scale.
SUPPLIER_VARIANCE = 1.0


def build_invoice_features(
    invoices: DataFrame, orders: DataFrame, items: DataFrame, train_before: date
) -> DataFrame:
    """Compute ``FEATURES`` per invoice and flag older paid or pending invoices as training data."""
    orders_with_totals = with_totals(orders, item=items)
    joined = with_order(
        invoices,
        orders_with_totals,
        "supplier_id",
        "order_date",
        "order_total_amount",
        "item_total",
    )
    return joined.selectExpr(
        "invoice_id",
        "supplier_id",
        f"CASE WHEN {IS_PENDING} THEN true WHEN {IS_PAID} THEN false END AS is_pending",
        f"(is_pending IS NOT NULL AND invoice_date < DATE '{train_before}') IS TRUE AS is_history",
        *(f"coalesce(double({expr}), 0d) AS {name}" for name, expr in FEATURES.items()),
    )


def fit_log_odds(train_df: DataFrame) -> str:
    """Fit the regression and return the log odds of being pending as SQL over ``FEATURES``."""
    bin_counts = train_df.groupBy("is_pending", *FEATURES).count()
    # A pseudocount of 0.5 per class keeps the fit finite when the training data lacks a class.
    prior = train_df.sparkSession.sql(
        f"SELECT explode(array(true, false)), {', '.join(['0d'] * len(FEATURES))}, 0.5d"
    )
    # There are at most a few thousand bins. One sorted partition makes the fit deterministic.
    sorted_counts = (
        bin_counts.union(prior).repartition(1).sortWithinPartitions(*bin_counts.columns)
    )
    examples = sorted_counts.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.expr("double(is_pending) AS label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        checkpoint(examples)
    )
    terms = (
        f"{weight}d * {name}" for weight, name in zip(model.coefficients, FEATURES)
    )
    return f"({' + '.join([f'{model.intercept}d', *terms])})"


def predict_pending_probabilities(
    invoices: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train on historical invoices and predict the probability of being pending for the rest."""
    features = materialize(
        build_invoice_features(invoices, orders, items, train_before)
    )
    train_df = features.filter("is_history")
    log_odds = fit_log_odds(train_df)

    # One Newton step towards the maximum a posteriori offset for each supplier.
    newton_step = (
        f"sum(int(is_pending) - p) / (sum(p * (1 - p)) + 1 / {SUPPLIER_VARIANCE}d)"
    )
    offsets = (
        train_df.selectExpr("*", f"1 / (1 + exp(-{log_odds})) AS p")
        .groupBy("supplier_id")
        .agg(F.expr(f"round({newton_step}, 6) AS supplier_offset"))
    )
    unscored = features.filter("NOT is_history")
    return lookup_join(
        unscored, offsets, "supplier_id", "invoice_id", "left"
    ).selectExpr(
        "invoice_id",
        "is_pending",
        f"1 / (1 + exp(-{log_odds} - coalesce(supplier_offset, 0))) AS pending_score",
    )


def predict_pending_invoices(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on older invoices to score how likely recent and unverified ones are to be pending."""
    tables = Tables(spark, data_dir)
    return predict_pending_probabilities(
        tables.invoices, tables.orders, tables.items, train_before
    )
