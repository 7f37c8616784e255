"""Segment suppliers by invoicing behaviour using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.invoices import IS_PENDING
from orderloom.functions.sql import exprs
from orderloom.operators.reuse import materialize_with_metrics
from orderloom.plans.relations import with_order
from orderloom.sources.tables import Tables

NUM_SEGMENTS = 5

FEATURES = {
    "log_invoices": "log1p(count(*))",
    "log_amount": "log1p(double(sum(invoice_amount)) / count(*))",
    "pending_share": f"count_if({IS_PENDING}) / count(*)",
}


def build_supplier_features(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per supplier from its invoices with a positive amount."""
    positive_invoices = with_order(
        invoices.filter("invoice_amount > 0"), orders, "supplier_id"
    )
    feature_exprs = exprs(*(f"{expr} AS {name}" for name, expr in FEATURES.items()))
    return positive_invoices.groupBy("supplier_id").agg(*feature_exprs)


def cluster_suppliers(
    invoices: DataFrame, orders: DataFrame, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster suppliers on standardised features and add the cluster label as ``segment``."""
    stddev_exprs = (
        f"if(min({name}) < max({name}), stddev_pop({name}), 0)" for name in FEATURES
    )
    features, metrics = materialize_with_metrics(
        build_supplier_features(invoices, orders),
        means=f"array({', '.join(f'avg({name})' for name in FEATURES)})",
        spreads=f"array({', '.join(stddev_exprs)})",
    )
    standardised = [
        f"({name} - {mean}d) / {stddev}d"
        for name, mean, stddev in zip(FEATURES, metrics["means"], metrics["spreads"])
        if stddev
    ]
    if not standardised:
        return features.selectExpr("*", "0 AS segment")

    assembled = features.withColumn(
        "features", array_to_vector(F.array(*exprs(*standardised)))
    )
    model = KMeans(
        k=segments, predictionCol="segment", maxIter=50, tol=0.01, seed=1
    ).fit(assembled)
    return model.transform(assembled).drop("features")


def segment_suppliers(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Segment suppliers by invoice count, average amount and share of pending invoices."""
    tables = Tables(spark, data_dir)
    return cluster_suppliers(tables.invoices, tables.orders, segments)
