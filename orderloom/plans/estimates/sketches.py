"""Approximate quantiles, distinct counts and frequent names using mergeable sketches.

Each task aggregates its rows into a fixed-size sketch, and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import month_start, period
from orderloom.functions.sql import exprs, inline_structs, struct
from orderloom.operators.quantiles import approx_quantiles
from orderloom.plans.relations import with_supplier
from orderloom.sources.tables import Tables

PERCENTILES = (25, 50, 75, 95, 99)
QUANTILE_ACCURACY = 2_500

# 2 ** 14 registers give distinct counts a standard error of about 0.8 percent.
HLL_BITS = 14

# With this many counters, the error is below 0.0005 of the row count. A threshold of 0.0015
# therefore keeps every name with a share of at least 0.002 and none with a share below 0.001.
MAX_TRACKED_NAMES = 6_000
MIN_FREQUENT_SHARE = 0.0015
MAX_FREQUENT_NAMES = 1_000
MERGE_GROUPS = 256


def estimate_total_quantiles(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Estimate ``PERCENTILES`` of order totals, overall and by region; each is an actual total."""
    totals = orders.filter("order_total_amount IS NOT NULL")
    scopes = [
        struct(scope="'all'", region="NULL"),
        struct(scope="own_scope", region="town"),
    ]
    scoped_totals = (
        with_supplier(totals, suppliers, "town", "'region' AS own_scope", how="left")
        .selectExpr("order_id", "order_total_amount", inline_structs(scopes))
        .filter("scope IS NOT NULL")
    )
    group_cols = ["scope", "region"]
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = approx_quantiles(
        scoped_totals,
        group_cols,
        "order_total_amount",
        "order_id",
        probabilities,
        QUANTILE_ACCURACY,
    )
    return quantiles.selectExpr(
        *group_cols, "int(round(100 * share)) AS percentile", "value_count", "estimate"
    )


def estimate_distinct_orders(orders: DataFrame) -> DataFrame:
    """Estimate distinct counts from monthly HLL sketches, merged for yearly and overall counts."""
    monthly_sketches = orders.groupBy(
        *exprs(f"{month_start('order_date')} AS month")
    ).agg(
        *exprs(
            "count(*) AS n",
            f"hll_sketch_agg(xxhash64(supplier_id, order_ref), {HLL_BITS}) AS orders",
            f"hll_sketch_agg(supplier_id, {HLL_BITS}) AS suppliers",
        )
    )
    periods = f"explode(array({period('month')}, date_format(month, 'yyyy'), 'all')) AS period"
    return (
        monthly_sketches.selectExpr("*", periods)
        .groupBy("period")
        .agg(
            *exprs(
                "sum(n) AS order_rows",
                "hll_sketch_estimate(hll_union_agg(orders)) AS purchase_orders",
                "hll_sketch_estimate(hll_union_agg(suppliers)) AS supplier_count",
            )
        )
    )


def estimate_frequent_suppliers(extract: DataFrame) -> DataFrame:
    """Find frequent supplier names. Sketches merge in two stages so no task receives them all."""
    partial_sketches = (
        extract.filter("supplier_name IS NOT NULL")
        .selectExpr(
            "supplier_name",
            f"pmod(spark_partition_id(), {MERGE_GROUPS}) AS merge_group",
        )
        .groupBy("merge_group")
        .agg(
            *exprs(
                "count(*) AS n",
                f"approx_top_k_accumulate(supplier_name, {MAX_TRACKED_NAMES}) AS sketch",
            )
        )
    )
    merged_sketch = partial_sketches.groupBy(*exprs("n > 0 AS has_rows")).agg(
        *exprs(
            "sum(n) AS named_rows",
            f"approx_top_k_combine(sketch, {MAX_TRACKED_NAMES}) AS sketch",
        )
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {MAX_FREQUENT_NAMES}))", "named_rows"
        )
        .toDF("supplier_name", "estimated_rows", "named_rows")
        .filter(f"estimated_rows >= {MIN_FREQUENT_SHARE} * named_rows")
    )


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order total percentiles, overall and by region, within 0.1 percent rank error."""
    tables = Tables(spark, data_dir)
    return estimate_total_quantiles(tables.orders, tables.suppliers)


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of purchase orders and suppliers per month, per year and overall."""
    return estimate_distinct_orders(Tables(spark, data_dir).orders)


def approx_frequent_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the supplier names that appear in at least 0.2 percent of the extract's rows."""
    return estimate_frequent_suppliers(Tables(spark, data_dir).extract)
