"""Estimate input size from file sizes, without running a job, and repartition accordingly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

MEGABYTE = 1 << 20
REPARTITION_BYTES_PER_TASK = MEGABYTE
REPARTITION_MAX_BYTES = 64 * MEGABYTE


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, capped at the total size of its inputs.

    Without column statistics, Spark estimates a join's size as the product of its sides. The joins
    here are key-based, so the sum of the inputs is a better estimate.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return min(input_bytes, int(plan.stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_small_input(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    A Parquet row group is read by a single task, so a small input would use only one core.
    Large inputs already have many splits and are returned without a shuffle.
    """
    size_bytes = estimate_size_bytes(df)
    if not REPARTITION_BYTES_PER_TASK < size_bytes <= REPARTITION_MAX_BYTES:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        min(parallelism, math.ceil(size_bytes / REPARTITION_BYTES_PER_TASK)), row_id
    )


def repartition_for_fan_out(df: DataFrame, *by: str) -> DataFrame:
    """Repartition before a step that expands each row into many rows or a file.

    Adaptive query execution only sees the size before the fan-out and would use too few tasks.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    return df.repartition(
        (
            parallelism
            if is_broadcastable(df)
            else max(parallelism, get_shuffle_partitions(spark))
        ),
        *by,
    )


def rebalance_by_partition(df: DataFrame, *by: str) -> DataFrame:
    """Rebalance by output partition to write fewer files; large partitions are split."""
    return (
        repartition_for_fan_out(df, *by)
        if is_broadcastable(df)
        else df.hint("rebalance", *by)
    )


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance after a selective filter to avoid writing a small file per input split."""
    return df if is_broadcastable(df) else df.hint("rebalance")
