"""Helpers to avoid recomputation. Results stored in the shared folder survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from orderloom.functions.sql import exprs, inline_structs, struct
from orderloom.operators.sizes import is_broadcastable
from orderloom.sources.folders import ScratchFolder, get_shared_folder
from orderloom.sources.scans import save


def with_columns_evaluated_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    After a plain ``select``, Spark inlines an expression into every filter that references its
    column. It does not inline the output of a generator.
    """
    return rows.selectExpr("*", inline_structs([struct(**columns)]))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint rows, preserving their partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, scratch: ScratchFolder | None = None) -> DataFrame:
    """Write rows to a scratch table, which has a known size and supports column pruning."""
    scratch = scratch or ScratchFolder(rows.sparkSession)
    return save(rows, f"{scratch.path}/rows")


def materialize_with_metrics(
    rows: DataFrame, scratch: ScratchFolder | None = None, /, **metrics: str
) -> tuple[DataFrame, dict]:
    """Materialize rows and collect aggregate metrics over them in the same pass."""
    observation = Observation()
    metric_cols = exprs(*(f"{expr} AS {name}" for name, expr in metrics.items()))
    return (
        materialize(rows.observe(observation, *metric_cols), scratch),
        observation.get,
    )


def share(rows: DataFrame) -> DataFrame:
    """Materialize rows for reuse, except small inputs, which are cheaper to recompute."""
    return rows if is_broadcastable(rows) else materialize(rows)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
