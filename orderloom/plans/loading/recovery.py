"""A recovery drill that verifies on real data and storage that interrupted loads are safe."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import is_before
from orderloom.functions.sql import exprs, quoted
from orderloom.model import MODEL_TABLES, MONEY
from orderloom.operators.reuse import union_by_name
from orderloom.plans.loading.load import checked_load, load_extract
from orderloom.plans.loading.setup import open_store
from orderloom.sources.folders import new_folder_path
from orderloom.sources.store import Store
from orderloom.sources.tables import Tables


def compute_table_totals(snapshots: dict[str, Store]) -> DataFrame:
    """Return the row count and total amount per stage and model table, including empty tables."""
    spark = next(iter(snapshots.values())).spark
    pairs = (
        f"({quoted(stage)}, '{table.name}')"
        for stage in snapshots
        for table in MODEL_TABLES
    )
    all_groups = spark.sql(f"VALUES {', '.join(pairs)} AS listed(stage, table_name)")
    table_dfs = (
        store.read(table).selectExpr(
            f"{quoted(stage)} AS stage",
            f"'{table.name}' AS table_name",
            "true AS is_row",
            f"CAST({table.amount or 'NULL'} AS {MONEY}) AS amount",
        )
        for stage, store in snapshots.items()
        for table in MODEL_TABLES
    )
    totals = exprs("count(is_row) AS row_count", "sum(amount) AS amount_sum")
    return (
        union_by_name([*table_dfs, all_groups])
        .groupBy("stage", "table_name")
        .agg(*totals)
    )


def migrate_orders_restart(
    spark: SparkSession, data_dir: str, split_day: date = date(2024, 1, 1)
) -> DataFrame:
    """Simulate an interrupted, restarted and retried load and return committed totals per stage.

    The drill runs in a new, isolated store. It loads the rows recorded before ``split_day``, aborts
    the load of the remaining rows midway, reruns it, retries both loads with the same ids, and
    finally resubmits the first with a new id. Every step reopens the store, so it relies only on
    persisted state.
    """
    tables = Tables(spark, data_dir)
    root = open_store(tables, new_folder_path(spark, "drill")).root
    is_early = is_before("recorded_at", split_day)
    early_batch = tables.extract.filter(is_early)
    late_batch = tables.extract.filter(f"{is_early} IS NOT TRUE")
    snapshots = {}

    load_extract(Store(spark, root), early_batch, "early")
    snapshots["first"] = Store(spark, root)

    with checked_load(Store(spark, root).begin("late"), late_batch) as aborted_load:
        aborted_load.write_suppliers_and_orders()
    snapshots["stopped"] = Store(spark, root)

    load_extract(Store(spark, root), late_batch, "late")
    snapshots["restarted"] = Store(spark, root)

    load_extract(Store(spark, root), early_batch, "early")
    load_extract(Store(spark, root), late_batch, "late")
    snapshots["retried"] = Store(spark, root)

    load_extract(Store(spark, root), early_batch, "early-again")
    snapshots["reloaded"] = Store(spark, root)
    return compute_table_totals(snapshots)
