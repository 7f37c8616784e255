"""Initialize the four model tables at a new storage location."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import EXTRACT, MODEL_TABLES
from orderloom.operators.reuse import run_concurrently, union_by_name
from orderloom.plans.quality.constraints import check_column_constraints
from orderloom.sources.folders import new_folder_path
from orderloom.sources.store import INITIAL_CHANGE_ID, Store
from orderloom.sources.tables import Tables

SEED_CHANGE_ID = "filling"


def create_store(spark: SparkSession, root: str, source: Tables | None = None) -> Store:
    """Return the store at ``root``, creating the four model tables if they do not exist.

    New tables are empty with their declared schemas, or shallow clones sharing ``source``'s files.
    """
    store = Store(spark, root)
    if not store.has(INITIAL_CHANGE_ID):
        change = store.begin(INITIAL_CHANGE_ID)
        change.properties["schemas"] = {table.name: table.ddl for table in MODEL_TABLES}
        for table in MODEL_TABLES if source else ():
            if not source.has(table):
                raise FileNotFoundError(f"{source.folder} has no table {table.name}")
            change.attach(table, source.paths(table))
        change.commit()
    return store


def open_store(tables: Tables, root: str | None) -> Store:
    """Open the store at ``root``, or create a shallow clone of ``tables`` if there is none.

    An extract with no model tables alongside it is an initial load and starts from empty tables.
    """
    is_first_load = tables.has(EXTRACT) and not any(map(tables.has, MODEL_TABLES))
    root = root or new_folder_path(tables.spark, "store")
    return create_store(tables.spark, root, None if is_first_load else tables)


def create_model_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the four tables at ``out_dir``, seed them from ``data_dir`` and check every column.

    Rows that violate a not-null or length constraint are counted, not dropped or truncated.
    """
    store = create_store(spark, out_dir or new_folder_path(spark, "store"))
    if not store.has(SEED_CHANGE_ID):
        if any(store.parts(table) for table in MODEL_TABLES):
            raise FileExistsError(f"{store.root} already holds rows")
        change = store.begin(SEED_CHANGE_ID)
        source = Tables(spark, data_dir).model
        run_concurrently(
            spark, *(partial(change.append, *table) for table in source.items())
        )
        change.commit()
    return union_by_name(
        check_column_constraints(store.read(table), table) for table in MODEL_TABLES
    )
