"""Jobs that load a staged extract.

Each job writes to a :class:`Store` at ``out_dir``, initialised from the tables in ``data_dir``,
which are never modified. Any job can then use ``out_dir`` as its ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import exprs
from orderloom.model import INVOICES, ITEMS, MODEL_TABLES, ORDERS, SUPPLIERS, Table
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordering import sort_with_position
from orderloom.operators.reuse import run_concurrently, union_by_name
from orderloom.plans.loading.keys import FreeKeyRanges
from orderloom.plans.loading.load import BATCHES, LINEAGE, OnInvalid, load_extract
from orderloom.plans.loading.normalize import build_new_suppliers
from orderloom.plans.loading.setup import open_store
from orderloom.plans.quality.validation import filter_valid_rows
from orderloom.sources.folders import new_folder_path
from orderloom.sources.scans import save
from orderloom.sources.store import Store
from orderloom.sources.tables import Tables, table_path


def read_loaded_orders(store: Store, load_id: str) -> DataFrame:
    """Return a load's orders joined to their suppliers, items and invoices."""
    orders = store.read(ORDERS.with_columns(**LINEAGE), [load_id])
    return (
        lookup_join(orders, store.read(SUPPLIERS), "supplier_id", "order_id")
        .join(store.read(ITEMS, [load_id]), "order_id", "left")
        .join(store.read(INVOICES, [load_id]), "order_id", "left")
        .selectExpr(
            "src_seq",
            "order_id",
            "supplier_id",
            "supplier_name",
            "town",
            *ORDERS.columns[2:],
            *ITEMS.columns[2:],
            *INVOICES.columns[2:],
        )
    )


def added_column_name(table: Table) -> str:
    """Return the column name for a table's added row count, such as ``orders_added``."""
    return f"{table.name.removeprefix('po_')}_added"


ADDED_COUNTS = [
    f"count({added_column_name(t)}) AS {added_column_name(t)}" for t in MODEL_TABLES
]


def read_added_rows(store: Store, load_id: str, **lineage: str) -> Sequence[DataFrame]:
    """Read the rows a load added to each model table, with a flag column for ``ADDED_COUNTS``."""
    return [
        store.read(table.with_columns(**lineage), [load_id]).selectExpr(
            "*", f"true AS {added_column_name(table)}"
        )
        for table in MODEL_TABLES
    ]


def summarize_batch_outcomes(store: Store, load_id: str) -> DataFrame:
    """Return the outcome and committed row counts for each batch of an all-or-nothing load."""
    added = union_by_name(read_added_rows(store, load_id, batch_id="bigint"))
    batch_counts = added.groupBy("batch_id").agg(*exprs(*ADDED_COUNTS))
    outcomes = store.read(BATCHES, [load_id]).join(batch_counts, "batch_id", "left")
    return outcomes.fillna(0, batch_counts.columns[1:])


def union_stored_and_new_suppliers(
    extract: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Union the stored suppliers with those a load would add, tagging each with its origin."""
    valid_rows = filter_valid_rows(extract, suppliers).withColumnRenamed(
        "src_seq", "row_key"
    )
    new_suppliers = build_new_suppliers(valid_rows, suppliers).withColumnRenamed(
        "supplier_id", "origin_id"
    )
    ordered, free_keys = run_concurrently(
        extract.sparkSession,
        lambda: sort_with_position(new_suppliers, ["origin_id"]),
        lambda: FreeKeyRanges.of_tables({SUPPLIERS: suppliers}),
    )
    first_key = free_keys.take(ordered.rows.count())
    attribute_cols = SUPPLIERS.columns[1:]
    stored = suppliers.selectExpr(
        "'stored' AS origin", "supplier_id AS origin_id", "supplier_id", *attribute_cols
    )
    return stored.union(
        ordered.numbered("place").selectExpr(
            "'extract'",
            "origin_id",
            f"bigint(place - 1 + {first_key})",
            *attribute_cols,
        )
    )


def migrate_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_id: str | None = None,
    on_invalid: str = OnInvalid.QUARANTINE_ROW,
) -> DataFrame:
    """Load the extract into the four tables and return the new orders as they were stored.

    Every valid row becomes an order, optionally with an item, an invoice and a new supplier. Invalid
    rows go to the ``quarantine`` table with their reasons, or fail the load if ``on_invalid="fail"``.
    Conversion failures are recorded in ``diagnostics``. An extract that is already loaded is
    skipped, unless it is given a new ``load_id``.
    """
    tables = Tables(spark, data_dir)
    store = open_store(tables, out_dir)
    return read_loaded_orders(
        store, load_extract(store, tables.extract, load_id, on_invalid).load_id
    )


def migrate_orders_all_or_nothing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load only the batches that have no invalid rows, and return the outcome of every batch.

    All batches are validated in a single pass, regardless of how many there are.
    """
    tables = Tables(spark, data_dir)
    store = open_store(tables, out_dir)
    result = load_extract(store, tables.extract, load_id, OnInvalid.ABORT_BATCH)
    return summarize_batch_outcomes(store, result.load_id)


def merge_new_suppliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the supplier table with the extract's new suppliers added (an insert-only merge)."""
    tables = Tables(spark, data_dir)
    path = table_path(out_dir or new_folder_path(spark, "suppliers"), SUPPLIERS)
    return save(union_stored_and_new_suppliers(tables.extract, tables.suppliers), path)
