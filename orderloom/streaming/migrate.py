"""Streaming ingestion that commits each micro-batch as one load, keyed by batch ID."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderloom.functions.sql import exprs
from orderloom.model import EXTRACT, INVOICES, ITEMS, MODEL_TABLES, ORDERS, SUPPLIERS
from orderloom.plans.loading.load import DIAGNOSTICS, LINEAGE, QUARANTINE, checked_load
from orderloom.plans.loading.setup import open_store
from orderloom.plans.quality.validation import find_ambiguous_names
from orderloom.sources.folders import HadoopPath, new_folder_path
from orderloom.sources.store import Change, Store, Version
from orderloom.sources.tables import Tables, table_path
from orderloom.streaming.rolling import find_tiers_to_compact
from orderloom.streaming.runtime import (
    create_checkpointed_writer,
    read_extract_stream,
    run_query,
)

STREAM_NAME = "stream-load"
LOADS_PER_PART = 16


def build_load_writer(extract: DataFrame, store: Store) -> DataStreamWriter:
    """Build an idempotent writer that loads the stream into the store, skipping replayed batches."""
    ambiguous_names = find_ambiguous_names(store.read(SUPPLIERS))

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id, previous_id = (
            f"{STREAM_NAME}/0/{n}" for n in (batch_id, batch_id - 1)
        )
        if store.has(load_id):
            return
        change = store.begin(load_id)
        with checked_load(change, batch_df, ambiguous=ambiguous_names) as load:
            load.write_all()
        _compact_small_parts(change, batch_id)
        # Spark only replays the latest micro-batch, so older IDs can be pruned.
        change.commit(forget=[previous_id])

    return create_checkpointed_writer(extract, store.root, STREAM_NAME).foreachBatch(
        load_batch
    )


def _list_streamed_parts(tables: Version) -> list[str]:
    return [part for part in tables.parts(ORDERS) if part.startswith(f"{STREAM_NAME}/")]


def _compact_small_parts(change: Change, batch_id: int) -> None:
    """Compact parts by tier so that a long-running stream does not accumulate small files."""
    while tiers_to_compact := find_tiers_to_compact(
        _list_streamed_parts(change), LOADS_PER_PART
    ):
        tier, parts = tiers_to_compact.popitem()
        for table in (*MODEL_TABLES, QUARANTINE, DIAGNOSTICS):
            table_with_lineage = table.with_columns(**LINEAGE)
            change.append(
                table_with_lineage,
                change.read(table_with_lineage, parts),
                f"{STREAM_NAME}/{tier + 1}/{batch_id}",
            )
            change.clear(table, parts)


def count_streamed_by_supplier(store: Store) -> DataFrame:
    """Return per-supplier counts and amount totals for the rows committed by the stream."""
    streamed_parts = _list_streamed_parts(store)
    totals_df = (
        store.read(ORDERS, streamed_parts)
        .join(store.read(ITEMS, streamed_parts), "order_id", "left")
        .join(store.read(INVOICES, streamed_parts), "order_id", "left")
        .groupBy("supplier_id")
        .agg(
            *exprs(
                "count(*) AS orders_added",
                "count(item_id) AS items_added",
                "count(invoice_id) AS invoices_added",
                "sum(order_total_amount) AS order_total",
                "sum(item_amount) AS item_total",
                "sum(invoice_amount) AS invoice_total",
            )
        )
    )
    existing_parts = [
        part for part in store.parts(SUPPLIERS) if part not in streamed_parts
    ]
    suppliers_df = store.read(SUPPLIERS, existing_parts).selectExpr(
        "*", "false AS is_new"
    )
    suppliers_df = suppliers_df.union(
        store.read(SUPPLIERS, streamed_parts).selectExpr("*", "true")
    )
    return suppliers_df.join(totals_df, "supplier_id").selectExpr(
        "supplier_name", "is_new", "contact_name", "town", *totals_df.columns[1:]
    )


def write_extract_chunks(extract: DataFrame, count: int, out_dir: str) -> list[str]:
    """Write the extract as up to ``count`` ranges of ``src_seq`` and return their directories."""
    bounds = extract.approxQuantile(
        "src_seq", [n / count for n in range(1, count)], 0.001
    )
    chunk_expr = " + ".join(
        ["0", *(f"int(double(src_seq) > {bound!r}d)" for bound in bounds)]
    )
    chunked_df = extract.selectExpr("*", f"{chunk_expr} AS instalment")
    chunked_df.write.partitionBy("instalment").parquet(out_dir)
    candidates = (f"{out_dir}/instalment={n}" for n in range(count))
    return [
        path for path in candidates if HadoopPath(extract.sparkSession, path).exists()
    ]


def _replay_chunks(store: Store, landing_dir: str, instalments: Iterable[str]) -> None:
    """Start the streaming load, process one complete chunk at a time, then stop the query."""
    query = build_load_writer(
        read_extract_stream(store.spark, landing_dir, max_bytes=None), store
    ).start()
    try:
        for chunk_dir in instalments:
            name = chunk_dir.rpartition("/")[2]
            HadoopPath(store.spark, chunk_dir).move_to(
                f"{table_path(landing_dir, EXTRACT)}/{name}"
            )
            query.processAllAvailable()
    finally:
        query.stop()


def stream_load_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load incoming extract files into the store at ``out_dir`` with exactly-once semantics."""
    store = open_store(Tables(spark, data_dir), out_dir)
    run_query(
        spark, build_load_writer(read_extract_stream(spark, data_dir), store), every
    )
    return count_streamed_by_supplier(store)


def stream_migrate_orders(
    spark: SparkSession, data_dir: str, instalments: int = 3
) -> DataFrame:
    """Replay a stored extract through the streaming load in chunks, with one restart.

    The replay populates a new, isolated store in ``src_seq`` order and restarts halfway through.
    Use it before deployment to verify that streaming produces the same tables as one batch load.
    """
    tables = Tables(spark, data_dir)
    root = open_store(tables, new_folder_path(spark, "replay")).root
    chunk_dirs = write_extract_chunks(
        tables.read_raw(EXTRACT), instalments, f"{root}/outbox"
    )
    midpoint = (len(chunk_dirs) + 1) // 2
    for run_chunks in (chunk_dirs[:midpoint], chunk_dirs[midpoint:]):
        _replay_chunks(Store(spark, root), f"{root}/inbox", run_chunks)
    return count_streamed_by_supplier(Store(spark, root))
