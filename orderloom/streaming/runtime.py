"""Helpers to read the extract as a stream and commit each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderloom.model import EXTRACT
from orderloom.session import is_single_machine
from orderloom.sources.scans import empty_strings_to_null
from orderloom.sources.store import Change, Store
from orderloom.sources.tables import table_path

MAX_BYTES_PER_BATCH = 256 << 30

# State grows unbounded without a watermark, so keep it on disk in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_extract_stream(
    spark: SparkSession, data_dir: str, max_bytes: int | None = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read the extract in ``data_dir`` as a file stream, using its declared schema."""
    reader = spark.readStream.schema(EXTRACT.ddl)
    reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # A file stream needs a directory or a glob. Use a glob so that a single file also matches.
    parent, _, name = table_path(str(data_dir), EXTRACT).rpartition("/")
    return empty_strings_to_null(reader.parquet(f"{parent}/{{{name}}}"), EXTRACT)


def create_checkpointed_writer(
    stream_df: DataFrame, out_dir: str, name: str
) -> DataStreamWriter:
    """Create a writer that checkpoints under ``out_dir``, keeping progress and output together."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{out_dir}/checkpoints/{name}"
    )


def create_store_writer(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[Change, DataFrame], None],
) -> DataStreamWriter:
    """Create an update-mode writer that commits each micro-batch to the store as one change."""

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has(f"{name}/{batch_id}"):
            # The batch is already committed, but must still run to advance the streaming state.
            batch.write.format("noop").mode("append").save()
            return
        change = store.begin(f"{name}/{batch_id}")
        write_batch(change, batch)
        # Spark only replays the latest micro-batch, so older batch ids can be dropped.
        change.commit(forget=[f"{name}/{batch_id - 1}"])

    return (
        create_checkpointed_writer(stream_df, store.root, name)
        .outputMode("update")
        .foreachBatch(commit_batch)
    )


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store settings while a query starts."""
    defaults = dict(STATE_SETTINGS)
    if is_single_machine(spark):
        # Each shuffle partition has its own state store, and these are never coalesced.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_query(
    spark: SparkSession, writer: DataStreamWriter, every: str | None = None
) -> None:
    """Process all available data and stop, or keep running at the trigger interval ``every``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _default_state_settings(spark):
        query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
