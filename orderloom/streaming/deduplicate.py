"""Streaming deduplication of redelivered extract records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import EXTRACT
from orderloom.sources.folders import new_folder_path
from orderloom.sources.scans import scan
from orderloom.sources.tables import table_path
from orderloom.streaming.runtime import (
    create_checkpointed_writer,
    read_extract_stream,
    run_query,
)

NUM_SALT_BUCKETS = 1_024


def first_deliveries(extract_df: DataFrame) -> DataFrame:
    """Deduplicate records by event time and string columns.

    The state store holds a SHA-256 fingerprint instead of the values. Streaming ``dropDuplicates``
    shuffles all duplicates to one task, so a salted pass first limits skew by reducing each record
    to at most ``NUM_SALT_BUCKETS`` copies.
    """
    record_expr = f"to_json(struct(unix_micros(recorded_at), array({', '.join(EXTRACT.text_columns)})))"
    salted_df = extract_df.selectExpr(
        "*",
        f"unhex(sha2({record_expr}, 256)) AS fingerprint",
        f"pmod(hash(src_seq), {NUM_SALT_BUCKETS}) AS salt",
    )
    partially_deduped_df = salted_df.dropDuplicates(["fingerprint", "salt"])
    return partially_deduped_df.dropDuplicates(["fingerprint"]).drop(
        "fingerprint", "salt"
    )


def stream_deduplicate_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each distinct record to an extract in ``out_dir`` once, dropping redeliveries."""
    out_dir = out_dir or new_folder_path(spark, "first-deliveries")
    path = table_path(out_dir, EXTRACT)
    writer = create_checkpointed_writer(
        first_deliveries(read_extract_stream(spark, data_dir)), out_dir, "deliveries"
    )
    run_query(spark, writer.format("parquet").option("path", path), every)
    return scan(spark, EXTRACT, path).drop("batch_id")
