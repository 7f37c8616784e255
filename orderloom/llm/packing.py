"""Pack documents into training sequences with little padding and no unnecessary splits."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import bin_search
from orderloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from orderloom.llm.narrow_joins import join_narrow
from orderloom.llm.tasks import (
    Columns,
    select_id_and_text,
    map_partitions,
    map_slices,
    ensure_parallelism,
)
from orderloom.llm.tokens import TOKEN_SLICE_BYTES, checksums, broadcast_encoder
from orderloom.operators.reuse import materialize_with_metrics

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def pack_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_file: str | None = None,
    keep_ids: bool = True,
    pieces_per_task: int = 20_000,
) -> DataFrame:
    """Assign each document piece a ``sequence_id`` and an ``offset`` within that sequence.

    Each document is tokenized and terminated with ``end_id``; null or empty text yields only that
    id. Only documents longer than ``capacity`` tokens are split, into full pieces plus a remainder.
    Each row has ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length``,
    ``ids_crc32`` and, if ``keep_ids`` is set, ``ids``. Every input row is packed, even if its id is
    null or duplicated.

    Pieces are partitioned round-robin, regardless of id or source, and each partition is packed
    independently. This costs little packing efficiency, since a partition with thousands of pieces
    has roughly the same length distribution as the full dataset.
    """
    split_docs = _split_documents(docs, capacity, end_id, tokenizer_file, keep_ids)
    pieces, metrics = materialize_with_metrics(
        split_docs.withColumn("row", F.monotonically_increasing_id()), pieces="count(*)"
    )
    num_partitions = max(1, math.ceil(metrics["pieces"] / pieces_per_task))
    partitioned = pieces.drop("ids").repartition(num_partitions)
    schema = f"{PIECE_SCHEMA}, row bigint, sequence_id bigint, offset bigint"
    packed = map_partitions(
        partitioned, partial(_pack_partition, capacity=capacity), schema
    )
    packed = packed.withColumn(
        "sequence_id", F.col("sequence_id") * num_partitions + F.spark_partition_id()
    )
    if keep_ids:
        packed = join_narrow(
            pieces, packed.select("row", "sequence_id", "offset"), "row"
        )
    return packed.drop("row")


def _pack_partition(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[Columns]:
    """Bin-pack the pieces in one partition using only their lengths."""
    batches = list(batches)
    if not batches:
        return
    # Input order is nondeterministic, so sort to ensure task retries produce the same packing.
    sort_keys = [
        (name, "ascending") for name in ("doc_id", "piece", "ids_crc32", "row")
    ]
    pieces = pa.concat_batches(batches).sort_by(sort_keys)
    lengths = pieces["length"].to_numpy()
    sequence_ids, offsets = np.empty((2, len(pieces)), np.int64)
    for bin_id, indices in enumerate(bin_search.pack(lengths.tolist(), capacity)):
        sequence_ids[indices], offsets[indices] = (
            bin_id,
            sizes_to_offsets(lengths[indices])[:-1],
        )
    yield dict(
        zip(pieces.column_names, pieces.columns),
        sequence_id=sequence_ids,
        offset=offsets,
    )


def _split_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_file: str | None,
    keep_ids: bool,
) -> DataFrame:
    encoder = broadcast_encoder(docs.sparkSession, end_id, tokenizer_file)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = encoder.value.encode(batch["text"])
        piece_counts = -(-np.diff(offsets) // capacity)
        row_indices = parent_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        bounds = np.append(
            offsets[row_indices] + piece_indices * capacity, len(token_ids)
        )
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": np.diff(bounds),
            "ids_crc32": checksums(token_ids, bounds),
            **({"ids": to_list_array(token_ids, bounds)} if keep_ids else {}),
        }

    schema = f"{PIECE_SCHEMA}, ids array<int>" if keep_ids else PIECE_SCHEMA
    return map_slices(
        select_id_and_text(ensure_parallelism(docs)),
        split_batch,
        schema,
        TOKEN_SLICE_BYTES,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
