"""Deduplicate passages across a corpus using the digests of content-defined chunks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderloom.llm.arrays import whitespace_mask, splitmix64
from orderloom.llm.chunking import chunk_texts
from orderloom.llm.tasks import (
    Columns,
    select_id_and_text,
    map_slices,
    ensure_parallelism,
    make_text_udf,
)
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import materialize
from orderloom.sources.folders import ScratchFolder

_CHUNKS_SCHEMA = (
    "doc_id bigint, text_key int, start int, size int, digest bigint, again boolean"
)
_CLEANED_TYPE = (
    "struct<text: string, removed: array<struct<start: bigint, end: bigint>>>"
)


def remove_repeated_passages(
    docs: DataFrame, radius: int = 20, min_bytes: int = 120
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, and the ``removed`` spans in code points.

    Texts are split into chunks of about ``2 * radius`` bytes. A chunk is a duplicate if its digest
    appears in a document with a lower id, or earlier in the same document. Runs of duplicate
    chunks are removed if they span at least ``min_bytes``; shorter runs are common phrases or
    single lines. One or two chunks remain at each end of a duplicate passage, where chunk
    boundaries depend on the surrounding text. The defaults allow for this and detect passages of
    about fifty words or more.

    Runs of ASCII whitespace are compared as a single space, so rewrapped or reindented passages
    still match. The remaining text keeps its original whitespace.

    Null text becomes an empty string. Rows with a null id cannot be ordered and are left
    unchanged. Rows with the same id are not compared with each other, so duplicate rows produce
    identical output.
    """
    if not 1 <= radius <= 2_000:
        raise ValueError("radius must be from 1 to 2000")
    # text_key distinguishes different texts that share a doc_id.
    texts = select_id_and_text(ensure_parallelism(docs)).withColumn(
        "text_key", F.hash("text")
    )
    with ScratchFolder(docs.sparkSession) as scratch:
        chunks = materialize(
            _build_chunks(texts.filter("doc_id IS NOT NULL"), radius), scratch
        )
        runs = materialize(
            _find_duplicate_runs(_find_duplicate_chunks(chunks), min_bytes)
        )
    remove_runs_udf = make_text_udf(
        docs.sparkSession, _remove_runs_batch, _CLEANED_TYPE
    )
    texts_with_runs = texts.join(runs, ["doc_id", "text_key"], "left")
    cleaned = texts_with_runs.select(
        "doc_id", remove_runs_udf("text", "starts", "ends").alias("cleaned")
    )
    return cleaned.select("doc_id", "cleaned.*")


def _collapse_whitespace(data: bytes) -> bytes:
    return b" ".join(data.split())


def _original_offsets(data: bytes) -> np.ndarray:
    """Map byte offsets in the whitespace-collapsed text, including its end, back to ``data``."""
    keep_mask = ~whitespace_mask(np.frombuffer(data, np.uint8))
    keep_mask[1:] |= keep_mask[:-1].copy()
    return np.append(np.flatnonzero(keep_mask), len(data))


def _build_chunks(texts: DataFrame, radius: int) -> DataFrame:
    def chunk_and_hash(batch: pa.RecordBatch) -> Columns:
        data = list(
            map(_collapse_whitespace, batch["text"].cast(pa.binary()).to_pylist())
        )
        rows, starts, ends = chunk_texts(data, radius)
        spans = zip(rows.tolist(), starts.tolist(), ends.tolist())
        digests = np.fromiter(
            (xxh3_64_intdigest(data[row][start:end]) for row, start, end in spans),
            np.uint64,
        )
        is_duplicate = np.ones(len(rows), bool)
        is_duplicate[
            np.unique(digests ^ splitmix64(rows.astype(np.uint64)), return_index=True)[
                1
            ]
        ] = False
        # Duplicates within a text need no digest lookup, so emit each run of them as one row.
        run_starts = np.flatnonzero(~(is_duplicate & np.roll(is_duplicate, 1)))
        return {
            "doc_id": batch["doc_id"].take(rows[run_starts]),
            "text_key": batch["text_key"].take(rows[run_starts]),
            "start": starts[run_starts],
            "size": np.add.reduceat(ends - starts, run_starts),
            "digest": digests[run_starts].view(np.int64),
            "again": is_duplicate[run_starts],
        }

    return map_slices(texts, chunk_and_hash, _CHUNKS_SCHEMA)


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return all but the first chunk for each digest. Frequent digests are aggregated map-side."""
    first_in_doc = chunks.filter("NOT again").drop("again")
    digest_stats = first_in_doc.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("holders")
    )
    shared_digests = materialize(digest_stats.filter("holders > 1").drop("holders"))
    cross_doc_duplicates = lookup_join(
        first_in_doc, shared_digests, "digest", "doc_id"
    ).filter("doc_id > first_id")
    span_cols = ["doc_id", "text_key", "start", "size"]
    return cross_doc_duplicates.select(span_cols).union(
        chunks.filter("again").select(span_cols)
    )


def _find_duplicate_runs(duplicate_chunks: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``starts`` and ``ends`` of each text's duplicate runs of at least ``min_bytes``.

    The size of these arrays is bounded by the length of the text.
    """
    boundaries = duplicate_chunks.groupBy("doc_id", "text_key").agg(
        F.expr("collect_list(start) AS starts"),
        F.expr("collect_list(start + size) AS ends"),
    )
    # Merge adjacent chunks into runs by dropping offsets that are both an end and a start.
    runs = boundaries.selectExpr(
        "doc_id",
        "text_key",
        "sort_array(array_except(starts, ends)) AS start",
        "sort_array(array_except(ends, starts)) AS end",
    )
    long_runs = (
        f"filter(arrays_zip(start, end), run -> run.end - run.start >= {min_bytes:d})"
    )
    runs = runs.selectExpr("doc_id", "text_key", f"explode(array({long_runs})) AS runs")
    return runs.filter("size(runs) > 0").selectExpr(
        "doc_id", "text_key", "runs.start AS starts", "runs.end AS ends"
    )


def _remove_runs_batch(
    texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> list[tuple[str, list]]:
    return list(
        map(_remove_runs, texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
    )


def _remove_runs(
    text: str, starts: list[int] | None, ends: list[int] | None
) -> tuple[str, list]:
    """Return the remaining text and the removed spans.

    ``starts`` and ``ends`` are byte offsets into the whitespace-collapsed text.
    """
    if not starts:
        return text, []
    data = text.encode()
    retained_parts = []
    removed_spans = []
    byte_offset = char_offset = 0
    for start, end in _original_offsets(data)[np.column_stack([starts, ends])].tolist():
        retained_parts.append(data[byte_offset:start].decode())
        char_start = char_offset + len(retained_parts[-1])
        byte_offset = end
        char_offset = char_start + len(data[start:end].decode())
        removed_spans.append((char_start, char_offset))
    return "".join(retained_parts) + data[byte_offset:].decode(), removed_spans
