"""Store token ids as Parquet list columns, laid out for selective reads.

A dataset is a directory with two tables:

* ``tokens`` holds each document's ``ids``, sorted by ``doc_id`` in small row groups and pages.
  Parquet's page index records the id range of each page, so a filter on ``doc_id`` decodes only
  the pages that hold those documents.
* ``index`` holds each document's ``start`` offset in the concatenated token stream. It is built
  without reading any token ids and is written last, so it also serves as the completion marker.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import sizes_to_offsets
from orderloom.llm.tasks import Columns, select_id_and_text, map_partitions
from orderloom.llm.tokens import checksums, tokenize
from orderloom.operators.ordering import sort_with_position
from orderloom.operators.sizes import MEGABYTE, estimate_size_bytes

TOKENS_SCHEMA = "doc_id bigint, row_id bigint, n_tokens bigint, ids array<int>"
INDEX_SCHEMA = "doc_id bigint, row_id bigint, start bigint, n_tokens bigint"


@dataclass(frozen=True)
class FileLayout:
    """Size and encoding settings for the Parquet files.

    ``dictionary`` encoding stores each id in the fewest bits needed for its row group. ``delta``
    encoding bit-packs differences and has no dictionary to load before the first page; Parquet
    also falls back to it when dictionary encoding is not effective.
    """

    encoding: str = "dictionary"
    text_bytes_per_file: int = 64 * MEGABYTE
    row_group_bytes: int = 8 * MEGABYTE
    page_bytes: int = MEGABYTE // 2
    page_rows: int = 128

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding: {self.encoding}")

    def writer_options(self) -> dict[str, str]:
        return {
            "compression": "snappy",
            # Parquet v2 delta-encodes integers that are not dictionary-encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.page_rows),
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    layout: FileLayout = FileLayout(),
) -> TokenFiles:
    """Tokenize every row and write the dataset to ``path``, which must be a new location.

    A null or empty text is stored as just ``end_id``. Rows with a null id sort first. Rows with
    duplicate ids are all stored, ordered by text hash and distinguished by ``row_id``.
    """
    spark = docs.sparkSession
    size_bytes = estimate_size_bytes(docs)
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / MEGABYTE)
    )
    num_files = max(1, parallelism, math.ceil(size_bytes / layout.text_bytes_per_file))
    # Sort before tokenizing so that range partition sampling does not run the tokenizer.
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(num_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokens = tokenize(sorted_docs, end_id, tokenizer_file).selectExpr(
        "doc_id", "monotonically_increasing_id() AS row_id", "n_tokens", "ids"
    )
    tokens.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

    dataset = TokenFiles(spark, path)
    token_counts = sort_with_position(dataset.tokens().drop("ids"), ["row_id"])
    index = token_counts.with_earlier(sums={"start": "n_tokens"})
    index.select("doc_id", "row_id", "start", "n_tokens").write.parquet(f"{path}/index")
    return dataset


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a dataset written by ``write_token_files``."""

    spark: SparkSession
    path: str

    def tokens(self) -> DataFrame:
        """Read each document's ``ids``. A filter on ``doc_id`` prunes row groups and pages."""
        return self.spark.read.schema(TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def index(self) -> DataFrame:
        """Read each document's ``start`` offset in the token stream and its ``n_tokens``."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index")

    def stream(self, start: int, stop: int) -> DataFrame:
        """Read the token range ``[start, stop)`` as ``doc_id``, ``start`` and ``ids``."""
        index_rows = self.index().filter(
            f"start < {stop:d} AND start + n_tokens > {start:d}"
        )
        min_id, max_id = index_rows.selectExpr("min(row_id)", "max(row_id)").first()
        tokens = (
            self.tokens()
            .filter(F.col("row_id").between(min_id, max_id))
            .select("row_id", "ids")
        )
        offset_expr = f"greatest({start:d} - start, 0)"
        length_expr = f"least({stop:d} - start, n_tokens) - {offset_expr}"
        return (
            tokens.join(index_rows, "row_id")
            .filter(f"{length_expr} > 0")
            .selectExpr(
                "doc_id",
                f"start + {offset_expr} AS start",
                f"slice(ids, int({offset_expr}) + 1, int({length_expr})) AS ids",
            )
        )

    def manifest(self) -> DataFrame:
        """Return ``doc_id`` and ``start``, with ``n_tokens`` and ``ids_crc32`` of the stored ids."""

        def compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                sizes = batch["ids"].value_lengths().to_numpy().astype(np.int64)
                crcs = checksums(
                    batch["ids"].flatten().to_numpy(), sizes_to_offsets(sizes)
                )
                yield {"row_id": batch["row_id"], "n_tokens": sizes, "ids_crc32": crcs}

        schema = "row_id bigint, n_tokens bigint, ids_crc32 bigint"
        row_checksums = map_partitions(
            self.tokens().select("row_id", "ids"), compute_checksums, schema
        )
        joined = row_checksums.join(self.index().drop("n_tokens"), "row_id")
        return joined.select("doc_id", "start", "n_tokens", "ids_crc32")
