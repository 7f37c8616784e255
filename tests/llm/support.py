"""Synthetic documents for the corpus tests, and readers for the sample tables."""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from orderloom import crosscheck

# Column names that the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = """
    best block class_id count digest draw host hub key matches n_tokens offset place query_id rank
    row row_id score sequence_id spans start target template text_key weight word
""".split()


def random_text(num_words: int, seed: int) -> str:
    """Generate random words, so that texts with different seeds have no passages in common."""
    rng = Random(str(seed))
    letters = string.ascii_lowercase
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


LONG_TEXT = random_text(200_000, seed=-1)

# Null and empty texts, a very long text and word, duplicate rows and ids, and extreme and null ids.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, LONG_TEXT),
    (5, "x" * 100_000),
    (6, "Ünïcödé 漢字 🙂 İstanbul \x00 it's <|endoftext|>"),
    (7, random_text(60, seed=-7)),
    (7, random_text(60, seed=-7)),
    (8, random_text(60, seed=-8)),
    (8, random_text(60, seed=-9)),
    (None, random_text(60, seed=-10)),
    (None, None),
    (-(2**63), "12 + 34"),
    (2**63 - 1, random_text(3, seed=-11)),
]


def table(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with ``CLASHING_COLUMNS`` appended, coalesced to three partitions."""
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], data_type)
        for i, (name, data_type) in enumerate(schema.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows)


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_reference_sql(statement: str, data_dir: str) -> list[tuple]:
    """Run one of the package's SQL statements in DuckDB and return the rows."""
    connection = duckdb.connect()
    connection.create_function(
        "crc32",
        lambda texts: pa.array(
            [zlib.crc32(text.encode()) for text in texts.to_pylist()]
        ),
        ["VARCHAR"],
        "BIGINT",
        type="arrow",
    )
    for table_name in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(crosscheck.build_query(statement)).fetchall()


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(file)


def reference_token_ids(
    texts: Iterable[str | None], eos_id: int, file: str | None = None
) -> list[list[int]]:
    """Encode each text directly with the tokenizer and append ``eos_id``."""
    tokenizer = _tokenizer(file or tokenizer_file())
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def crc32_of(ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())
