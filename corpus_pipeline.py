"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage consumes the full output of the previous one. Outputs are checkpointed to Parquet and
read back, so losing an executor recomputes at most part of one stage. Every stage except the last
preserves its input columns, regardless of their names. Texts are never truncated, and an empty
input produces an empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.corpus import read_table
from orderloom.llm.decontamination import decontaminate
from orderloom.llm.language import fit_language_classifier, filter_by_language
from orderloom.llm.near_duplicates import drop_near_duplicates
from orderloom.llm.packing import pack_documents
from orderloom.llm.pii import fit_pii_tagger, label_examples, redact_pii
from orderloom.llm.queries import PACKED_END_ID, SEQUENCE_TOKENS
from orderloom.session import build_session
from orderloom.sources.folders import new_folder_path
from orderloom.sources.scans import save


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in ``sf_dir``.

    Texts with no letters, including null and empty ones, are dropped. If there are no labels, only
    those are dropped. Rows are classified by text alone, ignoring their id and label.
    """
    classifier = fit_language_classifier(read_table(spark, sf_dir, "documents"))
    if not classifier.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, classifier)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Null and empty texts form one group. One row is kept per id; all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of an item in the ``benchmark`` table.

    Null and empty texts are kept. Rows are checked independently, even with null or duplicate ids.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars`` if present.

    All rows are kept, including duplicates. A null text stays null and has a null ``n_chars``.
    """
    redacted_df = redact_pii(docs, fit_pii_tagger(label_examples(docs)))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token ids, a position in a training sequence.

    Every row is packed regardless of its id. A null or empty text yields only the end token id.
    """
    return pack_documents(docs, SEQUENCE_TOKENS, PACKED_END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output under ``out_dir``."""
    out_dir = out_dir or new_folder_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="the folder with documents and benchmark")
    parser.add_argument("out_dir", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
