"""Jobs that run each operator on a corpus directory with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.corpus import in_fold, read_table
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.language import fit_language_classifier, identify_languages
from orderloom.llm.language_model import fit_language_model, score_documents
from orderloom.llm.near_duplicates import near_duplicate_classes
from orderloom.llm.packing import pack_documents
from orderloom.llm.pii import find_pii, fit_pii_tagger, label_examples
from orderloom.llm.pii_rules import KINDS, Span
from orderloom.llm.search import top_k
from orderloom.llm.site_templates import extract_main_text
from orderloom.llm.substrings import remove_repeated_passages
from orderloom.llm.token_files import write_token_files
from orderloom.sources.folders import new_folder_path

SEQUENCE_TOKENS = 4096
PACKED_END_ID = 1
STORED_END_ID = 2
NEIGHBOURS = 20
QUERY_STRIDE = 20
QUANTIZATION_STEPS = 64


def _format_spans(spans: str, *fields: str) -> str:
    """Build SQL that formats an array of structs as a string, e.g. ``email:3:18,ip:40:49``."""
    field_refs = ", ".join(f"span.{field}" for field in fields)
    return f"array_join(transform({spans}, span -> concat_ws(':', {field_refs})), ',')"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and list the matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_matches",
        "array_min(matches.distance) AS min_distance",
        f"{_format_spans('matches', 'item_id', 'start', 'end')} AS spans",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the rule-based matches."""
    docs = read_table(spark, data_dir, "documents")
    tagged_docs = find_pii(docs, fit_pii_tagger(label_examples(docs)))
    rule_spans = "filter(spans, s -> s.by_rule)"
    return tagged_docs.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({rule_spans}, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({_format_spans(rule_spans, *Span._fields)}, 256) AS base_sha256",
        f"{_format_spans('spans', *Span._fields)} AS spans",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed spans."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed)) AS n_removed_spans",
        "aggregate(removed, 0L, (total, s) -> total + s.end - s.start) AS n_removed_chars",
        f"{_format_spans('removed', 'start', 'end')} AS removed_spans",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 neighbours of every twentieth vector by quantised inner product."""
    # Emulate floor with rint, which returns a double and so preserves NaN and infinity.
    scaled = f"{QUANTIZATION_STEPS} * double(x)"
    floored = f"rint({scaled}) - if(rint({scaled}) > {scaled}, 1, 0)"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, x -> {floored}) AS embedding"
    )
    matches = top_k(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )
    return matches.withColumn("score", F.col("score").try_cast("bigint"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest id in its cluster of exact and near duplicates."""
    clusters = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters.selectExpr("*", "doc_id != class_id AS is_duplicate")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, SEQUENCE_TOKENS, PACKED_END_ID, keep_ids=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, folds=3)
    predictions = identify_languages(
        docs, fit_language_classifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model, holding out a tenth of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, folds=10)
    scored = score_documents(docs, fit_language_model(docs.filter(~held_out)))
    perplexity = F.expr("pow(10, -score / n_tokens) AS perplexity")
    return scored.select(
        "doc_id", held_out.alias("held_out"), *scored.columns[1:], perplexity
    )


def token_file_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and return the manifest."""
    docs = read_table(spark, data_dir, "documents")
    return write_token_files(
        docs, out_dir or new_folder_path(spark, "tokens"), STORED_END_ID
    ).manifest()
