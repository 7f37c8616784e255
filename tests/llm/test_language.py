from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.language import (
    Ftrl,
    fit_language_classifier,
    fit_temperature,
    gram_counts,
    identify_languages,
    filter_by_language,
)
from orderloom.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_sample_rows,
    table,
)
from tests.support import assert_same_rows


def random_greek_text(num_words: int, seed: int) -> str:
    """Generate random words in the Greek alphabet to simulate a second language."""
    return random_text(num_words, seed).translate(
        {ord("a") + n: ord("α") + n for n in range(26)}
    )


def labelled(spark, rows):
    return table(spark, {"lang": pa.string(), "text": pa.string()}, rows)


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [("la", random_text(80, n)) for n in range(100)] + [
        ("el", random_greek_text(80, n)) for n in range(100)
    ]
    return fit_language_classifier(
        labelled(spark, [*rows, (None, "unlabelled"), ("xx", None), ("yy", "42")])
    )


def test_ngram_counts_ignore_case_and_punctuation():
    actual, expected = (
        sorted(zip(*gram_counts(text))) for text in ("Abab, 12 ab!", "abab ab")
    )
    assert actual == expected and sum(count for _, count in actual) == 9 + 8 + 7 + 6


def test_l1_penalty_zeroes_uninformative_features():
    values = np.full(2, 0.7, np.float32)
    examples = [(np.array([n % 2, 2 + n]), values, n % 2) for n in range(400)]
    weights = Ftrl(l1=1.0).fit(examples, classes=2)
    assert weights[0, 0] > 1 and weights[1, 1] > 1 and not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5_000, 4))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_prediction_uses_full_text(classifier):
    assert classifier.languages == ["el", "la"]
    assert (
        classifier.predict(f"{random_greek_text(1_000, 1)} {random_text(20_000, 2)}")[0]
        == "la"
    )


def test_handles_edge_case_documents(spark, classifier):
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (9, random_greek_text(30, 500))])
    predictions = identify_languages(docs_df, classifier).collect()
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert_same_rows(
        undetermined, [(doc_id, 0.0) for doc_id in (1, 2, 3, None, -(2**63))]
    )
    assert len(predictions) == docs_df.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert filter_by_language(docs_df, classifier).count() == len(predictions) - len(
        undetermined
    )
    assert_same_rows(
        filter_by_language(docs_df, classifier, 0.9, ["el"]),
        docs_df.filter("doc_id = 9"),
    )


def test_untrained_classifier_predicts_undetermined(spark):
    untrained = fit_language_classifier(labelled(spark, []))
    assert untrained.predict("words") == ("und", 0.0)
    assert identify_languages(documents(spark, []), untrained).collect() == []


def test_learns_language_with_only_duplicate_documents(spark):
    rows = [("el", random_greek_text(50, 1))] * 600 + [
        ("la", random_text(50, n)) for n in range(600)
    ]
    model = fit_language_classifier(labelled(spark, rows), max_examples=20)
    assert model.predict(random_greek_text(50, 1))[0] == "el"


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    languages = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == languages[row.doc_id] for row in held_out])
    assert (
        accuracy > 0.98
        and abs(accuracy - np.mean([row.score for row in held_out])) < 0.02
    )

    relabel_expr = "if(crc32(string(doc_id)) % 3 = 1, 'zz', lang) AS lang"
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").selectExpr(
        "doc_id", "text", relabel_expr
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(document_languages(spark, str(tmp_path)), map(tuple, rows))
