from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from orderloom.llm import language_model
from orderloom.llm.language_model import END, fit_language_model, score_documents
from orderloom.llm.log_bilinear import LogBilinear, NetworkConfig, build_contexts
from orderloom.llm.queries import language_model_scores
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, run_reference_sql
from tests.support import assert_same_rows


def test_contexts_do_not_cross_document_boundaries():
    contexts = build_contexts(
        np.array([5, 6, 7, 8, 9]), np.array([0, 3, 4, 5]), 2, padding=0
    )
    assert contexts.tolist() == [[0, 5, 6, 0, 0], [0, 0, 5, 0, 0]]


def test_network_learns_markov_chain_and_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    words = np.cumsum(rng.choice([1, 7], 1_000_000)) % 40
    contexts = build_contexts(words, np.array([0, len(words)]), 3, padding=0)
    model = LogBilinear(np.bincount(words), NetworkConfig(classes=6))
    assert model.log_probabilities(contexts, words).mean() == pytest.approx(
        -math.log(40), abs=0.01
    )

    model.learn(contexts[:, :-5_000], words[:-5_000], seen=0)
    assert model.log_probabilities(
        contexts[:, -5_000:], words[-5_000:]
    ).mean() > -1.1 * math.log(2)
    for context in contexts.T[:5]:
        log_probs = model.log_probabilities(
            np.tile(context[:, None], 40), np.arange(40)
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_out_of_lexicon_words_use_joined_counts_and_share_rare_token_probability(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 10)
    rng = Random(1)
    vocabulary = [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.choices(vocabulary, range(1, 31), k=50)) for _ in range(100)]
    model = fit_language_model(
        documents(spark, enumerate(texts)), NetworkConfig(words=4)
    )
    assert (
        len(model.lexicon.words) + model.uncommon.count() == 30
        and len(model.lexicon.words) <= 10
    )

    rare_words = [
        word
        for word in [*vocabulary, "unseen"]
        if word not in model.lexicon.words[:4].to_pylist()
    ]
    rows = sorted(
        score_documents(documents(spark, enumerate(rare_words)), model).collect()
    )
    for word, row in zip(rare_words, rows):
        count = " ".join(texts).split().count(word)
        assert row.base_score == pytest.approx(
            math.log10((count + 0.1) * 100.1 / (5_100 + 3.2) ** 2)
        )
    tokens = np.array([language_model.RARE, END])
    log_probs = model.network.log_probabilities(
        build_contexts(tokens, np.array([0, 2]), 3, END), tokens
    )
    assert sum(10**row.score for row in rows) == pytest.approx(
        math.exp(log_probs.sum()), rel=1e-4
    )


def test_scores_edge_case_documents(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    rows = score_documents(docs_df, fit_language_model(docs_df)).collect()
    token_counts = [
        (doc_id, len((text or "").split()) + 1) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in rows], token_counts)
    for row in rows:
        assert row.n_known == row.n_tokens and row.train_tokens == sum(
            n for _, n in token_counts
        )
        assert -math.inf < row.score < 0


def test_model_fit_on_empty_table_has_no_known_tokens(spark):
    model = fit_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).collect() == []
    row = score_documents(documents(spark, [(1, "two words")]), model).first()
    assert row[:5] == (1, 3, 0, 0, 0.0) and math.isfinite(row.score)


def test_job_baseline_matches_unigram_sql_and_model_beats_it_on_held_out_text(
    spark, sample_dir
):
    rows = sorted(language_model_scores(spark, sample_dir).collect())
    expected = sorted(run_reference_sql("unigram_scores", sample_dir))
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row.base_score for row in rows] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    held_out = [row for row in rows if row.held_out]
    gain_per_token = sum(row.score - row.base_score for row in held_out) / sum(
        row.n_tokens for row in held_out
    )
    assert gain_per_token > 0.15
