"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import crf, span_tagger
from orderloom.llm.lstm import BiLstm
from orderloom.llm.pii import (
    LABELS_TYPE,
    find_pii,
    detect_spans,
    fit_pii_tagger,
    label_examples,
    redact_pii,
)
from orderloom.llm.pii_examples import generate_examples
from orderloom.llm.pii_rules import KINDS, find_rule_spans
from orderloom.llm.queries import personal_data_spans
from orderloom.llm.span_tagger import CORE_CHARS, TrainingConfig
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows

# Reference regexes for the standard PII formats.
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = (
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    )
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    train_df = spark.read.parquet(f"{sample_dir}/documents.parquet").filter(
        "doc_id < 800"
    )
    return fit_pii_tagger(label_examples(train_df))


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.+- (é_0", "b.c", "x@y.z", "25", "1.2.3", "999", "0000000", "+1"]
        )
    )
)
def test_rules_match_reference_regexes(parts):
    assert find_rule_spans("".join(parts)) == reference_pii_spans("".join(parts))


def test_rules_avoid_excessive_backtracking_on_long_runs():
    assert (
        find_rule_spans("a" * 10**6 + " " + "1" * 10**6 + ".1.1.1 +" + "2 " * 10**5)
        == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(symbols=5, width=3, units=4, tags=3, random=rng)
    network.embedding, network.weights, network.readout = (
        p.astype(float) for p in network.parameters()
    )
    transitions = rng.normal(size=(3, 3))
    symbols = rng.integers(5, size=(9, 2))
    tags = rng.integers(3, size=(9, 2))
    forward_cache = []
    _, d_scores, d_transitions = crf.loss_and_gradients(
        network.scores(symbols, forward_cache), transitions, tags
    )
    gradients = [*network.gradients(symbols, forward_cache, d_scores), d_transitions]
    for parameter, gradient in zip([*network.parameters(), transitions], gradients):
        epsilon = rng.normal(0, 1e-6, parameter.shape)
        losses = []
        for delta in (epsilon, -2 * epsilon, epsilon):
            parameter += delta
            losses.append(
                crf.loss_and_gradients(network.scores(symbols), transitions, tags)[0]
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * epsilon).sum(), rel=1e-4
        )


def test_decoding_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(5, 3, 200))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0] += np.linspace(0, 8, 200)
    paths = np.array(list(product(range(3), repeat=5)))
    path_scores = scores[np.arange(5), paths].sum(axis=1)
    path_scores += transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)[:, None]
    assert (
        crf.decode_tags(scores, transitions).T == paths[path_scores.argmax(axis=0)]
    ).all()


def test_blockwise_decoding_matches_full_sequence_decoding():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(1_200, 5, 3))
    transitions = 2 * rng.normal(size=(5, 5))
    blocks = scores.transpose(2, 0, 1).reshape(-1, 4, 5).transpose(1, 2, 0)
    blockwise_tags = crf.decode_tags_blockwise(
        blocks, np.arange(900) % 300 > 0, transitions
    )
    assert (
        blockwise_tags.T.ravel() == crf.decode_tags(scores, transitions).T.ravel()
    ).all()


def test_exact_match_precision_and_recall_on_held_out_spans(tagger, sample_dir):
    held_out = [
        doc for doc in read_sample_rows(sample_dir, "documents") if doc["doc_id"] >= 800
    ]
    texts, labels = zip(
        *(
            example
            for doc in held_out
            for example in generate_examples(doc["text"], 6, doc["doc_id"])
        )
    )
    preds = tagger.tag(texts)
    num_correct = sum(
        len(set(pred) & set(expected)) for pred, expected in zip(preds, labels)
    )
    assert num_correct >= 0.9 * sum(map(len, labels)) and num_correct >= 0.9 * sum(
        map(len, preds)
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("email", "maria [at] example [dot] org"),
        ("phone", "(202) 555-0143"),
        ("ip", "192[.]0[.]2[.]146"),
        ("ip", "2001:db8:85a3:8d3:1319:8a2e:370:7348"),
        ("card", "4012.8888.8888.1881"),
    ],
)
def test_tagger_detects_formats_missed_by_rules(tagger, kind, value):
    assert detect_spans([f"that is {value} for the rest"], tagger) == [
        [(kind, 8, 8 + len(value), False)]
    ]


def test_span_is_detected_once_regardless_of_window_boundaries(tagger, monkeypatch):
    monkeypatch.setattr(span_tagger, "WINDOWS_AT_A_TIME", 7)
    value = "(202) 555-0143"
    filler = "the other one and " * 50
    starts = range(CORE_CHARS - 45, CORE_CHARS + 30)
    texts = [f"{filler[-start:]}{value} {filler}" for start in starts]
    assert tagger.tag(texts) == [
        [("phone", start, start + len(value))] for start in starts
    ]


def test_tagger_learns_new_entity_types_from_labelled_spans(spark):
    def make_example(seed: int) -> tuple[str, list[tuple]]:
        prefix, value = random_text(3, seed), f"PX#{seed * 7919 % 10_000:04d}"
        return f"{prefix} {value} {random_text(4, -seed)}", [
            ("passport", len(prefix) + 1, len(prefix) + 8)
        ]

    rows = [*map(make_example, range(300)), (None, None), ("no spans", None)]
    examples_df = spark.createDataFrame(rows, f"text string, spans {LABELS_TYPE}")
    text, spans = make_example(1_000)
    assert fit_pii_tagger(examples_df, training=TrainingConfig(steps=120)).tag(
        [text]
    ) == [spans]


def test_redacts_only_pii_in_edge_case_rows(spark, tagger):
    pii_text = "mail kim@example.com, +4222222222222 or 192.0.2.1."
    redacted = "mail [EMAIL], [PHONE] or [IP]."
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (None, pii_text), (4, f"{LONG_TEXT} {pii_text}")]
    )
    expected_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (None, redacted), (4, f"{LONG_TEXT} {redacted}")]
    )
    assert_same_rows(redact_pii(docs_df, tagger), expected_df)
    counts_df = find_pii(docs_df, tagger).selectExpr("doc_id", "size(spans)")
    assert_same_rows(
        counts_df,
        [*((doc_id, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS), (None, 4), (4, 4)],
    )


def test_tagger_fit_on_empty_table_falls_back_to_rules(spark):
    empty_df = documents(spark, [])
    untrained_tagger = fit_pii_tagger(label_examples(empty_df))
    assert find_pii(empty_df, untrained_tagger).collect() == []
    assert detect_spans(["to kim@example.com"], untrained_tagger) == [
        [("email", 3, 18, True)]
    ]


def test_job_detects_all_standard_formats_without_false_positives_in_prose(
    spark, sample_dir
):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, sample_dir).collect()
    }
    for doc in read_sample_rows(sample_dir, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], reference_pii_spans(doc["text"])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(s[0] == k for s in spans) for k in KINDS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", doc["text"])
