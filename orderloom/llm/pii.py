"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Rules match standard formats. A character-level BiLSTM-CRF also runs on every text to catch what the
rules miss, such as ``name [at] host [dot] org``, IPv6 and phone numbers without a country code.
"""

from __future__ import annotations

import ipaddress
import re
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.pii_examples import EXAMPLE_CHARS, generate_examples
from orderloom.llm.pii_rules import (
    Span,
    extract_digits,
    is_card,
    is_ipv4,
    find_rule_spans,
)
from orderloom.llm.span_tagger import SpanTagger, TrainingConfig
from orderloom.llm.tasks import (
    SAMPLE_HASH_RANGE,
    Columns,
    map_slices,
    ensure_parallelism,
    text_sample_hash,
    make_text_udf,
    sanitize_text,
)

LABELS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
FINDINGS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>"
)

_EMAIL_AT_PATTERN = re.compile(r"\w ?(?:@|[\[(]at[\])]) ?\w")
_EMAIL_DOT_PATTERN = re.compile(r"(?:\.|[\[(]dot[\])] ?)\w")


def label_examples(
    docs: DataFrame, num_docs: int = 1_000, num_examples: int = 16_000
) -> DataFrame:
    """Generate about ``num_examples`` auto-labelled training rows of ``text`` and ``spans``.

    The surrounding context comes from a hash-based sample of about ``num_docs`` texts.
    """
    texts = docs.select(sanitize_text()).withColumn("draw", text_sample_hash())
    distinct_count = max(1, texts.select(F.approx_count_distinct("draw")).first()[0])
    sample = texts.filter(
        F.col("draw") < SAMPLE_HASH_RANGE * num_docs / distinct_count
    ).distinct()
    examples_per_doc = max(1, num_examples // min(distinct_count, num_docs))

    def label_batch(batch: pa.RecordBatch) -> Columns:
        rows = [
            row
            for doc in batch.to_pylist()
            for row in generate_examples(doc["text"], examples_per_doc, doc["draw"])
        ]
        return {
            "text": [text for text, _ in rows],
            "spans": [spans for _, spans in rows],
        }

    return map_slices(sample, label_batch, f"text string, spans {LABELS_TYPE}")


def fit_pii_tagger(
    labelled: DataFrame,
    max_examples: int = 20_000,
    max_example_chars: int = 20 * EXAMPLE_CHARS,
    training: TrainingConfig = TrainingConfig(),
) -> SpanTagger:
    """Train a tagger on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Spans can be of any kind. Long texts are split into chunks of ``max_example_chars``, and at most
    ``max_examples`` chunks are sampled by hash. Null texts and chunks containing a partial span are
    skipped. If the training data has no spans, the tagger detects nothing and only the rules apply.
    """
    size = max_example_chars
    starts_expr = f"explode(sequence(0, length(text) - 1, {size:d})) AS first"
    chunks = labelled.filter("text != ''").selectExpr("text", "spans", starts_expr)
    overlaps = f"s.kind IS NOT NULL AND s.start < least(s.end, first + {size}) AND s.end > first"
    shifted = "struct(s.kind AS kind, s.start - first AS start, s.end - first AS end)"
    chunks = chunks.selectExpr(
        f"substr(text, first + 1, {size}) AS text",
        f"transform(filter(coalesce(spans, array()), s -> {overlaps}), s -> {shifted}) AS spans",
    ).filter("forall(spans, s -> s.start >= 0 AND s.end <= length(text))")
    sample = chunks.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    examples = [(text, [Span(*span) for span in spans]) for text, spans in sample]
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    return SpanTagger(kinds, training).fit(examples)


def _is_plausible(kind: str, value: str) -> bool:
    """Validate constraints the model cannot check, such as digit counts, ranges and checksums."""
    if kind == "email":
        at_match = _EMAIL_AT_PATTERN.search(value.lower())
        return bool(
            at_match and _EMAIL_DOT_PATTERN.search(value.lower(), at_match.end())
        )
    if kind == "ip" and ":" in value:
        try:
            return bool(int(ipaddress.IPv6Address(value)) and extract_digits(value))
        except ValueError:
            return False
    if kind in ("ip", "card", "phone") and re.search(r"[^0-9 ()\[\]./+-]", value):
        return False
    if kind == "ip":
        return value.count(".") == 3 and is_ipv4(value)
    if kind == "card":
        return is_card(value)
    return kind != "phone" or 9 <= len(extract_digits(value)) <= 15


def detect_spans(
    texts: Sequence[str], tagger: SpanTagger
) -> list[list[tuple[str, int, int, bool]]]:
    """Return sorted spans per text: rule matches, plus tagger spans that overlap none of them."""
    results = []
    for text, predictions in zip(texts, tagger.tag(texts)):
        rule_spans = find_rule_spans(text)
        starts = [span.start for span in rule_spans]
        max_ends = [0, *accumulate((span.end for span in rule_spans), max)]
        tagger_spans = [
            (kind, start, end, False)
            for kind, start, end in predictions
            if max_ends[bisect_left(starts, end)] <= start
            and _is_plausible(kind, text[start:end])
        ]
        results.append(
            sorted(
                [*((*span, True) for span in rule_spans), *tagger_spans],
                key=lambda span: span[1],
            )
        )
    return results


def find_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``by_rule``).

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start, then by kind
    (email, ip, card, phone). Null or empty text has no spans. Rows are processed independently,
    regardless of id, with no shuffle.
    """
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)
    detect_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: detect_spans(texts.to_pylist(), tagger_bc.value),
        FINDINGS_TYPE,
    )
    return ensure_parallelism(docs).select(
        "doc_id", detect_udf(sanitize_text()).alias("spans")
    )


def redact_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Other columns and null texts are unchanged.
    """
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)

    def redact(texts: pa.Array) -> list[str]:
        texts = texts.to_pylist()
        return list(map(_redact_spans, texts, detect_spans(texts, tagger_bc.value)))

    redacted = make_text_udf(docs.sparkSession, redact, "string")(sanitize_text())
    return ensure_parallelism(docs).withColumn(
        "text", F.when(F.col("text").isNotNull(), redacted)
    )


def _redact_spans(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, pos = [], 0
    for kind, start, end, _ in spans:
        if start >= pos:
            parts += [text[pos:start], f"[{kind.upper()}]"]
        pos = max(pos, end)
    return "".join(parts) + text[pos:]
