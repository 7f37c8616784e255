from __future__ import annotations

import re
import textwrap

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.chunking import MAX_CHUNK_RADII, chunk_texts, gear_hashes
from orderloom.llm.queries import deduplicated_passages
from orderloom.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def split_into_chunks(text: str, radius: int = 20) -> list[bytes]:
    data = text.encode()
    return [data[start:end] for _, start, end in zip(*chunk_texts([data], radius))]


def deduplicate_sequentially(texts: list[str]) -> list[str]:
    """Remove repeated passages in a single pass, tracking seen chunks across all texts."""
    seen, results = set(), []
    for text in texts:
        data = text.encode()
        # Each raw segment maps to one byte of the whitespace-normalized text.
        segments = iter(re.findall(rb"\s+|\S", data.lstrip()))
        output = [data.removesuffix(data.lstrip())]
        duplicate_run = []
        for chunk in [
            *split_into_chunks(re.sub(rb"\s+", b" ", data.strip()).decode()),
            b"",
        ]:
            chunk_segments = [next(segments) for _ in chunk]
            if chunk and chunk in seen:
                duplicate_run += chunk_segments
            else:
                output += (
                    duplicate_run if len(duplicate_run) < 120 else []
                ) + chunk_segments
                duplicate_run = []
                seen.add(chunk)
        results.append(b"".join([*output, *segments]).decode())
    return results


def test_gear_hashes_match_bytewise_rolling_hash():
    data = np.random.default_rng(0).integers(256, size=100, dtype=np.uint8)
    expected = 0
    for byte, actual in zip(data, gear_hashes(data)):
        expected = ((expected << 2) + int(gear_hashes(np.array([byte]))[0])) % 2**32
        assert actual == expected


@settings(deadline=None)
@given(
    st.lists(
        st.builds(str.__mul__, st.text("ab é字🙂\n"), st.integers(0, 40)),
        min_size=1,
        max_size=4,
    )
)
def test_chunking_is_lossless_and_independent_of_batching(texts):
    data = [text.encode() for text in texts]
    batch_chunks = [
        data[row][start:end] for row, start, end in zip(*chunk_texts(data, 4))
    ]
    assert batch_chunks == [
        chunk for text in texts for chunk in split_into_chunks(text, 4)
    ]
    assert "".join(chunk.decode() for chunk in batch_chunks) == "".join(texts)
    assert all(len(chunk) <= 4 * MAX_CHUNK_RADII + 3 for chunk in batch_chunks)


def test_insertion_changes_only_nearby_chunks():
    text = random_text(2_000, 1)
    before = split_into_chunks(text)
    after = split_into_chunks(f"{text[:500]}inserted{text[500:]}")
    assert len(before) > 200 and len(set(before) - set(after)) <= 3


def test_keeps_first_occurrence_and_removes_duplicate_passages(spark, as_if_large):
    passage = random_text(51, 0)
    short_phrase = random_text(16, 1)
    texts = [
        f"é{random_text(1 + i % 40, -i)} {passage} {random_text(30, i)}"
        for i in range(2, 300)
    ]
    clean_texts = [
        f"{random_text(40, 2_000 + i)} {short_phrase} {random_text(40, 3_000 + i)}"
        for i in range(20)
    ]
    rows = sorted(
        remove_repeated_passages(
            documents(spark, enumerate(texts + clean_texts))
        ).collect()
    )
    assert [row.text for row in rows[:1] + rows[len(texts) :]] == texts[
        :1
    ] + clean_texts
    for text, row in zip(texts[1:], rows[1:]):
        ((start, end),) = row.removed
        assert (
            row.text == text[:start] + text[end:] and text[start:end] in f" {passage} "
        )


def test_removes_rewrapped_duplicates_and_preserves_surrounding_whitespace(spark):
    passage = random_text(51, 0)
    prefix = f" \n é\t{random_text(9, 1)}\n\n"
    suffix = f"  {random_text(9, 2)} \r\n"
    variants = [
        passage.replace(" ", "  "),
        textwrap.fill(passage, 30),
        textwrap.indent(textwrap.fill(passage, 44), "\t").replace("\n", "\r\n"),
    ]
    texts = [
        passage,
        *(prefix + variant + suffix for variant in variants),
        f"\n{variants[1]} \n",
    ]
    original, *partial_duplicates, full_duplicate = sorted(
        remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    )
    assert (original.text, full_duplicate.text) == (passage, "\n \n")
    assert partial_duplicates[0].text.startswith(prefix) and partial_duplicates[
        0
    ].text.endswith(suffix)
    for text, row in zip(texts[1:], partial_duplicates):
        ((start, end),) = row.removed
        assert (
            row.text == text[:start] + text[end:] and len(text[start:end].split()) > 25
        )


def test_removes_duplicate_passage_within_document(spark):
    text = f"{random_text(80, 1)} {random_text(80, 2)} {random_text(80, 1)}"
    ((start, end),) = (
        remove_repeated_passages(documents(spark, [(1, text)])).first().removed
    )
    assert 0 <= start - text.rindex(random_text(80, 1)) < 120 and len(text) - end < 120


def test_removes_long_runs_of_repeated_words_or_phrases(spark):
    phrases = ["spam123 ", "buy now, ", "a ", "one two three "]
    texts = [
        f"{random_text(30, i)} {phrase * (400 // len(phrase))}{random_text(30, -i)}"
        for i, phrase in enumerate(phrases, 1)
    ]
    rows = sorted(
        remove_repeated_passages(documents(spark, enumerate(texts, 1))).collect()
    )
    for phrase, (i, text, _) in zip(phrases, rows):
        assert text.startswith(f"{random_text(30, i)} {phrase}") and text.endswith(
            random_text(30, -i)
        )
        assert len(text) < len(random_text(30, i)) + len(random_text(30, -i)) + 100


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = remove_repeated_passages(documents(spark, EDGE_CASE_DOCUMENTS)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, *deduplicate_sequentially([text or ""]))
            for doc_id, text in EDGE_CASE_DOCUMENTS
        ],
    )
    assert remove_repeated_passages(documents(spark, [(1, " ")])).collect() == [
        (1, " ", [])
    ]
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_sequential_deduplication(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            (d["doc_id"], d["text"]) for d in read_sample_rows(sample_dir, "documents")
        )
    )
    expected = [
        (doc_id, deduped_text, len(text) - len(deduped_text))
        for doc_id, text, deduped_text in zip(
            doc_ids, texts, deduplicate_sequentially(texts)
        )
    ]
    result_df = deduplicated_passages(spark, sample_dir).select(
        "doc_id", "text", "n_removed_chars"
    )
    assert_same_rows(result_df, expected)
