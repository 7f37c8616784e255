from __future__ import annotations

from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import decontamination, narrow_joins
from orderloom.llm.decontamination import ItemIndex, decontaminate, find_contamination
from orderloom.llm.edit_distance import find_best_match_end
from orderloom.llm.queries import benchmark_contamination
from orderloom.sources.folders import get_shared_folder
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_sample_rows,
    table,
)
from tests.support import assert_same_rows, get_query_plan

# A synthetic benchmark question.
QUESTION = "Which river flows through the old capital, and in which sea does it end?"


def benchmark(spark, items):
    return table(spark, {"item_id": pa.int64(), "text": pa.string()}, items)


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Compute the minimum edit distance to any substring of ``text`` by dynamic programming."""
    characters = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (characters != character))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=150), st.text("abc", max_size=200))
def test_bit_vector_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match_end(pattern, text)[0] == min_substring_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("error_rate", [0, 0.01, 0.1, 0.3])
def test_index_search_matches_brute_force(error_rate):
    rng, alphabet = Random(1), "abcdяж字"

    def random_string(size: int) -> str:
        return "".join(rng.choices(alphabet, k=size))

    items = [random_string(size) for size in (20, 29, 45, 64, 65, 130, 300)]
    texts = []
    for item in items * 20:
        for _ in range(rng.randint(0, int(1.5 * error_rate * len(item)) + 1)):
            pos = rng.randrange(len(item))
            item = (
                item[:pos]
                + random_string(rng.randint(0, 1))
                + item[pos + rng.randint(0, 1) :]
            )
        texts.append(
            random_string(rng.choice([0, 40]))
            + item
            + random_string(rng.choice([0, 40]))
        )

    results = ItemIndex(list(enumerate(items)), error_rate, 20).search(texts)
    for text, matches in zip(texts, results):
        distances = {
            item_id: min_substring_edit_distance(item, text)
            for item_id, item in enumerate(items)
        }
        expected = {
            i: d for i, d in distances.items() if d <= error_rate * len(items[i]) + 1e-9
        }
        assert {item_id: distance for item_id, distance, *_ in matches} == expected


def test_finds_fuzzy_matches_with_offsets(spark):
    edited = "WHICH river flows trough the old capitol -- and in which\nsea does it end"
    texts = [
        f"Quiz: {QUESTION} Think!",
        f"🙂 {edited}",
        QUESTION[:36],
        QUESTION[36:],
        random_text(99, 1),
    ]
    docs_df = documents(spark, enumerate([*texts, f"{LONG_TEXT} {QUESTION}"]))
    matches_by_doc = dict(
        find_contamination(docs_df, benchmark(spark, [(9, QUESTION)])).collect()
    )
    match_length = len(QUESTION) - 1
    long_doc_offset = len(LONG_TEXT) + 1
    assert matches_by_doc == {
        0: [(9, 0, 6, 6 + match_length)],
        1: [(9, 2, 2, 2 + len(edited))],
        2: [],
        3: [],
        4: [],
        5: [(9, 0, long_doc_offset, long_doc_offset + match_length)],
    }


def test_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 500)
    items = [(item_id, random_text(20, item_id)) for item_id in range(8)]
    docs_df = documents(spark, [*items, (8, random_text(20, 8))])
    matches_df = find_contamination(docs_df, benchmark(spark, items)).select(
        "doc_id", "matches.item_id"
    )
    assert dict(matches_df.collect()) == {
        **{item_id: [item_id] for item_id in range(8)},
        8: [],
    }
    assert [
        row.doc_id for row in decontaminate(docs_df, benchmark(spark, items)).collect()
    ] == [8]


def test_block_search_does_not_materialize_document_text(spark, monkeypatch):
    def get_bytes_written() -> int:
        folder = Path(urlparse(get_shared_folder(spark)).path)
        return sum(file.stat().st_size for file in folder.rglob("*.parquet"))

    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 500)
    items = [(item_id, random_text(20, item_id)) for item_id in range(8)]
    docs_df = documents(
        spark, [(1, LONG_TEXT), (2, f"{items[0][1]} {LONG_TEXT} {items[7][1]}")]
    )
    bytes_before = get_bytes_written()
    matches_df = find_contamination(docs_df, benchmark(spark, items)).select(
        "doc_id", "matches.item_id"
    )
    assert dict(matches_df.collect()) == {1: [], 2: [0, 7]}
    assert [
        row.doc_id for row in decontaminate(docs_df, benchmark(spark, items)).collect()
    ] == [1]
    assert 0 < get_bytes_written() - bytes_before < len(LONG_TEXT) / 10


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 80])
def test_handles_edge_case_documents_and_items(
    spark, as_if_large, monkeypatch, block_chars
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(narrow_joins, "BROADCAST_ROWS", 0)
    benchmark_df = benchmark(
        spark, [(1, None), (2, ""), (3, "x"), (None, QUESTION), (None, QUESTION)]
    )
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (7, QUESTION), (None, QUESTION)])
    match_counts_df = find_contamination(docs_df, benchmark_df).selectExpr(
        "doc_id", "size(matches)"
    )
    assert_same_rows(
        match_counts_df,
        [*((doc_id, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS), (7, 1), (None, 1)],
    )
    assert_same_rows(
        decontaminate(docs_df, benchmark_df), documents(spark, EDGE_CASE_DOCUMENTS)
    )


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, QUESTION)])
        ).collect()
        == []
    )
    assert (
        decontaminate(documents(spark, [(1, QUESTION)]), benchmark(spark, [])).count()
        == 1
    )


def test_job_flags_contaminated_sample_documents_without_shuffle(spark, sample_dir):
    items = [item["text"].lower() for item in read_sample_rows(sample_dir, "benchmark")]
    expected = {
        doc["doc_id"]: any(item in doc["text"].lower() for item in items)
        for doc in read_sample_rows(sample_dir, "documents")
    }
    result_df = benchmark_contamination(spark, sample_dir)
    assert dict(result_df.select("doc_id", "contaminated").collect()) == expected
    assert any(expected.values()) and "Exchange" not in get_query_plan(result_df)
