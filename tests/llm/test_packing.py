from __future__ import annotations

import math
from collections import defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.bin_search import best_fit_decreasing, improve_packing, pack
from orderloom.llm.packing import assemble_sequences, pack_documents
from orderloom.llm.queries import packed_sequences
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    crc32_of,
    documents,
    reference_token_ids,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def assert_packed(chunks: list, docs: list[tuple], capacity: int) -> int:
    """Assert chunks match the documents and are packed without gaps; return the sequence count."""
    expected = (
        (
            doc_id,
            start // capacity,
            start,
            len(chunk_tokens := ids[start : start + capacity]),
            crc32_of(chunk_tokens),
        )
        for (doc_id, _), ids in zip(
            docs, reference_token_ids((text for _, text in docs), 1)
        )
        for start in range(0, len(ids), capacity)
    )
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=80))
def test_pack_preserves_items_and_uses_no_more_bins_than_best_fit(sizes):
    bins = pack(sizes, 50)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert all(0 < sum(sizes[item] for item in items) <= 50 for items in bins)
    assert len(bins) <= len(best_fit_decreasing(sizes, 50))


@pytest.mark.parametrize(
    ("sizes", "start"),
    [
        pytest.param([6, 4, 10], [[0], [1], [2]], id="move"),
        pytest.param([5, 3, 4, 3, 5], [[0, 1], [2, 3], [4]], id="one for one"),
        pytest.param([4, 4, 3, 3, 3, 3], [[0, 1], [2, 3, 4], [5]], id="two for one"),
    ],
)
def test_moves_and_swaps_eliminate_a_bin(sizes, start):
    assert len(improve_packing(start, sizes, 10)) == 2


def test_local_search_reduces_bin_count_when_best_fit_is_suboptimal():
    rng = Random(0)
    sizes = [rng.randint(900, 1_900) for _ in range(2_000)]
    lower_bound = sum(sizes) / 4_096
    assert len(pack(sizes, 4_096)) - lower_bound < 0.7 * (
        len(best_fit_decreasing(sizes, 4_096)) - lower_bound
    )


def test_only_long_documents_are_split_and_sequences_preserve_token_ids(spark):
    docs = [
        (1, "a " * 63),
        (2, "a " * 64),
        *((i, random_text(i % 17, i)) for i in range(3, 300)),
    ]
    packed_df = pack_documents(
        documents(spark, docs), 64, end_id=1, pieces_per_task=100
    )
    chunks = packed_df.collect()
    sizes_by_task = [
        [c.length for c in chunks if c.sequence_id % 3 == task] for task in range(3)
    ]
    assert assert_packed(chunks, docs, 64) <= sum(
        len(best_fit_decreasing(sizes, 64)) for sizes in sizes_by_task
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for chunk in chunks:
        assert (
            crc32_of(sequences[chunk.sequence_id][chunk.offset :][: chunk.length])
            == chunk.ids_crc32
        )


def test_packing_is_independent_of_input_row_order(spark):
    docs = [(doc_id, random_text(doc_id % 9, doc_id)) for doc_id in range(200)]
    assert_same_rows(
        *(
            pack_documents(documents(spark, rows), 64, 1).drop("ids")
            for rows in (docs, docs[::-1])
        )
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_packed(
        pack_documents(documents(spark, EDGE_CASE_DOCUMENTS), 4_096, 1).collect(),
        EDGE_CASE_DOCUMENTS,
        4_096,
    )
    assert pack_documents(documents(spark, []), 4_096, 1).collect() == []


def test_job_packs_sample_data_within_one_sequence_of_lower_bound(spark, sample_dir):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    chunks = packed_sequences(spark, sample_dir).collect()
    assert (
        assert_packed(chunks, docs, 4_096)
        <= math.ceil(sum(c.length for c in chunks) / 4_096) + 1
    )
