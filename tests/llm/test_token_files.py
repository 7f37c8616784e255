from __future__ import annotations

from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import word_memory
from orderloom.llm.queries import token_file_manifest
from orderloom.llm.token_files import FileLayout, write_token_files
from orderloom.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    crc32_of,
    documents,
    reference_token_ids,
    random_text,
    read_sample_rows,
    tokenizer_file,
)
from tests.support import assert_same_rows, get_query_plan

FRAGMENTS = [
    *" \n\x1c\x00\xa0.,'|<=1aZéİΣ字🙂\u0338\u0301",
    "'s",
    "'LL",
    "word",
    "x" * 22,
]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Path(tokenizer_file()).read_text(), end_id=2)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_word_cache_matches_reference_tokenizer(encoder, texts):
    assert encoder.word_level and encode_texts(encoder, texts) == reference_token_ids(
        texts, 2
    )


def test_word_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(word_memory, "SLOT_BITS", 3)
    monkeypatch.setattr(word_memory, "ENTRIES", 5)
    small_cache_encoder = Encoder(Path(tokenizer_file()).read_text(), 2)
    texts = [random_text(200, seed) for seed in range(3)]
    assert (
        encode_texts(small_cache_encoder, texts)
        == encode_texts(small_cache_encoder, texts)
        == reference_token_ids(texts, 2)
    )


def test_non_word_level_tokenizers_encode_full_texts():
    path = tokenizer_file("byte_bpe_50k.json")
    texts = ["Two  spaces,\nand Case.", ""]
    assert encode_texts(
        Encoder(Path(path).read_text(), 2), texts
    ) == reference_token_ids(texts, 2, path)


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_are_sorted_indexed_and_support_filtered_reads(
    spark, out_dir, encoding, stored_as
):
    texts = [f"{random_text(5, i % 20)} " * (1 + i % 10) for i in range(600)]
    layout = FileLayout(
        encoding, text_bytes_per_file=100_000, row_group_bytes=4_000, page_rows=8
    )
    docs_df = documents(spark, list(enumerate(texts))[::-1])
    dataset = write_token_files(docs_df, out_dir, 2, layout=layout)
    expected = reference_token_ids(texts, 2)

    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(out_dir, "tokens").glob("*.parquet"))
    ]
    assert [ids for file in files for ids in file.read()["ids"].to_pylist()] == expected
    assert 1 < len(files) < sum(file.num_row_groups for file in files)
    doc_id_meta, *_, ids_meta = map(files[0].metadata.row_group(0).column, range(4))
    assert (
        stored_as in ids_meta.encodings
        and ids_meta.has_offset_index
        and doc_id_meta.has_column_index
    )

    lookup_df = dataset.tokens().filter("doc_id = 300")
    assert lookup_df.first().ids == expected[
        300
    ] and "EqualTo(doc_id,300)" in get_query_plan(lookup_df)
    stream = [token for ids in expected for token in ids]
    for start, stop in [
        (0, 1),
        (5_000, 9_000),
        (len(stream) - 3, len(stream) + 9),
        (10**9, 10**10),
    ]:
        rows = dataset.stream(start, stop).orderBy("start").collect()
        assert [token for row in rows for token in row.ids] == stream[start:stop]


def test_handles_edge_case_rows_and_empty_input(spark, out_dir):
    rows = (
        write_token_files(documents(spark, EDGE_CASE_DOCUMENTS), out_dir, 2)
        .manifest()
        .orderBy("start")
        .collect()
    )
    doc_ids, texts = zip(*EDGE_CASE_DOCUMENTS)
    expected = [
        (i, len(tokens), crc32_of(tokens))
        for i, tokens in zip(doc_ids, reference_token_ids(texts, 2))
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows], expected
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(i for i in doc_ids if i is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert (
        write_token_files(documents(spark, []), f"{out_dir}-empty", 2)
        .manifest()
        .collect()
        == []
    )


def test_job_manifest_matches_reference_tokenizer(spark, as_if_large, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            (d["doc_id"], d["text"]) for d in read_sample_rows(sample_dir, "documents")
        )
    )
    tokens = reference_token_ids(texts, 2)
    expected = zip(
        doc_ids,
        accumulate(map(len, tokens), initial=0),
        map(len, tokens),
        map(crc32_of, tokens),
    )
    assert_same_rows(token_file_manifest(spark, sample_dir), expected)
