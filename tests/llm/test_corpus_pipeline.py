from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    reference_token_ids,
    random_text,
    table,
)

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "n_chars": pa.int64(),
}


def write_corpus(
    spark, data_dir, docs: list[tuple], items: list[str], lang: str | None
) -> None:
    rows = [
        (doc_id, text, lang, None if text is None else len(text))
        for doc_id, text in docs
    ]
    table(spark, COLUMNS, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table(
        spark, {"item_id": pa.int64(), "text": pa.string()}, enumerate(items)
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def run_pipeline(spark, data_dir, docs: list[tuple], items: list[str]):
    write_corpus(spark, data_dir, docs, items, lang="la")
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_item = random_text(30, 50)
    base_text = random_text(200, 51)
    # The email address is synthetic.
    injected_docs = [
        (20, base_text),
        (21, f"{base_text} the end"),
        (22, f"{random_text(50, 52)} {benchmark_item}"),
        (23, "ask kim@example.com"),
    ]
    chunks = run_pipeline(
        spark, tmp_path, [*EDGE_CASE_DOCUMENTS, *injected_docs], [benchmark_item]
    ).collect()

    source = pq.read_table(tmp_path / "documents.parquet")
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.column_names == source.column_names for stage in stage_outputs)
    ids_by_stage = [
        set(stage["doc_id"].to_pylist()) for stage in (source, *stage_outputs)
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{1, 2, 3, -(2**63)}, {21}, {22}, set()]

    (masked,) = (row for row in stage_outputs[-1].to_pylist() if row["doc_id"] == 23)
    assert (masked["text"], masked["n_chars"]) == ("ask [EMAIL]", 11)
    assert {chunk.doc_id for chunk in chunks} == ids_by_stage[-1]
    assert [chunk.ids for chunk in chunks if chunk.doc_id == 23] == reference_token_ids(
        ["ask [EMAIL]"], 1
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).collect() == []


@pytest.mark.parametrize(
    ("name", "rows_out"),
    [("language_id", 9), ("near_dedup", 10), ("decontamination", 14), ("pii", 14)],
)
def test_each_filter_handles_unlabelled_edge_cases_in_isolation(
    spark, tmp_path, name, rows_out
):
    write_corpus(spark, tmp_path, EDGE_CASE_DOCUMENTS, [random_text(30, 50)], lang=None)
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    rows = filtered_df.collect()
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and len(rows) == rows_out
        and set(rows) <= set(docs_df.collect())
    )
