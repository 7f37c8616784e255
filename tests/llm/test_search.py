from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import search
from orderloom.llm.queries import nearest_embeddings
from orderloom.llm.search import METRICS, top_k
from orderloom.llm.segment_bounds import (
    best_matches,
    segment_lengths,
    summarize_segments,
)
from tests.llm.support import run_reference_sql, table
from tests.support import assert_same_rows, get_query_plan


def make_embeddings_df(spark, rows):
    return table(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}, rows
    )


def brute_force_top_k(
    matrix: np.ndarray, query_ids: range, k: int, metric: str
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        is_inner_product = metric == "inner_product"
        scores = (
            matrix @ matrix[query_id]
            if is_inner_product
            else ((matrix - matrix[query_id]) ** 2).sum(axis=1)
        )
        ranked_ids = [
            i
            for i in np.argsort(-scores if is_inner_product else scores, kind="stable")
            if i != query_id
        ]
        rows += [
            (query_id, rank, i, scores[i] + 0.0)
            for rank, i in enumerate(ranked_ids[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("dimensions", [1, 7, 64, 100])
def test_lower_bounds_tighten_and_never_exceed_true_distance(dimensions):
    left, right = np.random.default_rng(0).normal(size=(2, 500, dimensions))
    levels = [
        (summarize_segments(left, n), summarize_segments(right, n))
        for n in segment_lengths(dimensions)
    ]
    distances = [((a - b) ** 2).sum(axis=1) for a, b in [*levels, (left, right)]]
    assert (np.diff(distances, axis=0) > -1e-9).all()


@pytest.mark.parametrize("metric", METRICS)
def test_search_matches_brute_force_under_heavy_pruning(metric):
    walks = (
        np.random.default_rng(1)
        .integers(-3, 4, (6_000, 64))
        .cumsum(axis=1)
        .astype(float)
    )
    ids = np.arange(len(walks))
    top_ids, _ = best_matches(
        ids[:150], walks[:150], ids, walks, 5, metric != "inner_product", True
    )
    assert top_ids.ravel().tolist() == [
        row[2] for row in brute_force_top_k(walks, range(150), 5, metric)
    ]


@pytest.mark.parametrize("metric", METRICS)
def test_top_k_matches_brute_force_with_ties_across_blocks(spark, monkeypatch, metric):
    monkeypatch.setattr(search, "BLOCK_VALUES", 500)
    matrix = np.random.default_rng(2).integers(-2, 3, (400, 6)).astype(float)
    matrix[::3] = matrix[0]
    df = make_embeddings_df(spark, enumerate(matrix))
    result_df = top_k(df.filter("vec_id % 5 = 0"), df, 7, metric)
    assert_same_rows(result_df, brute_force_top_k(matrix, range(0, 400, 5), 7, metric))


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_rows = [
        (4, None),
        (5, [1, None]),
        (6, [np.nan, 1]),
        (7, [-np.inf, 1]),
        (None, [9, 9]),
    ]
    df = make_embeddings_df(
        spark, [(1, [1, 2]), (1, [1, 2]), (2, [3]), (3, []), *invalid_rows]
    )
    assert_same_rows(
        top_k(df, df, 20),
        [
            (1, 1, 2, 3.0),
            (1, 2, 3, 0.0),
            (2, 1, 1, 3.0),
            (2, 2, 3, 0.0),
            (3, 1, 1, 0.0),
            (3, 2, 2, 0.0),
        ],
    )
    empty_df = make_embeddings_df(spark, [])
    assert top_k(df, empty_df, 3).collect() == top_k(empty_df, df, 3).collect() == []


def test_job_matches_reference_sql_without_broadcast_or_cartesian_joins(
    spark, large_sample_dir
):
    result_df = nearest_embeddings(spark, large_sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(
        result_df, run_reference_sql("nearest_embeddings", large_sample_dir)
    )
    assert "Broadcast" not in get_query_plan(
        result_df
    ) and "Cartesian" not in get_query_plan(result_df)
