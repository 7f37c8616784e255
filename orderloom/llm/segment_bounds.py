"""Exact top-k search within a single tile, pruned using segment statistics.

When two vectors are split into segments of length l, their squared distance is at least the sum
over segments of l * ((difference of means)^2 + (difference of standard deviations)^2) (Hwang, Han
and Ahn, 2012). This lower bound is the squared distance between two low-dimensional summaries.
A summary has the same norm as its vector, so the summaries' inner product is also an upper bound
on the vectors' inner product.
"""

from __future__ import annotations

import numpy as np

QUERIES_PER_BATCH = 128
CANDIDATES_PER_BATCH = 2_048
# Gathering one pair's vectors costs about as much as scoring this many pairs in a matrix product.
GATHER_COST = 32
# Bounds are relaxed by this fraction of the squared norms to allow for rounding error.
ROUNDING_TOLERANCE = 1e-9


def segment_lengths(dimensions: int) -> list[int]:
    """Return coarse-to-fine lengths, each a quarter of the last: 32, 8, 2 for 64 dimensions."""
    lengths = [2]
    while 4 * lengths[-1] < dimensions:
        lengths.append(4 * lengths[-1])
    return lengths[::-1][:3]


def summarize_segments(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return per-segment means and standard deviations, scaled by ``sqrt(length)``."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(vectors), -1, length)
    return np.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _build_bound_levels(
    vectors: np.ndarray, is_query: bool, euclidean: bool
) -> list[np.ndarray]:
    """Build matrices whose row inner products give successively tighter bounds on similarity.

    The last level is exact. Similarity is the inner product, or minus half the squared distance.
    Two extra columns add the query and candidate bias terms to the product.
    """
    squared_norms = (vectors**2).sum(axis=1)
    norm_bias = -squared_norms / 2 if euclidean else np.zeros(len(vectors))

    def augment(rows: np.ndarray, bias: np.ndarray) -> np.ndarray:
        ones = np.ones(len(rows))
        return np.column_stack([rows, bias, ones] if is_query else [rows, ones, bias])

    summaries = (
        summarize_segments(vectors, length)
        for length in segment_lengths(vectors.shape[1])
    )
    return [
        *(
            augment(s, norm_bias + ROUNDING_TOLERANCE * squared_norms)
            for s in summaries
        ),
        augment(vectors, norm_bias),
    ]


def prune_candidates(
    query_levels: list[np.ndarray],
    candidate_levels: list[np.ndarray],
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and exact similarity of each unpruned pair.

    A pair must exceed its query's threshold at every level. Each level is a dense matrix product
    while many pairs remain; after that, only the remaining pairs are scored.
    """
    levels = zip(query_levels, candidate_levels)
    active_mask = np.ones((len(query_levels[0]), len(candidate_levels[0])), bool)
    for left, right in levels:
        similarity = left @ right.T
        active_mask &= similarity > thresholds[:, None]
        if GATHER_COST * np.count_nonzero(active_mask) < active_mask.size:
            break
    rows, columns = np.divmod(np.flatnonzero(active_mask), active_mask.shape[1])
    similarity = similarity[rows, columns]
    for left, right in levels:
        similarity = np.einsum("ij,ij->i", left[rows], right[columns])
        keep_mask = similarity > thresholds[rows]
        rows = rows[keep_mask]
        columns = columns[keep_mask]
        similarity = similarity[keep_mask]
    return rows, columns, similarity


def best_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
    euclidean: bool,
    exclude_self: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` candidate ids and similarities; ``-inf`` marks empty slots."""
    # Scan in ascending id order, so a candidate that only ties with the k-th best can be pruned.
    order = np.argsort(candidate_ids)
    candidate_ids = candidate_ids[order]
    candidate_levels = _build_bound_levels(candidates[order], False, euclidean)
    query_levels = _build_bound_levels(queries, True, euclidean)
    top_scores = np.full((len(queries), k), -np.inf)
    top_ids = np.zeros((len(queries), k), np.int64)

    for query_start in range(0, len(queries), QUERIES_PER_BATCH):
        query_slice, start = slice(query_start, query_start + QUERIES_PER_BATCH), 0
        while start < len(candidates):
            # Each doubling of the candidates scanned adds about k new top-k entries per query.
            stop = start + max(k + 1, min(start, CANDIDATES_PER_BATCH))
            rows, columns, similarity = prune_candidates(
                [level[query_slice] for level in query_levels],
                [level[start:stop] for level in candidate_levels],
                top_scores[query_slice, -1],
            )
            ids = candidate_ids[start + columns]
            if exclude_self:
                similarity[ids == query_ids[query_slice][rows]] = -np.inf
            _merge_top_k(
                top_scores[query_slice], top_ids[query_slice], rows, similarity, ids
            )
            start = stop
    return top_ids, top_scores


def _merge_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    rows: np.ndarray,
    similarity: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge new matches, ordered by row and then id, into the sorted top-k arrays in place."""
    k = top_scores.shape[1]
    columns = k + np.arange(len(rows)) - np.searchsorted(rows, rows)
    merged_scores = np.full((len(top_scores), columns.max(initial=k) + 1), -np.inf)
    merged_ids = np.zeros(merged_scores.shape, np.int64)
    merged_scores[:, :k], merged_ids[:, :k] = top_scores, top_ids
    merged_scores[rows, columns], merged_ids[rows, columns] = similarity, ids
    order = np.argsort(-merged_scores, axis=1, kind="stable")[:, :k]
    top_scores[:] = np.take_along_axis(merged_scores, order, axis=1)
    top_ids[:] = np.take_along_axis(merged_ids, order, axis=1)
