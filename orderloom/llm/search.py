"""Exact top-k search of many query vectors against many candidates."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import parent_indices, concat_ranges
from orderloom.llm.segment_bounds import best_matches
from orderloom.llm.tasks import prepare_tasks

METRICS = ("inner_product", "squared_distance")
# Target number of values per block of vectors; bounds memory use per task.
BLOCK_VALUES = 1 << 20
MIN_QUERIES_PER_BLOCK = 128


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    exclude_self: bool = True,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs need ``vec_id`` and ``embedding`` columns. Candidates are ranked by descending
    ``inner_product`` or ascending ``squared_distance``, with ties broken by lowest id. A query
    returns fewer than ``k`` rows only if there are too few candidates. Scores are doubles, so
    they are exact for integers up to 2^53.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Identical rows are deduplicated, and queries with the same id share
    one ranking.

    Both inputs are hash-partitioned into blocks, and each task searches a tile: one query block
    against one candidate block. Nothing is broadcast, and each tile emits at most ``k`` rows per
    query.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and metric one of {METRICS}")
    spark = queries.sparkSession
    euclidean = metric == "squared_distance"
    prepare_tasks(spark)
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    (query_count, query_dims), (candidate_count, candidate_dims) = (
        df.selectExpr("count(*)", "coalesce(max(size(embedding)), 0)").first()
        for df in (queries, candidates)
    )
    dimensions = max(1, query_dims, candidate_dims)
    n_candidate_blocks = max(1, math.ceil(candidate_count * dimensions / BLOCK_VALUES))
    # Pruning works best on large candidate blocks, so split the queries to use any idle cores.
    blocks_for_parallelism = math.ceil(
        spark.sparkContext.defaultParallelism / n_candidate_blocks
    )
    n_query_blocks = max(
        1,
        math.ceil(query_count * (dimensions + k) / BLOCK_VALUES),
        min(blocks_for_parallelism, query_count // MIN_QUERIES_PER_BLOCK),
    )

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        query_ids = query_block["vec_id"].to_numpy()
        ids = np.empty((0, k), np.int64)
        similarity = np.empty((0, k))
        if len(query_block) and len(candidate_block):
            ids, similarity = best_matches(
                query_ids,
                _to_matrix(query_block, dimensions),
                candidate_block["vec_id"].to_numpy(),
                _to_matrix(candidate_block, dimensions),
                k,
                euclidean,
                exclude_self,
            )
        hits = np.nonzero(similarity > -np.inf)
        scores = np.maximum(-2 * similarity[hits], 0) if euclidean else similarity[hits]
        return pa.table(
            {"query_id": query_ids[hits[0]], "vec_id": ids[hits], "score": scores}
        )

    tile_keys = ["query_block", "candidate_block"]
    tiled_queries = _replicate_to_tiles(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    )
    tiled_candidates = _replicate_to_tiles(
        candidates, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks
    )
    tiles = tiled_queries.groupBy(*tile_keys).cogroup(
        tiled_candidates.groupBy(*tile_keys)
    )
    matches = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score double"
    )
    order = F.asc("score") if euclidean else F.desc("score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    # Spark sorts NaN above infinity, so one comparison excludes both.
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return typed_vectors.filter(f"vec_id IS NOT NULL AND {all_finite}")


def _replicate_to_tiles(
    vectors: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash each distinct row to a block and replicate it for every block of the other input."""
    return vectors.distinct().selectExpr(
        "vec_id",
        "embedding",
        f"int(pmod(xxhash64(vec_id, embedding), {n_blocks})) AS {block_col}",
        f"explode(sequence(0, {n_other_blocks - 1})) AS {other_block_col}",
    )


def _to_matrix(vectors: pa.Table, dimensions: int) -> np.ndarray:
    embeddings = vectors["embedding"].combine_chunks()
    sizes = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[parent_indices(sizes), concat_ranges(0, sizes)] = (
        embeddings.flatten().to_numpy()
    )
    return matrix
