"""Cluster near-duplicate documents using BagMinHash, LSH banding and exact verification.

Two documents share an edge if the weighted Jaccard similarity of their shingle multisets meets the
threshold. Each connected component is a cluster, identified by ``class_id``. No step enumerates
all pairs in a bucket:

1. Exact duplicates (identical multisets) are linked to their lowest id and excluded from the search.
2. Signatures are split into bands, and matching bands form a bucket. Each bucket is assigned to its
   *hub*, the member with the most bucket collisions. Buckets with the same hub form a *candidate
   group*, so variants of a document usually form one group around the original, regardless of how
   many bands they share.
3. A group that fits in one task is verified there, emitting only the edges of a spanning forest.
4. A larger group is verified against its hub, which connects most members in linear time. Members
   with too little overlap with any other cluster, such as those that share only a passage, are then
   pruned. The unresolved members are verified against the rest, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from orderloom.functions.sql import exprs
from orderloom.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    matrix_to_list_array,
    splitmix64,
)
from orderloom.llm.bag_minhash import compute_signatures
from orderloom.llm.narrow_joins import join_narrow
from orderloom.llm.shingles import shingle_bags, find_spanning_edges
from orderloom.llm.tasks import (
    Columns,
    select_id_and_text,
    map_partitions,
    map_slices,
    ensure_parallelism,
    slices,
)
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import materialize, materialize_with_metrics
from orderloom.operators.sizes import MEGABYTE

# Approximate shingles per block; a task verifies two blocks at a time. Each document adds a fixed
# overhead to its shingle count, which also bounds the number of documents per block.
BLOCK_SHINGLES = 500_000
DOCUMENT_OVERHEAD = 100

_CLASS_ID_EXPR = "coalesce(class_id, doc_id) AS class_id"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s^rows)^bands. With the defaults,
    this false negative rate is 1 in 20,000 at the threshold and 1 in 2 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest id in its cluster.

    Texts with no words, including nulls, are exact duplicates of each other. Rows that share an id
    are treated as one document with the edges of all its texts. Rows with a null id are excluded
    from clustering and get a null ``class_id``.
    """
    clusters = _cluster_documents(docs, config)
    assignments = docs.select("doc_id").join(clusters, "doc_id", "left")
    return assignments.selectExpr("doc_id", _CLASS_ID_EXPR)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id row of each cluster, unchanged. Rows with a null id are always kept."""
    duplicate_ids = (
        _cluster_documents(docs, config).filter("doc_id != class_id").select("doc_id")
    )
    id_counts = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    repeated_ids = materialize(id_counts.filter("count > 1").select("doc_id"))
    unique_docs = _filter_by_ids(docs, duplicate_ids.union(repeated_ids), "left_anti")
    if repeated_ids.isEmpty():
        return unique_docs
    grouped = _filter_by_ids(
        docs, repeated_ids.subtract(duplicate_ids), "left_semi"
    ).groupBy("doc_id")
    deduped = grouped.agg(
        F.min_by(F.struct("*"), F.xxhash64(F.to_json(F.struct("*")))).alias("row")
    )
    return unique_docs.unionByName(deduped.select("row.*"))


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    # Input columns can have any name, so nest them in a struct to avoid collisions in the join.
    nested = docs.select("doc_id", F.struct("*").alias("row"))
    return join_narrow(nested, ids.select("doc_id").distinct(), "doc_id", how).select(
        "row.*"
    )


def _classes_from_edges(links: DataFrame) -> DataFrame:
    return materialize(
        connected_components(links).selectExpr(
            "node AS doc_id", "component AS class_id"
        )
    )


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for documents with at least one edge."""
    texts = select_id_and_text(ensure_parallelism(docs)).filter("doc_id IS NOT NULL")
    sketches = materialize(_compute_sketches(texts, config))
    bags = sketches.groupBy("digest").agg(
        *exprs("min(doc_id) AS target", "max(doc_id) AS last")
    )
    with_target = join_narrow(
        sketches, bags.filter("target < last").drop("last"), "digest", "left"
    )
    exact_edges = with_target.filter("doc_id != target").selectExpr(
        "doc_id AS source", "target"
    )

    candidate_groups, metrics = materialize_with_metrics(
        _build_candidate_groups(
            with_target.filter("doc_id = coalesce(target, doc_id)")
        ),
        large="count_if(blocks > 1)",
    )
    texts = materialize(_filter_by_ids(texts, candidate_groups, "left_semi").distinct())
    tiles = candidate_groups.selectExpr(
        "hub",
        "doc_id",
        "doc_id AS class_id",
        "blocks = 1 OR doc_id = hub AS is_probe",
        """explode(if(doc_id = hub, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks))))
           AS tile""",
    )
    edges = materialize(_verify_candidates(tiles, texts, config))
    if metrics["large"]:
        members = candidate_groups.filter("blocks > 1 AND doc_id != hub").select(
            "hub", "doc_id", "weight"
        )
        tiles = _build_remaining_tiles(
            _find_unresolved_members(members, _classes_from_edges(edges), texts, config)
        )
        edges = edges.union(_verify_candidates(tiles, texts, config))
    return _classes_from_edges(edges.union(exact_edges))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count (``weight``), multiset ``digest`` and LSH ``buckets``."""
    num_hashes = config.bands * config.rows

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        bags = shingle_bags(batch["text"], config.shingle_words)
        hashes = splitmix64(
            compute_signatures(bags, num_hashes)
            + np.arange(num_hashes, dtype=np.uint64)
        )
        buckets = (
            hashes.reshape(-1, config.bands, config.rows).sum(axis=2).view(np.int64)
        )
        entries = bags.elements ^ splitmix64(bags.weights.view(np.uint64))
        return {
            "doc_id": batch["doc_id"],
            "weight": bags.totals(),
            "digest": [
                xxh3_128_digest(entries[a:b])
                for a, b in pairwise(sizes_to_offsets(bags.sizes))
            ],
            "buckets": matrix_to_list_array(buckets),
        }

    schema = "doc_id bigint, weight bigint, digest binary, buckets array<bigint>"
    # Signatures use a fixed amount of memory per row, regardless of text length.
    return map_slices(
        texts, sketch_batch, schema, slice_bytes=MEGABYTE, row_bytes=2_000
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return each member's ``hub``, ``doc_id`` and ``weight``, and its group size in ``blocks``."""
    entries = sketches.selectExpr("doc_id", "weight", "explode(buckets) AS bucket")
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    entries = materialize(
        join_narrow(entries, bucket_sizes.filter("size > 1"), "bucket")
    )
    hubs = (
        entries.distinct()
        .selectExpr("bucket", "doc_id", "sum(size) OVER (PARTITION BY doc_id) AS mates")
        .groupBy("bucket")
        .agg(F.expr("min(struct(-mates, doc_id)).doc_id AS hub"))
    )
    members = join_narrow(entries, hubs, "bucket").groupBy("hub", "doc_id")
    members = materialize(members.agg(F.min("weight").alias("weight")))
    return join_narrow(
        members, members.groupBy("hub").agg(_count_blocks("true", "blocks")), "hub"
    )


def _count_blocks(condition: str, name: str) -> Column:
    """Build an aggregate for the number of blocks needed by members matching ``condition``."""
    size_expr = f"if({condition}, weight + {DOCUMENT_OVERHEAD}, 0)"
    return F.expr(f"ceil(sum({size_expr}) / {BLOCK_SHINGLES}) AS {name}")


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (``source``, ``target``) edges connecting each tile's probes to other clusters."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in slices(batches) for row in batch.to_pylist())
        edges = {"source": [], "target": []}
        for _, tile in groupby(rows, itemgetter("hub", "tile")):
            doc_ids, class_ids, is_probe, tile_texts = zip(
                *map(itemgetter("doc_id", "class_id", "is_probe", "text"), tile)
            )
            bags = shingle_bags(pa.array(tile_texts), config.shingle_words)
            probes = np.flatnonzero(is_probe)
            for probe, neighbor in find_spanning_edges(
                bags, np.array(class_ids), probes, config.threshold
            ):
                edges["source"].append(doc_ids[neighbor])
                edges["target"].append(doc_ids[probe])
        yield edges

    # Sort the hub first because it is the most likely to connect the other members.
    partitioned = join_narrow(texts, tiles, "doc_id").repartition("hub", "tile")
    ordered = partitioned.sortWithinPartitions("hub", "tile", F.expr("doc_id != hub"))
    return map_partitions(ordered, verify_partition, "source bigint, target bigint")


def _find_unresolved_members(
    members: DataFrame, classes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return members that could still match another cluster, with their current ``class_id``."""
    ids = members.select("doc_id").distinct().join(classes, "doc_id", "left")
    member_texts = join_narrow(
        texts, ids.selectExpr("doc_id", _CLASS_ID_EXPR), "doc_id"
    )

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        bags = shingle_bags(batch["text"], config.shingle_words)
        row_indices = parent_indices(bags.sizes)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "class_id": batch["class_id"].take(row_indices),
            "shingle": bags.elements.view(np.int64),
            "times": bags.weights,
        }

    schema = "doc_id bigint, class_id bigint, shingle bigint, times bigint"
    shingles = materialize(map_slices(member_texts, explode_shingles, schema))
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(class_id) < max(class_id) AS crosses")
    )
    shared_shingles = join_narrow(
        shingles, shingle_flags.filter("crosses"), "shingle", "left_semi"
    )
    overlaps = shared_shingles.groupBy("doc_id", "class_id").agg(
        F.sum("times").alias("shared")
    )

    def can_match(other_weight: str) -> str:
        return (
            f"shared >= {config.threshold}D * (weight + {other_weight} - shared) - 1e-9"
        )

    candidates = materialize(
        members.join(overlaps, "doc_id").filter(can_match("shared"))
    )
    min_weights = candidates.groupBy("hub").agg(F.min("weight").alias("lightest"))
    return materialize(
        lookup_join(candidates, min_weights, "hub", "doc_id").filter(
            can_match("lightest")
        )
    )


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in a group, except pairs within its largest cluster."""
    cluster_sizes = members.groupBy("hub", "class_id").count()
    largest_clusters = cluster_sizes.groupBy("hub").agg(
        F.expr("min(struct(-count, class_id)).class_id AS largest")
    )
    members = lookup_join(members, largest_clusters, "hub", "doc_id")
    members = materialize(members.withColumn("is_open", F.expr("class_id != largest")))
    block_counts = members.groupBy("hub").agg(
        _count_blocks("is_open", "open"), _count_blocks("NOT is_open", "settled")
    )
    blocks = lookup_join(
        members, block_counts.filter("open > 0"), "hub", "doc_id"
    ).withColumn(
        "block",
        F.expr(
            "if(is_open, pmod(xxhash64(doc_id), open), open + pmod(xxhash64(doc_id), settled))"
        ),
    )
    block_pairs = blocks.selectExpr(
        "*", "explode(sequence(0, open + if(is_open, settled, 0) - 1)) AS other"
    )
    tile_expr = (
        "least(block, other) * (open + settled) + greatest(block, other) AS tile"
    )
    return block_pairs.selectExpr(
        "hub", "doc_id", "class_id", "block <= other AS is_probe", tile_expr
    )
