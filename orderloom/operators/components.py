"""Connected components: group nodes that are transitively linked by shared keys."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.sql import exprs
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import materialize, materialize_with_metrics

LINKS_PER_TASK = 200_000


def build_edges_by_key(df: DataFrame, node: str, key: Sequence[str]) -> DataFrame:
    """Build edges from each node (``source``) to the smallest node with the same key (``target``).

    This gives the same connectivity as linking all pairs, with only one edge per group member.
    """
    bounds = df.groupBy(*key).agg(
        *exprs(f"min({node}) AS target", f"max({node}) AS _last")
    )
    hubs = bounds.filter("target < _last").drop("_last")
    edges = lookup_join(df, hubs, key, node).filter(f"{node} != target")
    return edges.selectExpr(f"{node} AS source", "target")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in ``links`` with its ``component``, the smallest node reachable from it.

    Each task contracts a bounded partition of the edges. Range partitioning colocates a node's
    edges while spreading those of a high-degree node across tasks. Nodes that appear in several
    partitions then link those partitions' roots, and the resulting smaller graph is solved
    recursively. The recursion depth is logarithmic in the length of the longest path.
    """
    links, metrics = materialize_with_metrics(links, links="count(*)")
    num_tasks = math.ceil(metrics["links"] / LINKS_PER_TASK)
    if num_tasks <= 1:
        # Base case: the remaining edges fit in a single task.
        return _contract_partitions(links.coalesce(1), "{}").withColumnRenamed(
            "root", "component"
        )

    # Choose roots by hash, as choosing by id would barely shorten a path with ascending ids.
    priority = f"xxhash64({metrics['links']}, {{}})"
    symmetric_edges = links.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    partitioned_edges = symmetric_edges.repartitionByRange(
        num_tasks, "source", "target"
    )
    local_roots = materialize(_contract_partitions(partitioned_edges, priority))
    min_root = F.expr(f"min_by(root, {priority.format('root')}) AS target")
    node_roots = materialize(local_roots.groupBy("node").agg(min_root))

    root_edges = (
        local_roots.join(node_roots, "node")
        .filter("root != target")
        .selectExpr("root AS source", "target")
    )
    root_components = connected_components(root_edges.distinct()).withColumnRenamed(
        "node", "target"
    )
    members = materialize(
        lookup_join(node_roots, root_components, "target", "node", "left").selectExpr(
            "node", "coalesce(component, target) AS root"
        )
    )
    component_ids = members.groupBy("root").agg(F.expr("min(node) AS component"))
    return lookup_join(members, component_ids, "root", "node").drop("root")


def _contract_partitions(links: DataFrame, priority: str) -> DataFrame:
    """Map each ``node`` to the ``root`` of its connected component within each partition.

    ``priority`` is a template for a SQL expression that orders the nodes without ties. The node
    that sorts first in a component becomes its root.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not chunks:
            return
        ids, priorities = np.hstack(chunks).reshape(2, -1)
        _, first_indices, ranks = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = ids[first_indices]
        edges = ranks.reshape(2, -1)

        # Union-find: attach each root to its smallest adjacent root, compress paths, and repeat
        # with the edges that still connect different trees.
        root = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            edges = root[edges]
            edges = edges[:, edges[0] != edges[1]]
        yield pa.record_batch([nodes, nodes[root]], names=["node", "root"])

    priority_exprs = (
        f"{priority.format(end)} AS {end}_priority" for end in ("source", "target")
    )
    ranked_edges = links.selectExpr("source", "target", *priority_exprs)
    return ranked_edges.mapInArrow(contract, "node bigint, root bigint")
