"""Supplier deduplication. Duplicates arise because loads match suppliers by exact name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.contacts import email_key, name_key, phone_key
from orderloom.functions.sql import exprs
from orderloom.model import ORDERS
from orderloom.operators.components import connected_components, build_edges_by_key
from orderloom.operators.joins import lookup_join
from orderloom.operators.near_match import find_fuzzy_pairs
from orderloom.operators.reuse import materialize, share, union_by_name
from orderloom.operators.sizes import repartition_for_fan_out
from orderloom.sources.folders import new_folder_path
from orderloom.sources.scans import save
from orderloom.sources.tables import Tables, table_path

SUPPLIERS_PER_TILE = 500


def find_similar_names(suppliers: DataFrame) -> DataFrame:
    """Return all supplier pairs whose name keys are within an edit distance of two.

    Only distinct keys are compared. Each matching key pair is then expanded to all of its
    supplier pairs. Suppliers are hashed into buckets (tiles) of bounded size, so the expansion
    of a hot key is spread across tasks.
    """
    keyed_suppliers = materialize(
        suppliers.selectExpr(
            f"{name_key('supplier_name')} AS key",
            "struct(supplier_id, supplier_name) AS supplier",
        )
    ).filter("key IS NOT NULL")
    key_counts = share(
        keyed_suppliers.groupBy("key").agg(
            *exprs(
                "count(*) AS n", f"int(ceil(count(*) / {SUPPLIERS_PER_TILE})) AS tiles"
            )
        )
    )
    tiled_suppliers = share(
        lookup_join(keyed_suppliers, key_counts, "key", "supplier").selectExpr(
            "key", "int(pmod(xxhash64(supplier), tiles)) AS tile", "supplier"
        )
    )

    pairs = find_fuzzy_pairs(key_counts, "key").union(
        key_counts.filter("n > 1").selectExpr("key", "key", "0")
    )
    for side in ("left", "right"):
        tile_expr = f"explode(sequence(0, tiles - 1)) AS {side}_tile"
        pairs = pairs.join(
            key_counts.selectExpr(f"key AS {side}_text", tile_expr), f"{side}_text"
        )
    tile_members = tiled_suppliers.groupBy("key", "tile").agg(
        F.expr("collect_list(supplier)")
    )
    for side in ("left", "right"):
        join_keys = [f"{side}_text", f"{side}_tile"]
        pairs = pairs.join(tile_members.toDF(*join_keys, f"{side}_members"), join_keys)

    return (
        repartition_for_fan_out(
            pairs, "left_text", "left_tile", "right_text", "right_tile"
        )
        .selectExpr("*", "explode(left_members) AS one")
        .selectExpr("distance", "one", "explode(right_members) AS other")
        .filter("distance > 0 OR one.supplier_id < other.supplier_id")
        .selectExpr(
            "least(one, other).supplier_id AS left_id",
            "greatest(one, other).supplier_id AS right_id",
            "least(one, other).supplier_name AS left_name",
            "greatest(one, other).supplier_name AS right_name",
            "distance",
        )
    )


def supplier_masters(suppliers: DataFrame) -> DataFrame:
    """Map each ``supplier_id`` to ``master_id``, the lowest id in its connected component.

    Suppliers are connected when they share a name, email or phone key.
    """
    match_keys = f"{name_key('supplier_name')}, {email_key('email')}, {phone_key('contact_number')}"
    supplier_keys = suppliers.selectExpr(
        "supplier_id", f"posexplode(array({match_keys})) AS (kind, key)"
    )
    edges = build_edges_by_key(
        share(supplier_keys.filter("key IS NOT NULL")), "supplier_id", ["kind", "key"]
    )
    clusters = connected_components(edges).withColumnRenamed("node", "supplier_id")
    return suppliers.join(clusters, "supplier_id", "left").selectExpr(
        "supplier_id", "coalesce(component, supplier_id) AS master_id"
    )


def remap_orders_to_masters(orders: DataFrame, masters: DataFrame) -> DataFrame:
    """Replace each order's ``supplier_id`` with its master id; orphaned orders are unchanged."""
    joined = lookup_join(orders, masters, "supplier_id", "order_id", "left")
    remapped_orders = joined.withColumn(
        "supplier_id", F.expr("coalesce(master_id, supplier_id)")
    )
    return remapped_orders.selectExpr(*orders.columns)


def build_consolidation_report(
    masters: DataFrame, orders_before: DataFrame, orders_after: DataFrame
) -> DataFrame:
    """Return each supplier's cluster and its order row counts before and after remapping."""
    cluster_sizes = masters.groupBy("master_id").agg(F.expr("count(*) AS cluster_size"))
    tagged_orders = union_by_name(
        [
            orders_before.selectExpr("supplier_id", "true AS before"),
            orders_after.selectExpr("supplier_id", "true AS after"),
        ]
    )
    order_counts = tagged_orders.groupBy("supplier_id").agg(
        *exprs("count(before) AS before", "count(after) AS after")
    )
    clustered = lookup_join(masters, cluster_sizes, "master_id", "supplier_id")
    return clustered.join(order_counts, "supplier_id", "left").selectExpr(
        "supplier_id",
        "master_id",
        "cluster_size",
        "coalesce(before, 0) AS orders_before",
        "coalesce(after, 0) AS orders_after",
    )


def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all supplier pairs whose names are within two edits, ignoring case and punctuation."""
    return find_similar_names(Tables(spark, data_dir).suppliers)


def consolidate_suppliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge suppliers linked by a shared name, email or phone, and remap their orders.

    Writes ``supplier_masters`` and the remapped order table to ``out_dir``.
    """
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_folder_path(spark, "consolidated")
    masters = save(supplier_masters(tables.suppliers), f"{out_dir}/supplier_masters")
    remapped_orders = save(
        remap_orders_to_masters(tables.orders, masters), table_path(out_dir, ORDERS)
    )
    return build_consolidation_report(masters, tables.orders, remapped_orders)
