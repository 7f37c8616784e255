"""Unsupervised spend categorization from item descriptions.

Descriptions are too short to cluster, but a supplier mostly sells one kind of goods. Suppliers
are therefore over-clustered on the words of all their items, and clusters with similar centroids
are merged. A word concentrated in one cluster becomes a keyword of that category; words common
to all clusters, such as those in delivery notes, do not. Finally, each item is assigned a
category based on its own keywords, regardless of supplier.

Clustering uses feature hashing and the keywords are a table, so vocabulary size is not limited.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.sql import exprs, struct
from orderloom.model import MONEY_SUM
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import materialize, materialize_with_metrics
from orderloom.sources.folders import ScratchFolder
from orderloom.sources.tables import Tables

UNCATEGORIZED = "uncategorized"

# These bound the size of the centroids, the only data collected to the driver.
NUM_CLUSTERS = 40
NUM_HASH_FEATURES = 1 << 14

MERGE_COSINE_THRESHOLD = 0.3
MIN_KEYWORD_SHARE = 0.6
CATEGORY_NAME_WORDS = 3


def aggregate_spend_by_tokens(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate item count and spend by supplier and token set, ignoring quantities and case."""
    tokens = (
        r"regexp_extract_all(lower(coalesce(item_description, '')), r'\p{L}{2,}', 0)"
    )
    supplier_items = lookup_join(
        items, orders.select("order_id", "supplier_id"), "order_id", "item_id"
    )
    grouped = supplier_items.groupBy(
        *exprs("supplier_id", f"sort_array(array_distinct({tokens})) AS words")
    )
    return grouped.agg(*exprs("count(*) AS item_rows", "sum(item_amount) AS spend"))


def compute_word_weights(spend: DataFrame) -> DataFrame:
    """Compute a TF-IDF ``weight`` for each supplier and word, L2-normalized per supplier."""
    # Each item contributes a total weight of 1, so long notes do not outweigh short product names.
    term_freqs, metrics = materialize_with_metrics(
        spend.selectExpr(
            "supplier_id", "item_rows / size(words) AS votes", "explode(words) AS word"
        )
        .groupBy("supplier_id", "word")
        .agg(F.expr("sum(votes) AS votes")),
        suppliers="approx_count_distinct(supplier_id)",
    )
    # Down-weight words that nearly all suppliers use; however frequent, they are uninformative.
    idf = f"greatest(0.05d, ln({metrics['suppliers']} / count))"
    tf_idf = materialize(
        lookup_join(
            term_freqs, term_freqs.groupBy("word").count(), "word", "supplier_id"
        ).selectExpr("supplier_id", "word", f"votes * {idf} AS weight")
    )
    norms = tf_idf.groupBy("supplier_id").agg(
        F.expr("sqrt(sum(weight * weight)) AS length")
    )
    return lookup_join(tf_idf, norms, "supplier_id", "word").selectExpr(
        "supplier_id", "word", "weight / length AS weight"
    )


def _build_feature_vectors(weights: DataFrame) -> DataFrame:
    """Build a sparse vector of hashed weights per supplier, in the ``VectorUDT`` storage layout."""
    vector = struct(
        type="0Y",
        size=str(NUM_HASH_FEATURES),
        indices="own.feature",
        values="own.weight",
    )
    path = f"{ScratchFolder(weights.sparkSession).path}/profiles"
    (
        weights.groupBy(
            *exprs("supplier_id", f"pmod(hash(word), {NUM_HASH_FEATURES}) AS feature")
        )
        .agg(F.expr("sum(weight) AS weight"))
        .groupBy("supplier_id")
        .agg(F.expr("sort_array(collect_list(struct(feature, weight))) AS own"))
        .selectExpr("supplier_id", f"{vector} AS features")
        .sortWithinPartitions("supplier_id")
        .write.parquet(path)
    )
    schema = StructType().add("supplier_id", "long").add("features", VectorUDT())
    return weights.sparkSession.read.schema(schema).parquet(path)


def _merge_similar_clusters(centroids: np.ndarray, sizes: np.ndarray) -> list[int]:
    """Return each cluster's category, merging greedily by cosine similarity, largest first."""
    category_vectors: list[np.ndarray] = []
    assignments = [0] * len(centroids)
    for cluster in sorted(range(len(centroids)), key=lambda cluster: -sizes[cluster]):
        centroid, size = centroids[cluster], sizes[cluster]
        similarities = [
            centroid @ vector / np.linalg.norm(vector) for vector in category_vectors
        ]
        if similarities and max(similarities) >= MERGE_COSINE_THRESHOLD:
            assignments[cluster] = int(np.argmax(similarities))
            category_vectors[assignments[cluster]] += size * centroid
        elif size:
            assignments[cluster] = len(category_vectors)
            category_vectors.append(size * centroid)
    return assignments


def learn_keywords(spend: DataFrame, clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return each ``word`` concentrated in one ``category``; ``strength`` is its percent share."""
    weights, metrics = materialize_with_metrics(
        compute_word_weights(spend), rows="count(*)"
    )
    if not metrics["rows"]:
        return weights.selectExpr("word", "word AS category", "0L AS strength")
    features = _build_feature_vectors(weights)
    model = KMeans(k=clusters, distanceMeasure="cosine", maxIter=5, seed=1).fit(
        features
    )
    cluster_to_category = _merge_similar_clusters(
        np.array(model.clusterCenters()), model.summary.clusterSizes
    )
    supplier_categories = model.transform(features).select(
        "supplier_id", F.lit(cluster_to_category)[F.col("prediction")].alias("kind")
    )

    keywords = materialize(
        lookup_join(weights, supplier_categories, "supplier_id", "word")
        .groupBy("word", "kind")
        .agg(F.expr("sum(weight) AS weight"))
        .selectExpr("*", "weight / sum(weight) OVER (PARTITION BY word) AS share")
        .filter(f"share >= {MIN_KEYWORD_SHARE}")
    )
    # Name each category after its top keywords by weight. Each task shuffles only its local top N.
    category_names = (
        keywords.selectExpr(
            "*", "row_number() OVER (PARTITION BY kind ORDER BY weight DESC, word) AS n"
        )
        .filter(f"n <= {CATEGORY_NAME_WORDS}")
        .groupBy("kind")
        .agg(F.expr("listagg(word, '/') WITHIN GROUP (ORDER BY n) AS category"))
    )
    category_keywords = lookup_join(
        keywords, materialize(category_names), "kind", "word"
    )
    return category_keywords.selectExpr(
        "word", "category", "bigint(100 * share) AS strength"
    )


def with_category(spend: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add the category with the highest total keyword strength across each row's ``words``."""
    keyed_spend = spend.selectExpr(
        "*", "unhex(md5(array_join(words, ' '))) AS description"
    )
    description_words = keyed_spend.dropDuplicates(["description"]).selectExpr(
        "description", "explode(words) AS word"
    )
    best_categories = (
        lookup_join(materialize(description_words), keywords, "word", "description")
        .groupBy("description", "category")
        .agg(F.expr("sum(strength) AS strength"))
        .groupBy("description")
        .agg(F.expr("min_by(category, struct(-strength, category)) AS category"))
    )
    categorized = lookup_join(
        keyed_spend, best_categories, "description", "supplier_id", "left"
    )
    return categorized.drop("description").fillna(UNCATEGORIZED, "category")


def aggregate_spend_by_category(
    items: DataFrame, orders: DataFrame, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Total items and spend by category and supplier. Items with no keyword are ``uncategorized``."""
    spend = materialize(aggregate_spend_by_tokens(items, orders))
    return (
        with_category(spend, learn_keywords(spend, clusters))
        .groupBy("category", "supplier_id")
        .agg(
            *exprs(
                "sum(item_rows) AS item_rows",
                f"CAST(sum(spend) AS {MONEY_SUM}) AS spend",
            )
        )
    )


def categorize_spend(
    spark: SparkSession, data_dir: str, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Learn spend categories from item descriptions and sum each supplier's spend by category."""
    tables = Tables(spark, data_dir)
    return aggregate_spend_by_category(tables.items, tables.orders, clusters)
