"""Tests comparing distributed operators with plain Python on data in many small partitions."""

from __future__ import annotations

import re
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from orderloom.operators import components
from orderloom.operators.components import connected_components, build_edges_by_key
from orderloom.operators.joins import lookup_join
from orderloom.operators.near_match import candidate_pairs, find_fuzzy_pairs
from orderloom.operators.ordering import PARTITION_ID, sort_with_position
from orderloom.operators.quantiles import approx_quantiles, exact_median
from tests.support import (
    assert_near_rank,
    assert_same_rows,
    make_df,
    get_query_plan,
    session_settings,
    collect_tuples,
)


def generate_skewed_keys(count: int) -> list[int | None]:
    rng = Random(1)
    return [rng.choice([0, 0, None, rng.randrange(60)]) for _ in range(count)]


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    df = make_df(
        spark, key=generate_skewed_keys(600), row_id=(n % 9 for n in range(600))
    )
    lookup_df = make_df(spark, key=[0, 0, None, *range(30, 90)], label=range(63))
    joined_df = lookup_join(df, lookup_df, "key", "row_id", how)
    assert "_salt" in get_query_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_lookup_join_spreads_hot_key_across_partitions(spark, as_if_large):
    df = make_df(spark, key=[0] * 2_000, row_id=range(2_000))
    joined_df = lookup_join(df, make_df(spark, key=range(50)), "key", "row_id")
    rows_per_partition = Counter(
        collect_tuples(joined_df.select(F.spark_partition_id()))
    )
    assert max(rows_per_partition.values()) < 1_200


def test_lookup_join_respects_broadcast_threshold(spark):
    df = spark.range(10_000).toDF("key")
    lookup_df = spark.range(1_000).toDF("key")
    assert "Broadcast" in get_query_plan(lookup_join(df, lookup_df, "key", "key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_query_plan(
            lookup_join(df, lookup_df, "key", "key")
        )


@pytest.fixture
def grouped(spark):
    rng = Random(2)
    values = [rng.choice([None, None, 5, rng.randrange(-9, 9)]) for _ in range(500)]
    return make_df(
        spark,
        key=generate_skewed_keys(500),
        step=rng.sample(range(500), 500),
        value=values,
    )


def test_large_group_spans_multiple_partitions(as_if_large, grouped):
    hot_key_df = sort_with_position(grouped, ["key", "step"]).rows.filter("key = 0")
    assert hot_key_df.selectExpr(PARTITION_ID).distinct().count() > 1


def test_row_numbers_are_consecutive(as_if_large, grouped):
    numbered_df = sort_with_position(grouped, [F.desc("step")]).numbered("number")
    assert_same_rows(
        numbered_df.select("step", "number"), [(n, 500 - n) for n in range(500)]
    )


def test_running_totals_and_previous_values_carry_across_partitions(
    as_if_large, grouped
):
    totals = defaultdict(int)
    latest = {}
    expected = []
    for key, step, value in sorted(collect_tuples(grouped), key=lambda row: row[1]):
        expected.append((step, totals[key], latest.get(key)))
        if value is not None:
            totals[key], latest[key] = totals[key] + value, value

    ordered = sort_with_position(grouped, ["key", "step"])
    result_df = ordered.with_earlier(
        ["key"], sums={"total": "value"}, latest={"previous": "value"}
    )
    assert_same_rows(result_df.select("step", "total", "previous"), expected)


def test_ties_across_partitions_have_same_rank(as_if_large, grouped):
    ordered = sort_with_position(grouped, ["key", F.desc_nulls_first("value"), "step"])
    ranked_df = ordered.ranked(["key"], "value", "DESC NULLS FIRST", "rank")
    rank_expr = "rank() OVER (PARTITION BY key ORDER BY value DESC NULLS FIRST)"
    assert_same_rows(
        ranked_df.select("step", "rank"), grouped.selectExpr("step", rank_expr)
    )


def make_grouped_amounts_df(spark, groups: dict):
    rows = [
        (name, Decimal(value)) for name, values in groups.items() for value in values
    ]
    names, values = zip(*rows)
    df = make_df(spark, name=names, value=values, row_id=range(len(rows)))
    return df.withColumn("value", F.col("value").cast("decimal(24,6)"))


def test_exact_median_handles_edge_case_distributions(spark, as_if_large):
    rng = Random(3)
    groups = {
        None: ["0.10", "0.20"],
        "single": ["-7"],
        "tied": ["5"] * 90 + ["1", "9"],
        "narrow": [f"123456789012345678.{n:06}" for n in rng.sample(range(400), 200)],
        "two peaks": [f"{base}.{n:06}" for base in (1, 10**15) for n in range(40)],
        "wide": [
            f"{rng.uniform(-1, 1) * 10 ** rng.randrange(9):.6f}" for _ in range(301)
        ],
    }
    expected = []
    for name, raw_values in groups.items():
        values = [Decimal(raw_value) for raw_value in raw_values]
        low, high = statistics.median_low(values), statistics.median_high(values)
        nearest_count = sum(value in (low, high) for value in values)
        expected.append((name, len(values), low, high, (low + high) / 2, nearest_count))
    medians_df = exact_median(
        make_grouped_amounts_df(spark, groups), "value", "row_id", ["name"]
    )
    assert_same_rows(medians_df, expected)


def test_approx_quantiles_distinguishes_values_beyond_double_precision(spark):
    large_values = [
        "123456789012345678.123456",
        "123456789012345678.123457",
        "999999999999999999.999999",
    ]
    values = sorted(
        map(
            Decimal,
            [*large_values, *(f"-{value}" for value in large_values), "0.000001", "7"],
        )
    )
    probabilities = [(i + 0.5) / len(values) for i in range(len(values))]
    df = make_grouped_amounts_df(spark, {"a": values * 10})
    estimates_df = approx_quantiles(
        df, ["name"], "value", "value", probabilities, 1_000
    )
    assert_same_rows(
        estimates_df.select("share", "estimate"), zip(probabilities, values)
    )


@pytest.mark.parametrize(
    ("first", "step"), [(10**9, "0.37"), (10**17, "0.001"), (-(10**17), "1")]
)
def test_approx_quantiles_bounds_size_and_rank_error_for_many_large_values(
    spark, first, step
):
    values = [first + i * Decimal(step) for i in range(100_000)]
    probabilities = [0.25, 0.5, 0.99]
    estimates_df = approx_quantiles(
        make_grouped_amounts_df(spark, {"a": values}),
        ["name"],
        "value",
        "value",
        probabilities,
        2_500,
    )
    assert spark.read.parquet(*estimates_df.inputFiles()).count() == len(probabilities)
    for probability, estimate in collect_tuples(
        estimates_df.select("share", "estimate")
    ):
        assert_near_rank(estimate, values, probability, 0.001)


def test_connected_components_handles_chains_stars_and_random_edges(spark, as_if_large):
    rng = Random(4)
    chain_nodes = rng.sample(range(-(2**62), 2**62 - 1), 300)
    star_edges = [(5_000, leaf) for leaf in range(4_000, 4_200)]
    random_edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    edges = [*pairwise(chain_nodes), *star_edges, *random_edges]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))

    sources, targets = zip(*edges)
    components_df = connected_components(make_df(spark, source=sources, target=targets))
    assert_same_rows(
        components_df,
        [(node, min(members)) for node, members in component_by_node.items()],
    )


def test_edge_count_never_increases_for_interleaved_ascending_chains(
    spark, as_if_large, monkeypatch
):
    edge_counts = []
    original_connected_components = components.connected_components

    def spy_connected_components(edges_df):
        edge_counts.append(edges_df.count())
        return original_connected_components(edges_df)

    monkeypatch.setattr(components, "connected_components", spy_connected_components)
    components_df = spy_connected_components(
        spark.range(900).selectExpr("id AS source", "id + 60 AS target")
    )
    assert_same_rows(components_df, [(node, node % 60) for node in range(960)])
    assert edge_counts == sorted(edge_counts, reverse=True)


def test_build_edges_by_key_connects_each_node_to_group_minimum(spark):
    nodes_df = make_df(spark, node=range(101), key=["shared"] * 100 + ["own"])
    assert_same_rows(
        build_edges_by_key(nodes_df, "node", ["key"]), [(n, 0) for n in range(1, 100)]
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowded", [False, True])
def test_fuzzy_matching_finds_all_pairs_within_max_edit_distance(
    spark, request, crowded
):
    if crowded:
        request.getfixturevalue("as_if_large")
    rng, texts = Random(5), set()
    for text in [
        "a",
        "abcabc",
        "northtontimberltd",
        "заводсевер",
        "eafi\U0001f4e6cd" * 6,
    ] * 30:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            new_char = rng.choice(["", *"aeifcdl9\U0001f4e7"])
            text = text[:pos] + new_char + text[pos + rng.randrange(2) :]
        texts.add(text)

    distances = (
        (*pair, edit_distance(*pair)) for pair in combinations(sorted(texts), 2)
    )
    matches = collect_tuples(
        find_fuzzy_pairs(make_df(spark, text=[*texts, *texts, None]), "text")
    )
    assert_same_rows(
        [(*sorted(pair), distance) for *pair, distance in matches],
        [pair for pair in distances if pair[2] <= 2],
    )


def test_exploded_signatures_are_never_broadcast(spark):
    similar_texts_df = make_df(
        spark, text=(f"северный{letter}" for letter in map(chr, range(0x410, 0x450)))
    )
    pairs_df = find_fuzzy_pairs(similar_texts_df, "text")
    tile_join_pattern = r"^\(\d+\) (\w+Join).*\nLeft keys.*signature.*tile"
    assert re.findall(tile_join_pattern, get_query_plan(pairs_df), re.MULTILINE) == [
        "SortMergeJoin"
    ]
    assert pairs_df.count() == 64 * 63 // 2


def test_non_latin_names_generate_few_candidate_pairs(spark):
    rng = Random(6)
    letters = list(map(chr, range(0x430, 0x450)))
    names = ["".join(rng.choices(letters, k=100)) for _ in range(1_500)]
    texts_df = make_df(spark, text=[*names, *(name[1:] + "я" for name in names[:50])])
    assert (
        candidate_pairs(texts_df, "text").count()
        == find_fuzzy_pairs(texts_df, "text").count()
        == 50
    )


def test_fuzzy_matching_two_tables_returns_only_cross_table_pairs(spark, as_if_large):
    left_df = make_df(spark, text=["oak", "oaks", "birch"])
    right_df = make_df(spark, text=["oak", "oat", "elm"])
    expected = [("oak", "oat", 1), ("oaks", "oak", 1), ("oaks", "oat", 2)]
    assert_same_rows(find_fuzzy_pairs(left_df, "text", right_df), expected)
