"""Check that approximate aggregates are within their documented error bounds of exact results."""

from __future__ import annotations

from collections import Counter

import pytest

from orderloom.plans.estimates.sketches import (
    PERCENTILES,
    approx_distinct_orders,
    approx_frequent_suppliers,
    approx_order_total_quantiles,
    estimate_frequent_suppliers,
)
from tests.support import assert_near_rank, connect_duckdb, collect_tuples


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_totals_within_rank_error(spark, folder):
    groups = connect_duckdb(folder).sql(
        """WITH totals AS (SELECT * FROM po_orders WHERE order_total_amount IS NOT NULL)
           SELECT 'all', NULL, list(order_total_amount) FROM totals
           UNION ALL
           SELECT 'region', nullif(town, ''), list(order_total_amount)
           FROM totals JOIN po_suppliers USING (supplier_id) GROUP BY ALL"""
    )
    totals_by_group = {
        (scope, region): values for scope, region, values in groups.fetchall()
    }
    rows = collect_tuples(
        approx_order_total_quantiles(spark, folder).orderBy("percentile")
    )

    for group, values in totals_by_group.items():
        percentiles, counts, estimates = zip(
            *(row[2:] for row in rows if row[:2] == group)
        )
        assert percentiles == PERCENTILES and set(counts) == {len(values)}
        assert list(estimates) == sorted(estimates)
        for percentile, estimate in zip(percentiles, estimates):
            assert_near_rank(estimate, values, percentile / 100, 0.001)
    assert len(rows) == len(totals_by_group) * len(PERCENTILES)


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts = connect_duckdb(folder).sql(
        """SELECT period, count(*), count(DISTINCT (supplier_id, order_ref)),
                  count(DISTINCT supplier_id)
           FROM po_orders,
                unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) p(period)
           GROUP BY period"""
    )
    approx_counts = sorted(collect_tuples(approx_distinct_orders(spark, folder)))
    for estimate, exact in zip(
        approx_counts, sorted(exact_counts.fetchall()), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=3)


def assert_frequency_estimates(estimates: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    names = {name for name, *_ in estimates}
    assert {
        name for name, count in exact_counts.items() if count >= 0.002 * total
    } <= names
    for name, estimate, reported_total in estimates:
        assert exact_counts[name] >= 0.001 * total >= abs(estimate - exact_counts[name])
        assert reported_total == total


def test_frequent_suppliers_are_within_error_bounds(spark, folder):
    names = (
        connect_duckdb(folder).sql("SELECT supplier_name FROM po_extract").fetchall()
    )
    exact_counts = Counter(name for (name,) in names if name)
    assert_frequency_estimates(
        collect_tuples(approx_frequent_suppliers(spark, folder)), exact_counts
    )


def test_frequent_suppliers_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """CASE WHEN id % 499 = 0 THEN 'scattered' WHEN id > 299390 THEN 'late'
                   WHEN id % 3 = 0 THEN 'hot' WHEN id % 701 = 0 THEN 'rare' ELSE string(id) END"""
    extract_df = spark.range(300_000, numPartitions=3).selectExpr(
        f"{name_expr} AS supplier_name"
    )
    estimates = collect_tuples(estimate_frequent_suppliers(extract_df))
    assert {row[0] for row in estimates} == {"scattered", "late", "hot"}
    assert_frequency_estimates(
        estimates, Counter(name for (name,) in collect_tuples(extract_df))
    )
