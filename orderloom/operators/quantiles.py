"""Medians and other quantiles that preserve decimal precision.

Spark's ``median`` collects all values of a group in one task and returns a double. These
operators shuffle only counts and sketches, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.sql import exprs, group_key
from orderloom.model import HALF_MONEY, MONEY
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordering import sort_with_position
from orderloom.operators.reuse import materialize_with_metrics
from orderloom.operators.sizes import is_broadcastable

# The first pass uses log-scale buckets about 1.6 percent wide; later passes split a bucket into
# equal-width sub-buckets. A bucket with few enough rows is counted by distinct value.
_INITIAL_BUCKET_EXPR = "signum(double(_value)) * floor(64 * log1p(abs(double(_value))))"
BANDS_PER_SPLIT = 4_096
LISTABLE_ROWS = 200_000

# Below this, an amount with six decimal places round-trips through a double without loss.
_HUGE = 10**9
# As doubles, the largest amounts round to values that would overflow the money type.
_WIDE_MONEY = "decimal(25,6)"

_LOWER_MEDIAN_RANK = "(value_count + 1) DIV 2"
_UPPER_MEDIAN_RANK = "value_count DIV 2 + 1"


def exact_median(
    rows: DataFrame, value: str, row_id: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact median of a money column for each group that has a non-null value.

    Returns ``by``, ``value_count``, the two middle values ``lower_value`` and ``upper_value``,
    their exact mean ``median``, and ``middle_rows``, the number of rows equal to either. Each
    pass builds a histogram and keeps only the buckets containing the median ranks; two passes
    are typical, and a third covers about a billion rows in one bucket. An input that is small
    enough to broadcast is counted by distinct value in a single pass.
    """
    is_not_null = f"{value} IS NOT NULL"
    values = rows.filter(is_not_null).selectExpr(
        f"{group_key(by or [is_not_null])} AS _group",
        f"{value} AS _value",
        f"{row_id} AS _id",
    )
    buckets = (
        _find_median_buckets(values, "_value", first_pass=True)
        if is_broadcastable(rows)
        else _narrow_median_buckets(values)
    )
    grouped = buckets.groupBy("_group")
    return grouped.agg(
        *exprs(
            "max(value_count) AS value_count",
            "min(_low) AS lower_value",
            "max(_low) AS upper_value",
            f"CAST((min(_low) + max(_low)) * 0.5 AS {HALF_MONEY}) AS median",
            "sum(_rows) AS middle_rows",
        )
    ).selectExpr(*(f"_group.{column}" for column in by), "* EXCEPT (_group)")


def _narrow_median_buckets(values: DataFrame) -> DataFrame:
    """Narrow each group's median buckets until each contains a single distinct value."""
    buckets = _find_median_buckets(values, _INITIAL_BUCKET_EXPR, first_pass=True)
    while True:
        buckets, metrics = materialize_with_metrics(
            buckets,
            mixed="max(if(_low < _high, _rows, 0))",
            low="min(_low)",
            high="max(_high)",
        )
        if not metrics["mixed"]:
            return buckets
        # Use the overall bounds as literals so the filter is pushed down to the scan.
        in_range = values.filter(
            F.col("_value").between(metrics["low"], metrics["high"])
        )
        candidates = lookup_join(in_range, buckets, "_group", "_id").filter(
            "_value BETWEEN _low AND _high"
        )
        if metrics["mixed"] <= LISTABLE_ROWS:
            return _find_median_buckets(candidates, "_value")
        fraction = "try_divide(double(_value - _low), double(_high - _low))"
        buckets = _find_median_buckets(
            candidates, f"struct(_low, floor({BANDS_PER_SPLIT} * {fraction}))"
        )


def _find_median_buckets(
    values: DataFrame, bucket_expr: str, first_pass: bool = False
) -> DataFrame:
    """Find the one or two adjacent buckets that contain each group's median ranks.

    Each bucket has ``_low`` and ``_high`` bounds, a ``_rows`` count, and the count ``_below`` it.
    After the first pass, each input row must include these columns from its parent bucket.
    """
    window = "PARTITION BY _group"
    parent_aggs = (
        () if first_pass else ("min(_below) AS _skipped", "max(value_count) AS _total")
    )
    rank_offset = "0" if first_pass else f"min(_skipped) OVER ({window})"
    total = f"sum(_rows) OVER ({window})" if first_pass else "_total"
    histogram = values.groupBy(*exprs("_group", f"{bucket_expr} AS _band")).agg(
        *exprs(
            "min(_value) AS _low",
            "max(_value) AS _high",
            "count(*) AS _rows",
            *parent_aggs,
        )
    )
    return histogram.selectExpr(
        "_group",
        "_low",
        "_high",
        "_rows",
        f"{rank_offset} + sum(_rows) OVER ({window} ORDER BY _low) - _rows AS _below",
        f"{total} AS value_count",
    ).filter(
        f"_below < {_UPPER_MEDIAN_RANK} AND _below + _rows >= {_LOWER_MEDIAN_RANK}"
    )


def exact_day_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    days_col: str,
    quantiles: Mapping[str, Fraction],
    *extra_aggs: str,
) -> DataFrame:
    """Compute exact quantiles of a day count: for each ``q``, the value at rank ``ceil(q * n)``.

    Each group is first reduced to a histogram of days, whose size is bounded by the date range.
    ``extra_aggs`` are additional aggregates over that histogram; its count column is ``day_rows``.
    """
    window = f"PARTITION BY {', '.join(by)}"
    histogram = rows.groupBy(*by, days_col).agg(F.expr("count(*) AS day_rows"))
    cumulative = histogram.selectExpr(
        "*",
        f"sum(day_rows) OVER ({window} ORDER BY {days_col}) AS _through",
        f"sum(day_rows) OVER ({window}) AS _total",
    )
    quantile_aggs = (
        f"min({days_col}) FILTER (WHERE _through * {q.denominator} >= _total * {q.numerator}) AS {name}"
        for name, q in quantiles.items()
    )
    return cumulative.groupBy(*by).agg(*exprs(*extra_aggs, *quantile_aggs))


def approx_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    row_id: str,
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Return ``value_count`` and a quantile ``estimate`` per group and probability (``share``).

    Values must be non-null money amounts. Each estimate is an input value, with a rank error of
    1 / accuracy. Sketches store doubles, which lose precision on very large amounts. For such
    estimates, a second pass sketches the exact offsets from the estimate, assigning a large
    sentinel offset to amounts that map to a different double.
    """
    values = rows.selectExpr(
        f"{group_key(by)} AS _group", f"{value} AS _value", f"{row_id} AS _id"
    )

    def percentile_sql(expr: str) -> str:
        return (
            f"percentile_approx({expr}, {_double_array_sql(probabilities)}, {accuracy})"
        )

    initial_estimates, metrics = materialize_with_metrics(
        values.groupBy("_group")
        .agg(
            *exprs(
                "count(*) AS value_count",
                f"{percentile_sql('double(_value)')} AS doubles",
            )
        )
        .selectExpr(
            "_group", "value_count", "posexplode(doubles) AS (_place, _double)"
        ),
        huge=f"count_if(abs(_double) >= {_HUGE})",
    )
    estimate = f"CAST(_double AS {_WIDE_MONEY})"
    if metrics["huge"]:
        large_estimates = (
            initial_estimates.filter(f"abs(_double) >= {_HUGE}")
            .select("_group", "_double")
            .distinct()
        )
        is_same_double = "double(_value) = _double"
        offset = f"if({is_same_double}, double(_value - {estimate}), signum(_value - _double) * {_HUGE})"
        corrections = (
            lookup_join(values, large_estimates, "_group", "_id")
            .groupBy("_group", "_double")
            .agg(
                *exprs(
                    f"{percentile_sql(offset)} AS offsets",
                    f"min(_value) FILTER (WHERE {is_same_double}) AS lowest",
                    f"max(_value) FILTER (WHERE {is_same_double}) AS highest",
                )
            )
        )
        initial_estimates = initial_estimates.join(
            corrections, ["_group", "_double"], "left"
        )
        corrected = f"{estimate} + CAST(coalesce(offsets[_place], 0) AS {MONEY})"
        estimate = f"least(greatest({corrected}, lowest), highest)"
    return initial_estimates.selectExpr(
        "_group.*",
        f"{_double_array_sql(probabilities)}[_place] AS share",
        "value_count",
        f"CAST({estimate} AS {MONEY}) AS estimate",
    )


def summarize(counted: DataFrame, by: Sequence[str], size: int) -> DataFrame:
    """Compress each group's ``value`` and ``weight`` rows to at most ``size``, preserving decimals.

    Each retained value absorbs the weight of the values just below it, for a rank error of at most
    1 / size of the group. Summaries can be merged and compressed again; their errors accumulate.
    """
    histogram = counted.groupBy(*by, "value").agg(F.expr("sum(weight) AS weight"))
    ordered = sort_with_position(histogram, [*by, "value"])
    totals = ordered.rows.groupBy(*by).agg(F.expr("sum(weight) AS _total"))
    cumulative = lookup_join(
        ordered.with_earlier(by, {"_below": "weight"}),
        totals,
        by,
        "value",
        like=counted,
    )
    buckets = cumulative.groupBy(*by, F.expr(f"_below * {size} DIV _total AS _step"))
    return buckets.agg(*exprs("max(value) AS value", "sum(weight) AS weight")).drop(
        "_step"
    )


def medians_from_summary(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ``value_count`` and ``median`` from its quantile summary."""
    window = f"PARTITION BY {', '.join(by)}"
    is_upper = (
        f"2 * sum(weight) OVER ({window} ORDER BY value) >= sum(weight) OVER ({window})"
    )
    grouped = summary.selectExpr("*", f"{is_upper} AS is_upper").groupBy(*by)
    return grouped.agg(
        *exprs("sum(weight) AS value_count", "min(if(is_upper, value, NULL)) AS median")
    )


def _double_array_sql(numbers: Sequence[float]) -> str:
    return f"array({', '.join(f'{number}d' for number in numbers)})"
