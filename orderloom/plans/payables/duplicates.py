"""Detect suspected duplicate invoices.

Rows are never compared pairwise, so a million identical invoices from one supplier cost no more
than any other million rows. A row's match count is the number of rows in its lookback window minus
those with the same reference. Its first match is the first row in the window or, if that row has
the same reference, the first row with a different one.

Both are derived from aggregates over *buckets* (the ``cell`` column): rows with the same supplier,
amount, date and range partition. Window functions run within a bucket, or over the few buckets of
a supplier and amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import exprs, struct
from orderloom.operators.ordering import POSITION, PARTITION_ID, sort_with_position
from orderloom.plans.relations import with_order
from orderloom.sources.tables import Tables

MAX_DAYS_APART = 7

_MATCH_KEY = ["supplier_id", "invoice_amount"]
_BUCKET_KEY = [*_MATCH_KEY, "cell"]
_ROW_STRUCT = struct(position=POSITION, id="invoice_id", reference="invoice_reference")

# Bucket ids are ordered by date and then by partition, so a date range maps to a bucket id range.
_BUCKETS_PER_DAY = 1 << 32


def _over_clause(partition_columns: list[str], frame: str) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_columns)} {frame})"


def _recent_buckets_frame(max_days_apart: int, frame_end: str) -> str:
    lookback = max_days_apart * _BUCKETS_PER_DAY + _BUCKETS_PER_DAY // 2
    return f"ORDER BY cell RANGE BETWEEN {lookback} PRECEDING AND {frame_end}"


def _match_within_buckets(df: DataFrame) -> DataFrame:
    """Add the bucket's first row as ``leader`` and the in-bucket match count as ``in_cell``."""
    order_by = f"ORDER BY {POSITION}"
    return df.selectExpr(
        "*",
        f"first({_ROW_STRUCT}) {_over_clause(_BUCKET_KEY, order_by)} AS leader",
        f"row_number() {_over_clause(_BUCKET_KEY, order_by)} AS place",
    ).selectExpr(
        "*",
        f"place - row_number() {_over_clause([*_BUCKET_KEY, 'invoice_reference'], order_by)} AS in_cell",
    )


def _summarize_buckets(df: DataFrame, max_days_apart: int) -> DataFrame:
    """Summarize each bucket whose lookback window has at least two distinct references.

    ``before`` counts the rows in the window's preceding buckets. ``first`` and ``second`` are the
    earliest rows of the window's first two references.
    """
    recent_frame, prior_frame = (
        _recent_buckets_frame(max_days_apart, end)
        for end in ("CURRENT ROW", "1 PRECEDING")
    )
    first_with_other_ref = (
        f"min({_ROW_STRUCT}) FILTER (WHERE invoice_reference != leader.reference)"
    )
    return (
        df.groupBy(*_BUCKET_KEY)
        .agg(
            *exprs(
                "count(*) AS n", f"array(min(leader), {first_with_other_ref}) AS firsts"
            )
        )
        .selectExpr(
            *_BUCKET_KEY,
            f"coalesce(sum(n) {_over_clause(_MATCH_KEY, prior_frame)}, 0) AS before",
            f"flatten(collect_list(firsts) {_over_clause(_MATCH_KEY, recent_frame)}) AS firsts",
        )
        .selectExpr(
            *_BUCKET_KEY,
            "before",
            "firsts[0] AS first",
            "array_min(filter(firsts, other -> other.reference != firsts[0].reference)) AS second",
        )
        .filter("second IS NOT NULL")
    )


def _count_prior_same_reference(df: DataFrame, max_days_apart: int) -> DataFrame:
    """Per bucket and reference, count same-reference rows in prior buckets within the lookback."""
    window = _over_clause(
        [*_MATCH_KEY, "invoice_reference"],
        _recent_buckets_frame(max_days_apart, "1 PRECEDING"),
    )
    reference_counts = df.groupBy(*_BUCKET_KEY, "invoice_reference").count()
    return reference_counts.selectExpr("*", f"sum(count) {window} AS own").filter(
        "own > 0"
    )


def find_suspected_duplicates(
    invoices: DataFrame, orders: DataFrame, max_days_apart: int = MAX_DAYS_APART
) -> DataFrame:
    """Return invoice rows that match an earlier row, with the match count and first match id.

    Rows match if they have the same supplier and positive amount, dates within ``max_days_apart``
    and different references. Rows that share a reference are lines of the same invoice. Ties on
    date are broken by invoice id.
    """
    candidates = invoices.filter(
        "invoice_reference IS NOT NULL AND invoice_date IS NOT NULL AND invoice_amount > 0"
    )
    output_columns = [
        "invoice_id",
        "supplier_id",
        "invoice_reference",
        "invoice_date",
        "invoice_amount",
    ]
    joined = with_order(candidates, orders, "supplier_id")
    sorted_invoices = sort_with_position(
        joined, [*_MATCH_KEY, "invoice_date", "invoice_id"], output_columns
    )
    bucket_expr = (
        f"unix_date(invoice_date) * {_BUCKETS_PER_DAY}L + {PARTITION_ID} AS cell"
    )
    bucketed = _match_within_buckets(sorted_invoices.rows.selectExpr("*", bucket_expr))
    return (
        bucketed.join(_summarize_buckets(bucketed, max_days_apart), _BUCKET_KEY)
        .join(
            _count_prior_same_reference(bucketed, max_days_apart),
            [*_BUCKET_KEY, "invoice_reference"],
            "left",
        )
        .selectExpr(
            *output_columns,
            "in_cell + before - coalesce(own, 0) AS earlier_matches",
            "if(first.reference = invoice_reference, second.id, first.id) AS first_match_id",
        )
        .filter("earlier_matches > 0")
    )


def duplicate_invoices(
    spark: SparkSession, data_dir: str, max_days_apart: int = MAX_DAYS_APART
) -> DataFrame:
    """Find invoices with the same supplier and amount, nearby dates and different references."""
    tables = Tables(spark, data_dir)
    return find_suspected_duplicates(tables.invoices, tables.orders, max_days_apart)
