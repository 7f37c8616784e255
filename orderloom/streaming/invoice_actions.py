"""Incrementally maintain each invoice's follow-up action from out-of-order status updates.

Streaming state holds the latest status of every invoice line. Each micro-batch looks up the last
stored version of its updated lines and applies the deltas to the per-invoice counts in a single
commit. Lines are partitioned by time bucket, and the state tracks the buckets each line has
appeared in, so the lookup skips all other buckets and the invoice's other lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.invoices import IS_PENDING, IS_UNVERIFIED, action_status
from orderloom.functions.sql import exprs, group_key
from orderloom.model import Table
from orderloom.operators.reuse import materialize, union_by_name
from orderloom.plans.maintenance.upserts import INVOICE_KEY, HAS_INVOICE_KEY, RECENCY
from orderloom.sources.folders import ScratchFolder, new_folder_path
from orderloom.sources.store import Change, Store
from orderloom.streaming.rolling import MergeOnReadTable, time_bucket_expr
from orderloom.streaming.runtime import (
    create_store_writer,
    read_extract_stream,
    run_query,
)

LINE_KEY = [*INVOICE_KEY, "order_ref", "order_description"]
_LINE_KEY_EXPR = f"{group_key(LINE_KEY)} AS line"
_TIME_BUCKET = time_bucket_expr("recorded_at", hours=720)

INVOICE_LINES = MergeOnReadTable(
    Table("invoice_lines").with_columns(
        **dict.fromkeys(LINE_KEY, "string"),
        invoice_status="string",
        recorded_at="timestamp",
    ),
    key=LINE_KEY,
    section=_TIME_BUCKET,
)

_COUNT_CONDITIONS = {
    "line_count": "true",
    "pending_lines": IS_PENDING,
    "unknown_lines": IS_UNVERIFIED,
}
INVOICE_ACTIONS = MergeOnReadTable(
    Table("invoice_actions").with_columns(
        **dict.fromkeys(INVOICE_KEY, "string"),
        **dict.fromkeys(_COUNT_CONDITIONS, "bigint"),
        last_recorded_at="timestamp",
    ),
    key=INVOICE_KEY,
    combine={**dict.fromkeys(_COUNT_CONDITIONS, "sum"), "last_recorded_at": "max"},
)


def get_latest_line_statuses(extract_df: DataFrame) -> DataFrame:
    """Return the status from each invoice line's latest record, even if that status is null."""
    grouped_lines = extract_df.filter(HAS_INVOICE_KEY).groupBy(*LINE_KEY)
    return grouped_lines.agg(
        *exprs(
            f"max_by(invoice_status, {RECENCY}) AS invoice_status",
            "max(recorded_at) AS recorded_at",
            f"collect_set({_TIME_BUCKET}) AS stretches",
        )
    )


def compute_count_deltas(updated_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Compute per-invoice count deltas from replacing ``previous_df`` lines with ``updated_df``."""
    signed_df = union_by_name(
        [
            updated_df.selectExpr("*", "1 AS sign"),
            previous_df.selectExpr("*", "-1 AS sign"),
        ]
    )
    delta_exprs = (
        f"sum(if({condition}, sign, 0)) AS {name}"
        for name, condition in _COUNT_CONDITIONS.items()
    )
    return signed_df.groupBy(*INVOICE_KEY).agg(
        *exprs(*delta_exprs, "max(recorded_at) AS last_recorded_at")
    )


def _update_actions(change: Change, touched_lines: DataFrame) -> None:
    with ScratchFolder(change.spark) as scratch:
        updated_df = materialize(touched_lines, scratch)
        buckets = [
            row[0]
            for row in updated_df.selectExpr("explode(stretches)").distinct().collect()
        ]
        stored_df = INVOICE_LINES.written_in(change.store, buckets).selectExpr(
            "*", _LINE_KEY_EXPR
        )
        previous_df = INVOICE_LINES.merged(
            stored_df.join(updated_df.selectExpr(_LINE_KEY_EXPR), "line", "left_semi")
        )
        INVOICE_ACTIONS.add(change, compute_count_deltas(updated_df, previous_df))
        INVOICE_LINES.add(change, updated_df)


def read_current_actions(store: Store) -> DataFrame:
    """Return each invoice's counts and action as of the stream's latest commit."""
    action_expr = action_status("pending_lines > 0", "unknown_lines > 0")
    return INVOICE_ACTIONS.read(store).selectExpr(
        *INVOICE_KEY,
        *_COUNT_CONDITIONS,
        f"{action_expr} AS action_status",
        "last_recorded_at",
    )


def stream_invoice_actions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep each invoice's follow-up action up to date, handling out-of-order status updates."""
    store = Store(spark, out_dir or new_folder_path(spark, INVOICE_ACTIONS.name))
    lines_df = get_latest_line_statuses(read_extract_stream(spark, data_dir))
    run_query(
        spark,
        create_store_writer(lines_df, store, INVOICE_ACTIONS.name, _update_actions),
        every,
    )
    return read_current_actions(store)
