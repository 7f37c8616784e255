"""Track order rows awaiting an invoice, matching them to invoice rows across micro-batches.

A stream-stream join would pair every order row of a purchase order with every invoice row, and
could never emit unmatched rows without a watermark. Instead, both sides are stored in tables
partitioned by time bucket. Each micro-batch reads only its own and adjacent buckets, and finds
each order row's next invoice by sorting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numbers import order_number
from orderloom.functions.sql import group_key
from orderloom.model import Table
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordering import sort_with_position
from orderloom.operators.reuse import (
    materialize_with_metrics,
    union_by_name,
    with_columns_evaluated_once,
)
from orderloom.plans.quality.validation import HAS_INVOICE
from orderloom.sources.folders import ScratchFolder, new_folder_path
from orderloom.sources.store import Change, Store
from orderloom.streaming.rolling import MergeOnReadTable, time_bucket_expr
from orderloom.streaming.runtime import (
    create_store_writer,
    read_extract_stream,
    run_query,
)

GRACE_HOURS = 720

# Use microseconds because interval arithmetic is affected by DST in the session time zone.
_DEADLINE = f"unix_micros(recorded_at) + {GRACE_HOURS * 3_600_000_000}L"
_TIME_BUCKET = time_bucket_expr("recorded_at", GRACE_HOURS)
_MAX_EVENT_TIME_KEY = "awaiting_invoice/clock_micros"
_ORDER_KEY = ["supplier_name", "order_number"]
_EVENT_SCHEMA = {
    "supplier_name": "string",
    "order_number": "bigint",
    "recorded_at": "timestamp",
}

INVOICE_TIMES = MergeOnReadTable(
    Table("invoice_times").with_columns(**_EVENT_SCHEMA),
    key=list(_EVENT_SCHEMA),
    section=_TIME_BUCKET,
)
ORDER_ROWS = MergeOnReadTable(
    Table("awaiting_invoice").with_columns(
        src_seq="bigint", **_EVENT_SCHEMA, first_invoice_at="timestamp"
    ),
    key=["src_seq", *_EVENT_SCHEMA],
    combine={"first_invoice_at": "min"},
    section=_TIME_BUCKET,
)


def with_first_invoice(orders_df: DataFrame, invoice_times_df: DataFrame) -> DataFrame:
    """Add ``first_invoice_at``, the earliest invoice time between a row's event time and deadline."""
    events_df = union_by_name([orders_df, invoice_times_df.select(*_EVENT_SCHEMA)])
    events_desc = sort_with_position(
        events_df, [*_ORDER_KEY, F.desc("recorded_at"), F.asc_nulls_first("src_seq")]
    )
    invoice_time_expr = "if(src_seq IS NULL, recorded_at, NULL)"
    matched_df = events_desc.with_earlier(
        _ORDER_KEY, latest={"next_invoice": invoice_time_expr}
    )
    return matched_df.filter("src_seq IS NOT NULL").selectExpr(
        *orders_df.columns,
        f"if(unix_micros(next_invoice) <= {_DEADLINE}, next_invoice, NULL) AS first_invoice_at",
    )


def _read_adjacent_buckets(
    store: Store,
    state_table: MergeOnReadTable,
    incoming_df: DataFrame,
    buckets: list[int],
    offset: int,
) -> DataFrame:
    """Read stored rows for the incoming order keys, in the same time bucket or ``offset`` away."""
    stored_df = state_table.written_in(
        store, [*buckets, *(bucket + offset for bucket in buckets)]
    )
    stored_df = stored_df.drop("version", "first_invoice_at")
    if not stored_df.inputFiles():
        return stored_df
    buckets_expr = (
        f"explode(array({_TIME_BUCKET}, {_TIME_BUCKET} + {offset})) AS stretch"
    )
    keys_df = incoming_df.selectExpr(*_ORDER_KEY, buckets_expr).distinct()
    bucketed_df = stored_df.selectExpr("*", f"{_TIME_BUCKET} AS stretch")
    matched_df = lookup_join(
        bucketed_df, keys_df, keys_df.columns, group_key(stored_df.columns), "left_semi"
    )
    return matched_df.drop("stretch").distinct()


def _match_batch(change: Change, batch: DataFrame) -> None:
    store = change.store
    with ScratchFolder(store.spark) as scratch:
        events_df, metrics = materialize_with_metrics(
            batch,
            scratch,
            clock="max(unix_micros(recorded_at))",
            ordered_in=f"collect_set(if(is_invoice, NULL, {_TIME_BUCKET}))",
            invoiced_in=f"collect_set(if(is_invoice, {_TIME_BUCKET}, NULL))",
        )
        if metrics["clock"] is None:
            return
        change.properties[_MAX_EVENT_TIME_KEY] = max(
            metrics["clock"],
            change.properties.get(_MAX_EVENT_TIME_KEY, metrics["clock"]),
        )
        orders_df = events_df.filter("NOT is_invoice").selectExpr(
            "src_seq", *_EVENT_SCHEMA, "true AS is_new"
        )
        invoice_times_df = (
            events_df.filter("is_invoice").select(*_EVENT_SCHEMA).distinct()
        )
        INVOICE_TIMES.add(change, invoice_times_df)
        matched_df = with_first_invoice(
            union_by_name(
                [
                    orders_df,
                    _read_adjacent_buckets(
                        store, ORDER_ROWS, invoice_times_df, metrics["invoiced_in"], -1
                    ),
                ]
            ),
            union_by_name(
                [
                    invoice_times_df,
                    _read_adjacent_buckets(
                        store, INVOICE_TIMES, orders_df, metrics["ordered_in"], 1
                    ),
                ]
            ),
        )
        ORDER_ROWS.add(
            change, matched_df.filter("is_new OR first_invoice_at IS NOT NULL")
        )


def filter_matchable_rows(extract_df: DataFrame) -> DataFrame:
    """Keep rows with a purchase order key and event time, flagging each as an order or invoice."""
    non_null_df = extract_df.filter(
        "recorded_at IS NOT NULL AND supplier_name IS NOT NULL"
    )
    return (
        with_columns_evaluated_once(non_null_df, order_number=order_number("order_ref"))
        .filter("order_number IS NOT NULL")
        .selectExpr("src_seq", *_EVENT_SCHEMA, f"{HAS_INVOICE} AS is_invoice")
    )


def get_awaiting_invoice_statuses(store: Store) -> DataFrame:
    """Return each order row with its status as of the stream's maximum event time."""
    max_event_time = store.properties.get(_MAX_EVENT_TIME_KEY, "NULL")
    return ORDER_ROWS.read(store).selectExpr(
        "*",
        f"""CASE WHEN first_invoice_at IS NOT NULL THEN 'invoiced'
                 WHEN {_DEADLINE} < {max_event_time} THEN 'overdue'
                 ELSE 'waiting'
            END AS state""",
    )


def stream_orders_awaiting_invoice(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each uninvoiced order row until its invoice arrives, marking it overdue after 30 days."""
    store = Store(spark, out_dir or new_folder_path(spark, ORDER_ROWS.name))
    events_df = filter_matchable_rows(read_extract_stream(spark, data_dir))
    run_query(
        spark,
        create_store_writer(events_df, store, ORDER_ROWS.name, _match_batch),
        every,
    )
    return get_awaiting_invoice_statuses(store)
