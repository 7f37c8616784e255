"""Streaming aggregations over the extract. Map-side partial aggregation keeps hot keys cheap."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import month_start, parse_date, utc_day
from orderloom.functions.numbers import clean_amount
from orderloom.functions.sql import exprs, quoted, inline_structs, struct
from orderloom.model import MONEY, MONEY_SUM, Table
from orderloom.operators.quantiles import summarize, medians_from_summary
from orderloom.operators.reuse import materialize, share, with_columns_evaluated_once
from orderloom.plans.quality.conversions import CONVERSIONS, with_conversions
from orderloom.sources.folders import ScratchFolder, new_folder_path
from orderloom.sources.store import Change, Store
from orderloom.sources.tables import Tables
from orderloom.streaming.rolling import MergeOnReadTable
from orderloom.streaming.runtime import (
    create_store_writer,
    read_extract_stream,
    run_query,
)

SUPPLIER_MONTH_TOTALS = MergeOnReadTable(
    Table("supplier_month_totals").with_columns(
        order_month="date",
        supplier_name="string",
        total_orders="bigint",
        order_total=MONEY_SUM,
        last_order_date="date",
    ),
    key=["order_month", "supplier_name"],
)

DAILY_CONVERSIONS = MergeOnReadTable(
    Table("daily_conversions").with_columns(
        recorded_day="date",
        field="string",
        extract_rows="bigint",
        filled_rows="bigint",
        failed_rows="bigint",
        failure_rate="double",
    ),
    key=["recorded_day", "field"],
)

# Each compaction tier adds 0.1 percent rank error; a billion micro-batches produce eight tiers.
SUMMARY_VALUES = 1_000
MONTHLY_SUMMARIES = MergeOnReadTable(
    Table("monthly_summaries").with_columns(
        order_month="date", value=MONEY, weight="bigint"
    ),
    merge=partial(summarize, by=["order_month"], size=SUMMARY_VALUES),
)

REGION_SPEND = MergeOnReadTable(
    Table("region_spend").with_columns(
        window_start="date",
        region="string",
        line_rows="bigint",
        line_total=MONEY_SUM,
        largest_line=MONEY,
    ),
    key=["window_start", "region"],
    combine={"line_rows": "sum", "line_total": "sum", "largest_line": "max"},
)

# Windows are aligned to the Unix epoch, which was a Thursday.
_MONDAY_WINDOW_OFFSET = "4 days"


def supplier_month_totals(extract_df: DataFrame) -> DataFrame:
    """Aggregate orders by supplier and month.

    Includes every row with a supplier name and a parseable date, even if loading would reject it.
    """
    with_supplier_df = extract_df.filter("supplier_name IS NOT NULL")
    return (
        with_columns_evaluated_once(
            with_supplier_df, order_day=parse_date("order_date")
        )
        .filter("order_day IS NOT NULL")
        .groupBy(*exprs(f"{month_start('order_day')} AS order_month", "supplier_name"))
        .agg(
            *exprs(
                "count(*) AS total_orders",
                f"sum({clean_amount('order_total_amount')}) AS order_total",
                "max(order_day) AS last_order_date",
            )
        )
    )


def daily_conversions(extract_df: DataFrame) -> DataFrame:
    """Compute conversion failure counts and rates per day and field.

    The state holds one row of counters per day, which is unpivoted to one row per field on output.
    """
    counters = (
        struct(
            field=quoted(c.field),
            filled_rows=f"count({c.field})",
            read=f"count({c.column})",
        )
        for c in CONVERSIONS
    )
    daily_df = (
        with_conversions(extract_df.filter("recorded_at IS NOT NULL"))
        .groupBy(F.expr(f"{utc_day('recorded_at')} AS recorded_day"))
        .agg(*exprs("count(*) AS extract_rows", inline_structs(counters)))
    )
    return daily_df.selectExpr(
        "*",
        "filled_rows - read AS failed_rows",
        "try_divide(failed_rows, filled_rows) AS failure_rate",
    )


def _add_monthly_summaries(change: Change, batch: DataFrame) -> None:
    """Append a quantile summary per order month, using rows with a parseable date and total."""
    parsed_df = with_columns_evaluated_once(
        batch,
        order_month=month_start(parse_date("order_date")),
        value=clean_amount("order_total_amount"),
    ).filter("order_month IS NOT NULL AND value IS NOT NULL")
    with ScratchFolder(change.spark) as scratch:
        totals_df = materialize(
            parsed_df.selectExpr("order_month", "value", "1L AS weight"), scratch
        )
        MONTHLY_SUMMARIES.add(change, MONTHLY_SUMMARIES.merged(totals_df))


def get_supplier_regions(suppliers_df: DataFrame) -> DataFrame:
    """Return the region for each supplier name, using the oldest record for duplicate names."""
    return suppliers_df.groupBy("supplier_name").agg(
        F.expr("min_by(town, supplier_id) AS region")
    )


def region_spend(batch: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Aggregate one micro-batch's spend by region and four-week sliding window.

    This runs per micro-batch because a stream cannot be aggregated both before and after a join.
    Pre-aggregating by supplier name and week keeps a hot key from skewing the region join, and
    only the weekly totals, not the raw rows, are replicated into the four overlapping windows.
    """
    lines_df = with_columns_evaluated_once(
        batch, amount=clean_amount("order_line_amount")
    )
    weekly_df = (
        lines_df.filter("amount IS NOT NULL")
        .groupBy(
            F.window("recorded_at", "7 days", startTime=_MONDAY_WINDOW_OFFSET),
            "supplier_name",
        )
        .agg(*exprs("count(*) AS n", "sum(amount) AS total", "max(amount) AS largest"))
        .selectExpr("window.start AS monday", "* EXCEPT (window)")
    )
    return (
        weekly_df.join(regions_df, "supplier_name", "left")
        .groupBy(
            F.window("monday", "28 days", "7 days", _MONDAY_WINDOW_OFFSET), "region"
        )
        .agg(
            *exprs(
                f"{utc_day('window.start')} AS window_start",
                "sum(n) AS line_rows",
                f"CAST(sum(total) AS {MONEY_SUM}) AS line_total",
                "max(largest) AS largest_line",
            )
        )
    )


def _maintain_rolling_table(
    table: MergeOnReadTable,
    stream_df: DataFrame,
    out_dir: str | None,
    every: str | None,
) -> DataFrame:
    spark = stream_df.sparkSession
    store = Store(spark, out_dir or new_folder_path(spark, table.name))
    run_query(
        spark, create_store_writer(stream_df, store, table.name, table.add), every
    )
    return table.read(store)


def stream_supplier_month_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each supplier's monthly order count, total and last order date."""
    totals_df = supplier_month_totals(read_extract_stream(spark, data_dir))
    return _maintain_rolling_table(SUPPLIER_MONTH_TOTALS, totals_df, out_dir, every)


def stream_conversion_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the conversion failure rate of non-null values per day and field."""
    daily_df = daily_conversions(read_extract_stream(spark, data_dir))
    return _maintain_rolling_table(DAILY_CONVERSIONS, daily_df, out_dir, every)


def stream_median_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain approximate monthly median order totals from quantile summaries of actual totals."""
    store = Store(spark, out_dir or new_folder_path(spark, MONTHLY_SUMMARIES.name))
    extract_df = read_extract_stream(spark, data_dir)
    run_query(
        spark,
        create_store_writer(
            extract_df, store, MONTHLY_SUMMARIES.name, _add_monthly_summaries
        ),
        every,
    )
    medians_df = medians_from_summary(
        store.read(MONTHLY_SUMMARIES.table), ["order_month"]
    )
    return medians_df.withColumnRenamed("median", "median_total")


def stream_region_spend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each region's line spend over four-week sliding windows starting every Monday."""
    regions_df = share(get_supplier_regions(Tables(spark, data_dir).suppliers))
    store = Store(spark, out_dir or new_folder_path(spark, REGION_SPEND.name))

    def add_spend(change: Change, batch: DataFrame) -> None:
        REGION_SPEND.add(change, region_spend(batch, regions_df))

    extract_df = read_extract_stream(spark, data_dir)
    run_query(
        spark,
        create_store_writer(extract_df, store, REGION_SPEND.name, add_spend),
        every,
    )
    return REGION_SPEND.read(store)
