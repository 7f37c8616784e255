"""Supplier summary report: monthly order totals and contact details per supplier."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.contacts import (
    LONG_PHONE_PATTERN,
    SHORT_PHONE_PATTERN,
    contact_number,
)
from orderloom.functions.dates import month_label, month_start
from orderloom.functions.numbers import format_amount
from orderloom.functions.sql import exprs
from orderloom.model import MONEY_SUM
from orderloom.plans.relations import DISPLAY_NAME
from orderloom.plans.reports.layout import ReportColumn, shown
from orderloom.sources.tables import Tables

PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2024, 8, 31)

CONTACT_NUMBERS = (
    ReportColumn(
        "contact_no_1",
        "Contact No. 1",
        contact_number("contact_number", SHORT_PHONE_PATTERN),
    ),
    ReportColumn(
        "contact_no_2",
        "Contact No. 2",
        contact_number("contact_number", LONG_PHONE_PATTERN),
    ),
)

# Report columns in output order, with their display labels.
COLUMNS = (
    ReportColumn("order_month", "Month", month_label("order_month")),
    ReportColumn("supplier_name", "Supplier Name"),
    ReportColumn("contact_name", "Supplier Contact Name"),
    *CONTACT_NUMBERS,
    ReportColumn("total_orders", "Total Orders"),
    ReportColumn(
        "order_total_amount", "Order Total Amount", format_amount("order_total")
    ),
)


def filter_by_period(orders: DataFrame, start: date, end: date) -> DataFrame:
    """Return the orders dated between ``start`` and ``end``, inclusive."""
    return orders.filter(f"order_date BETWEEN DATE '{start}' AND DATE '{end}'")


def compute_monthly_totals(orders: DataFrame) -> DataFrame:
    """Count order rows and sum their totals per supplier id and month.

    Even high-volume suppliers are reduced to one row per month, so later joins cannot be skewed.
    """
    grouped = orders.groupBy(
        *exprs("supplier_id", f"{month_start('order_date')} AS order_month")
    )
    return grouped.agg(
        *exprs("count(*) AS total_orders", "sum(order_total_amount) AS order_total")
    )


def aggregate_by_contact_and_month(
    orders: DataFrame, suppliers: DataFrame, start: date, end: date
) -> DataFrame:
    """Return unformatted summary rows, merging suppliers with the same name and contact details."""
    return (
        compute_monthly_totals(filter_by_period(orders, start, end))
        .join(suppliers, "supplier_id")
        .groupBy("order_month", "supplier_name", "contact_name", "contact_number")
        .agg(
            *exprs(
                "sum(total_orders) AS total_orders", "sum(order_total) AS order_total"
            )
        )
    )


def report_order() -> list[Column | str]:
    """Return the sort keys: order count descending, then month and supplier name."""
    return [F.desc("total_orders"), "order_month", F.asc_nulls_last("supplier_name")]


def supplier_summary(
    orders: DataFrame,
    suppliers: DataFrame,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Return the formatted report, sorted by descending order count.

    Counts are of order rows, not distinct purchase orders.
    """
    monthly_totals = aggregate_by_contact_and_month(orders, suppliers, start, end)
    return monthly_totals.orderBy(*report_order()).selectExpr(*shown(COLUMNS))


def build_month_grid(
    orders: DataFrame,
    suppliers: DataFrame,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Return one row per supplier and month in the period, which bounds each window partition."""
    months = f"sequence(DATE '{start.replace(day=1)}', DATE '{end}', INTERVAL 1 MONTH)"
    grid = suppliers.selectExpr(
        "supplier_id", f"explode({months}) AS order_month", "supplier_name"
    )
    total = "coalesce(order_total, 0)"
    window = "OVER (PARTITION BY supplier_id ORDER BY order_month)"
    monthly_totals = compute_monthly_totals(filter_by_period(orders, start, end))
    return grid.join(monthly_totals, ["supplier_id", "order_month"], "left").selectExpr(
        *grid.columns,
        "coalesce(total_orders, 0) AS total_orders",
        f"{total} AS order_total",
        f"CAST(sum({total}) {window} AS {MONEY_SUM}) AS running_total",
        f"CAST({total} - lag({total}) {window} AS {MONEY_SUM}) AS total_change",
    )


def build_supplier_directory(suppliers: DataFrame) -> DataFrame:
    """Return one row per supplier, with ``N/A`` where no phone number is found."""
    return suppliers.selectExpr("supplier_id", DISPLAY_NAME, *shown(CONTACT_NUMBERS))


def supplier_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Report each supplier's monthly order count, total and contacts, highest count first."""
    tables = Tables(spark, data_dir)
    return supplier_summary(tables.orders, tables.suppliers, start, end)


def supplier_month_grid(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Report each supplier's running total and monthly change, including months with no orders."""
    tables = Tables(spark, data_dir)
    return build_month_grid(tables.orders, tables.suppliers, start, end)


def supplier_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each supplier's display name and two phone numbers."""
    return build_supplier_directory(Tables(spark, data_dir).suppliers)
