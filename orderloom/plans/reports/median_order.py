"""Median order report: the order whose total is nearest the exact median.

With an even count, the two middle totals are equidistant and the lower one is used. Ties between
orders with that total are broken by lowest id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import day_text
from orderloom.functions.invoices import format_invoice_list
from orderloom.functions.numbers import format_amount, order_number
from orderloom.functions.sql import exprs, group_key
from orderloom.model import HALF_MONEY
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordering import sort_with_position
from orderloom.operators.quantiles import exact_median
from orderloom.operators.reuse import materialize, share
from orderloom.plans.relations import DISPLAY_NAME, REGION, with_order, with_supplier
from orderloom.plans.reports.layout import ReportColumn, shown
from orderloom.sources.tables import Tables

REFERENCES_PER_PAGE = 100

# Report columns in output order, with their display labels.
COLUMNS = (
    ReportColumn("order_reference", "Order Reference", order_number("order_ref")),
    ReportColumn("order_date", "Order Date", day_text("order_date")),
    ReportColumn("supplier_name", "Supplier Name", "display_name"),
    ReportColumn(
        "order_total_amount", "Order Total Amount", format_amount("order_total_amount")
    ),
    ReportColumn("order_status", "Order Status"),
    ReportColumn("invoice_references", "Invoice References"),
)

# Duplicate references are shuffled as one row with a count, then expanded again for output.
_REFERENCE_COUNTS = "collect_list(struct(invoice_reference, count)) AS seen"
_REPEATED_REFERENCES = (
    "transform(seen, entry -> array_repeat(entry.invoice_reference, int(entry.count)))"
)
_INVOICE_LIST = (
    f"{format_invoice_list(f'flatten({_REPEATED_REFERENCES})')} AS invoice_references"
)


def _count_references(invoices: DataFrame) -> DataFrame:
    invoices_with_ref = invoices.filter("invoice_reference IS NOT NULL")
    return invoices_with_ref.groupBy("order_id", "invoice_reference").count()


def with_invoice_list(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add each order's ``invoice_references``."""
    reference_counts = (
        _count_references(with_order(invoices, orders))
        .groupBy("order_id")
        .agg(F.expr(_REFERENCE_COUNTS))
    )
    return orders.join(reference_counts, "order_id", "left").selectExpr(
        *orders.columns, _INVOICE_LIST
    )


def paginate_invoice_references(
    invoices: DataFrame, page_size: int = REFERENCES_PER_PAGE
) -> DataFrame:
    """Split each order's sorted invoice references into numbered pages to bound the array size."""
    invoices_with_ref = invoices.filter("invoice_reference IS NOT NULL")
    columns = ["order_id", "invoice_reference"]
    return (
        sort_with_position(invoices_with_ref, [*columns, "invoice_id"], columns)
        .with_earlier(["order_id"], sums={"earlier": "1"})
        .groupBy(*exprs("order_id", f"earlier DIV {page_size} + 1 AS page"))
        .agg(F.expr("collect_list(invoice_reference) AS references"))
    )


def build_order_details(
    orders: DataFrame, suppliers: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return the report columns for every order, paginating long invoice lists across rows."""
    orders_with_supplier = with_supplier(orders, suppliers, DISPLAY_NAME, how="left")
    return (
        lookup_join(
            share(paginate_invoice_references(invoices)),
            orders_with_supplier,
            "order_id",
            "page",
            "right",
        )
        .selectExpr("*", f"{format_invoice_list('references')} AS invoice_references")
        .selectExpr("order_id", "coalesce(page, 1) AS page", *shown(COLUMNS))
    )


def median_total(orders: DataFrame) -> DataFrame:
    """Return one row of median statistics for order totals, or no rows if there are no totals.

    No total lies between the two middle values, so they are the nearest to the median.
    """
    return exact_median(orders, "order_total_amount", "order_id").selectExpr(
        "value_count",
        "lower_value",
        "upper_value",
        "median AS median_total",
        f"CAST(median - lower_value AS {HALF_MONEY}) AS min_distance",
        "middle_rows AS nearest_orders",
    )


def nearest_orders(orders: DataFrame) -> DataFrame:
    """Return all orders nearest the median, with ``median_total`` and their ``difference`` from it.

    The middle values are collected first so they can be pushed down to the scan as literals.
    """
    median_stats = median_total(orders).first()
    lower, upper, median = (
        f"{median_stats[name]:f}" if median_stats else "NULL"
        for name in ("lower_value", "upper_value", "median_total")
    )
    return orders.filter(f"order_total_amount IN ({lower}, {upper})").selectExpr(
        "*",
        f"CAST({median} AS {HALF_MONEY}) AS median_total",
        f"CAST(order_total_amount - median_total AS {HALF_MONEY}) AS difference",
    )


def median_order(
    orders: DataFrame,
    suppliers: DataFrame,
    invoices: DataFrame,
    tie_breakers: Sequence[str] = ("order_id",),
) -> DataFrame:
    """Return the unformatted median order, or no rows if no order with that total has a supplier.

    The order is collected first so its id can be pushed down to the invoice scan as a literal.
    """
    candidates = nearest_orders(orders).filter("difference <= 0")
    selected = (
        with_supplier(candidates, suppliers, DISPLAY_NAME)
        .orderBy(*tie_breakers)
        .limit(1)
        .toArrow()
    )
    order_invoices = invoices.filter(
        F.col("order_id").isin(selected["order_id"].to_pylist())
    )
    reference_counts = (
        _count_references(order_invoices).agg(F.expr(_REFERENCE_COUNTS)).scalar()
    )
    order = orders.sparkSession.createDataFrame(selected).withColumn(
        "seen", reference_counts
    )
    return order.selectExpr(*selected.column_names, _INVOICE_LIST)


def find_median_orders_by_region(
    orders: DataFrame, suppliers: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return the unformatted median order for each region that has an order total.

    Suppliers with a null town are grouped into one region.
    """
    totals = share(
        with_supplier(
            orders.filter("order_total_amount IS NOT NULL"), suppliers, REGION
        ).selectExpr(
            "order_id",
            f"{group_key(['region'])} AS place",
            "order_total_amount AS total",
        )
    )
    medians = exact_median(totals, "total", "order_id", ["place"]).selectExpr(
        "place",
        "lower_value AS total",
        "value_count AS order_rows",
        "median AS median_total",
    )
    median_orders = materialize(
        lookup_join(totals, medians, ["place", "total"], "order_id")
        .groupBy("place.region", "order_rows", "median_total")
        .agg(F.expr("min(order_id) AS order_id"))
    )
    enriched = with_invoice_list(median_orders, invoices).join(orders, "order_id")
    return enriched.join(suppliers, "supplier_id").selectExpr(
        *median_orders.columns,
        "order_ref",
        "order_date",
        "order_total_amount",
        "supplier_name",
        "invoice_references",
    )


def order_total_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median order total, with the distance and count of the nearest orders."""
    return median_total(Tables(spark, data_dir).orders)


def orders_nearest_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all orders tied for the smallest distance from the median total."""
    return nearest_orders(Tables(spark, data_dir).orders).drop(
        "order_description", "order_status"
    )


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every order and its invoices in the median order report's format."""
    tables = Tables(spark, data_dir)
    return build_order_details(tables.orders, tables.suppliers, tables.invoices)


def median_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order nearest the median total, with its supplier and its invoices."""
    tables = Tables(spark, data_dir)
    order = median_order(tables.orders, tables.suppliers, tables.invoices)
    return order.selectExpr(*shown(COLUMNS))


def median_order_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's exact median order total and the order nearest to it."""
    tables = Tables(spark, data_dir)
    return find_median_orders_by_region(
        tables.orders, tables.suppliers, tables.invoices
    )
