"""Order summary report: orders by region, with their invoices and the action each one requires."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import period
from orderloom.functions.invoices import (
    FOLLOW_UP,
    IS_PENDING,
    IS_UNVERIFIED,
    NO_ACTION,
    VERIFY,
    action_status,
)
from orderloom.functions.numbers import format_amount, order_number
from orderloom.functions.sql import exprs
from orderloom.model import MONEY_SUM
from orderloom.operators.joins import lookup_join
from orderloom.plans.relations import DISPLAY_NAME, REGION, with_invoices
from orderloom.plans.reports.layout import ReportColumn, shown
from orderloom.sources.tables import Tables

# Report columns in output order, with their display labels.
COLUMNS = (
    ReportColumn("region", "Region"),
    ReportColumn("order_reference", "Order Reference"),
    ReportColumn("order_period", "Order Period", period("order_date")),
    ReportColumn("supplier_name", "Supplier", "display_name"),
    ReportColumn(
        "order_total_amount", "Order Total", format_amount("order_total_amount")
    ),
    ReportColumn("order_status", "Order Status"),
    ReportColumn("invoice_reference", "Invoice Reference"),
    ReportColumn(
        "invoice_total_amount", "Invoice Total", format_amount("invoice_total")
    ),
    ReportColumn("action_status", "Action"),
)


def aggregate_invoice_groups(
    orders: DataFrame, suppliers: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return unformatted report rows, grouped by order attributes and invoice reference.

    An order without an invoice has a null status after the join, so it counts as unverified. The
    supplier's string columns are added after that join to keep the shuffled rows narrow.
    """
    supplier_lookup = suppliers.selectExpr(
        "supplier_id", REGION, "supplier_name", DISPLAY_NAME
    )
    order_invoices = with_invoices(orders, invoices)
    groups = lookup_join(
        order_invoices,
        supplier_lookup,
        "supplier_id",
        "order_id, invoice_id",
        like=orders,
    ).groupBy(
        "region",
        "order_ref",
        "order_date",
        "supplier_name",
        "display_name",
        "order_total_amount",
        "order_status",
        "invoice_reference",
    )
    return groups.agg(
        *exprs(
            f"{order_number('order_ref')} AS order_reference",
            "sum(invoice_amount) AS invoice_total",
            f"{action_status(f'any({IS_PENDING})', f'any({IS_UNVERIFIED})')} AS action_status",
        )
    )


def report_sort_order() -> list[Column]:
    """Return the sort keys: region, then order total descending.

    The tie-breakers also reduce skew by spreading large groups of tied rows across tasks.
    """
    tie_breakers = (
        "order_reference",
        "invoice_reference",
        "order_date",
        "supplier_name",
        "order_status",
    )
    return [
        F.asc_nulls_last("region"),
        F.desc_nulls_first("order_total_amount"),
        *map(F.asc_nulls_last, tie_breakers),
    ]


def order_summary(
    orders: DataFrame, suppliers: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return the formatted, sorted report. Orders without a matching supplier are excluded."""
    groups = aggregate_invoice_groups(orders, suppliers, invoices)
    return groups.orderBy(*report_sort_order()).selectExpr(*shown(COLUMNS))


def pivot_actions_by_region(
    orders: DataFrame, suppliers: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Pivot report row counts and unrounded invoice totals by action, per region and month."""
    actions = {"follow_up": FOLLOW_UP, "verify": VERIFY, "no_action": NO_ACTION}
    filters = {
        name: f"FILTER (WHERE action_status = '{action}')"
        for name, action in actions.items()
    }
    return (
        aggregate_invoice_groups(orders, suppliers, invoices)
        .groupBy(*exprs("region", f"{period('order_date')} AS order_period"))
        .agg(
            *exprs(
                *(f"count(*) {filters[name]} AS {name}_rows" for name in actions),
                *(
                    f"CAST(sum(invoice_total) {filters[name]} AS {MONEY_SUM}) AS {name}_amount"
                    for name in actions
                ),
            )
        )
    )


def order_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order and invoice with its follow-up action, by region and descending total."""
    tables = Tables(spark, data_dir)
    return order_summary(tables.orders, tables.suppliers, tables.invoices)


def action_status_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total the rows of the order summary by action, for each region and month."""
    tables = Tables(spark, data_dir)
    return pivot_actions_by_region(tables.orders, tables.suppliers, tables.invoices)
