"""Aggregate order rows to one row per purchase order.

The purchase order total is repeated on every row, so it is aggregated with ``max``, never ``sum``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.invoices import (
    IS_PENDING,
    IS_UNVERIFIED,
    action_status,
    format_invoice_list,
)
from orderloom.functions.sql import exprs
from orderloom.model import MONEY_SUM
from orderloom.operators.ordering import sort_with_position
from orderloom.plans.relations import (
    PURCHASE_ORDER_COLUMNS,
    PURCHASE_ORDER_KEY,
    REGION,
    with_order,
    with_supplier,
    with_totals,
)
from orderloom.sources.tables import Tables


def summarize_purchase_orders(
    orders: DataFrame, suppliers: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Summarize purchase orders of known suppliers, flagging uninvoiced ones for verification.

    Ranking matches the order summary: by total within each region, descending with nulls first.
    """
    order_totals = (
        with_supplier(orders, suppliers, REGION)
        .groupBy(*exprs(PURCHASE_ORDER_KEY, "region"))
        .agg(
            *exprs(
                "count(*) AS order_rows",
                "min(order_date) AS order_date",
                "max(order_total_amount) AS order_total",
            )
        )
    )
    invoice_totals = (
        with_order(invoices, orders, PURCHASE_ORDER_KEY)
        .groupBy("purchase_order")
        .agg(
            *exprs(
                "collect_set(invoice_reference) AS references",
                "sum(invoice_amount) AS invoice_total",
                f"any({IS_PENDING}) AS pending",
                f"any({IS_UNVERIFIED}) AS unverified",
            )
        )
    )
    summary = order_totals.join(invoice_totals, "purchase_order", "left").selectExpr(
        "purchase_order.*",
        "region",
        "order_rows",
        "order_date",
        "order_total",
        f"{format_invoice_list('references')} AS invoice_references",
        "invoice_total",
        f"{action_status('pending', 'unverified IS NOT FALSE')} AS action_status",
    )
    by_total = sort_with_position(
        summary, ["region", F.desc_nulls_first("order_total"), *PURCHASE_ORDER_COLUMNS]
    )
    ranked = by_total.ranked(
        ["region"], "order_total", "DESC NULLS FIRST", "region_rank"
    )
    return ranked.selectExpr(*summary.columns[:3], "region_rank", *summary.columns[3:])


def three_way_match(
    orders: DataFrame, items: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Compute item and invoice variances from each purchase order total, with a billing status."""
    totals = (
        with_totals(orders, item=items, invoice=invoices)
        .groupBy(*PURCHASE_ORDER_COLUMNS)
        .agg(
            *exprs(
                "max(order_total_amount) AS order_total",
                f"CAST(sum(item_total) AS {MONEY_SUM}) AS item_total",
                f"CAST(sum(invoice_total) AS {MONEY_SUM}) AS invoice_total",
            )
        )
    )
    return totals.selectExpr(
        "*",
        f"CAST(item_total - order_total AS {MONEY_SUM}) AS item_gap",
        f"CAST(invoice_total - order_total AS {MONEY_SUM}) AS invoice_gap",
        """CASE WHEN invoice_total IS NULL THEN 'uninvoiced'
                WHEN order_total IS NULL THEN 'no_total'
                WHEN invoice_total < order_total THEN 'under'
                WHEN invoice_total = order_total THEN 'matched'
                ELSE 'over'
           END AS billing""",
    )


def purchase_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per purchase order, with its invoices, action status and regional rank."""
    tables = Tables(spark, data_dir)
    return summarize_purchase_orders(tables.orders, tables.suppliers, tables.invoices)


def reconcile_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each purchase order's total against its item and invoice totals."""
    tables = Tables(spark, data_dir)
    return three_way_match(tables.orders, tables.items, tables.invoices)
