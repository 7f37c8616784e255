"""Common joins between the model tables, shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.functions.contacts import title_case
from orderloom.functions.sql import exprs, group_key
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import union_by_name

# The order table has one row per loaded extract row; these columns identify a purchase order.
PURCHASE_ORDER_COLUMNS = ["supplier_id", "order_ref"]
PURCHASE_ORDER_KEY = f"{group_key(PURCHASE_ORDER_COLUMNS)} AS purchase_order"

# Reports use a supplier's town as its region and show its name in title case.
REGION = "town AS region"
DISPLAY_NAME = f"{title_case('supplier_name')} AS display_name"


def with_supplier(
    orders: DataFrame, suppliers: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join orders to their supplier, adding the given supplier column expressions."""
    supplier_lookup = suppliers.selectExpr("supplier_id", *columns)
    return lookup_join(orders, supplier_lookup, "supplier_id", "order_id", how)


def with_order(invoices: DataFrame, orders: DataFrame, *columns: str) -> DataFrame:
    """Inner join invoices to their order, adding the given order column expressions."""
    return lookup_join(
        invoices, orders.selectExpr("order_id", *columns), "order_id", "invoice_id"
    )


def with_invoices(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return one row per order and invoice, with null invoice columns for uninvoiced orders."""
    return lookup_join(invoices, orders, "order_id", "invoice_id", "right")


def with_totals(orders: DataFrame, **child_tables: DataFrame) -> DataFrame:
    """Add ``item_total`` for ``item=...`` and ``invoice_total`` for ``invoice=...`` to orders.

    Child tables are aggregated first, so the join is one-to-one and nothing is double-counted.
    """
    amounts = union_by_name(
        df.select("order_id", f"{prefix}_amount") for prefix, df in child_tables.items()
    )
    sums = exprs(
        *(f"sum({prefix}_amount) AS {prefix}_total" for prefix in child_tables)
    )
    return orders.join(amounts.groupBy("order_id").agg(*sums), "order_id", "left")
