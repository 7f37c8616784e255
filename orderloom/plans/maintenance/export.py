"""Export denormalized orders as CSV files for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import period
from orderloom.model import MONEY, MONEY_SUM, Table
from orderloom.plans.relations import with_invoices, with_supplier, with_totals
from orderloom.sources.delimited import read_csv, write_csv
from orderloom.sources.folders import new_folder_path
from orderloom.sources.tables import Tables

FLAT_ORDERS = Table("flat_orders").with_columns(
    order_id="bigint",
    invoice_id="bigint",
    order_period="string",
    order_ref="string",
    order_date="date",
    supplier_name="string",
    town="string",
    country="string",
    order_total_amount=MONEY,
    order_description="string",
    order_status="string",
    item_total=MONEY_SUM,
    invoice_reference="string",
    invoice_date="date",
    invoice_status="string",
    invoice_amount=MONEY,
)


def flat_orders(
    suppliers: DataFrame, orders: DataFrame, items: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return one row per order and invoice, including orders with no supplier or invoice."""
    enriched = with_supplier(
        orders, suppliers, "supplier_name", "town", "country", how="left"
    )
    denormalized = with_invoices(with_totals(enriched, item=items), invoices)
    with_period = denormalized.selectExpr(
        "*", f"{period('order_date')} AS order_period"
    )
    return with_period.selectExpr(*FLAT_ORDERS.columns)


def export_flat_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write CSV files to ``out_dir/flat_orders``, partitioned by month, and read them back."""
    tables = Tables(spark, data_dir)
    path = f"{out_dir or new_folder_path(spark, 'export')}/{FLAT_ORDERS.name}"
    df = flat_orders(tables.suppliers, tables.orders, tables.items, tables.invoices)
    write_csv(df, path, folder_by="order_period")
    return read_csv(spark, FLAT_ORDERS, path)
