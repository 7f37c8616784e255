"""Assemble purchase orders from the extract's header, line and invoice rows.

A regular load stores each extract row as a separate order. This module deduplicates the rows and
writes each purchase order once, with its items and invoice rows in child tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.numbers import order_number
from orderloom.functions.sql import exprs, struct
from orderloom.model import INVOICES, ITEMS, MONEY, MONEY_SUM, Table
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import run_concurrently, materialize, union_by_name
from orderloom.operators.sizes import repartition_small_input
from orderloom.plans.maintenance.upserts import RECENCY
from orderloom.plans.quality.conversions import with_conversions
from orderloom.plans.quality.validation import HAS_INVOICE, filter_valid_rows
from orderloom.sources.folders import ScratchFolder, new_folder_path
from orderloom.sources.store import Store
from orderloom.sources.tables import Tables

# The line suffix of an order reference, such as the -2 in PO000482-2.
_LINE_SUFFIX = r"(?<=[0-9])-[0-9]++\z"

PURCHASE_ORDERS = Table("purchase_orders").with_columns(
    purchase_order_id="bigint",
    supplier_name="string",
    order_number="bigint",
    order_date="date",
    order_total_amount=MONEY,
    order_status="string",
    extract_rows="bigint",
)
ORDER_LINES = Table("purchase_order_items").with_columns(
    purchase_order_id="bigint",
    line_suffix="string",
    **{f.name: f.type for f in ITEMS.fields[2:]},
)
LINE_INVOICES = ORDER_LINES.renamed("purchase_order_invoices").with_columns(
    **{field.name: field.type for field in INVOICES.fields[2:]}
)

_ORDER_KEY = ["supplier_name", "order_number"]
_HEADER_COLUMNS = {
    "order_date": "order_day",
    "order_total_amount": "order_total",
    "order_status": "order_status",
}
_INVOICE_COLUMNS = {name: name for name in INVOICES.columns[3:]} | {
    "invoice_date": "invoice_day",
    "invoice_amount": "invoiced",
}


def _deduplicate_entries(extract: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Deduplicate by line and invoice reference, keeping the latest values and their recency."""
    valid_rows = with_conversions(
        filter_valid_rows(repartition_small_input(extract, "src_seq"), suppliers)
    )
    base_order_ref = f"regexp_replace(order_ref, r'{_LINE_SUFFIX}', '')"
    latest_header_exprs = (
        f"max({struct(as_of=RECENCY, value=column)}) FILTER (WHERE {column} IS NOT NULL) AS {name}"
        for name, column in _HEADER_COLUMNS.items()
    )
    return valid_rows.groupBy(
        *exprs(
            "supplier_name",
            f"{order_number(base_order_ref)} AS order_number",
            f"regexp_substr(order_ref, r'{_LINE_SUFFIX}') AS line_suffix",
            "order_description AS item_description",
            "item_amount",
            "invoice_reference",
        )
    ).agg(
        *exprs(
            *latest_header_exprs,
            f"max_by({struct(**_INVOICE_COLUMNS)}, {RECENCY}) AS invoice",
            "min(src_seq) AS first_seq",
            "count(*) AS extract_rows",
        )
    )


def write_purchase_order_tables(
    store: Store, extract: DataFrame, suppliers: DataFrame
) -> None:
    """Replace the three tables in one commit. An order's key is its first row's ``src_seq``."""
    change = store.begin(store.new_id("assembly"))
    with ScratchFolder(store.spark) as scratch:
        entries = materialize(_deduplicate_entries(extract, suppliers), scratch)
        headers = entries.groupBy(*_ORDER_KEY).agg(
            *exprs(
                "min(first_seq) AS purchase_order_id",
                *(f"max({name}).value AS {name}" for name in _HEADER_COLUMNS),
                "sum(extract_rows) AS extract_rows",
            )
        )
        change.replace(PURCHASE_ORDERS, headers)
        order_keys = change.read(PURCHASE_ORDERS).select(
            *_ORDER_KEY, "purchase_order_id"
        )
        joined = lookup_join(entries, order_keys, _ORDER_KEY, "first_seq")
        children = {
            ORDER_LINES: joined.filter("item_amount IS NOT NULL")
            .select(ORDER_LINES.columns)
            .distinct(),
            LINE_INVOICES: joined.filter(HAS_INVOICE).selectExpr("*", "invoice.*"),
        }
        run_concurrently(
            store.spark,
            *(partial(change.replace, *child) for child in children.items()),
        )
    change.commit()


def summarize_assembled_orders(store: Store) -> DataFrame:
    """Return each stored purchase order with the counts and totals of its item and invoice rows."""
    child_tables = {"item": ORDER_LINES, "invoice": LINE_INVOICES}
    child_rows = union_by_name(
        store.read(table).selectExpr(
            "purchase_order_id", f"{kind}_amount", f"true AS is_{kind}"
        )
        for kind, table in child_tables.items()
    )
    agg_exprs = (
        expr
        for kind in child_tables
        for expr in (
            f"count(is_{kind}) AS {kind}_rows",
            f"CAST(sum({kind}_amount) AS {MONEY_SUM}) AS {kind}_total",
        )
    )
    totals = child_rows.groupBy("purchase_order_id").agg(*exprs(*agg_exprs))
    return (
        store.read(PURCHASE_ORDERS)
        .join(totals, "purchase_order_id", "left")
        .fillna(0, [f"{kind}_rows" for kind in child_tables])
        .select(*_ORDER_KEY, *_HEADER_COLUMNS, *totals.columns[1:], "extract_rows")
    )


def assemble_purchase_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the extract's deduplicated purchase orders with their items and invoices."""
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir or new_folder_path(spark, PURCHASE_ORDERS.name))
    write_purchase_order_tables(store, tables.extract, tables.suppliers)
    return summarize_assembled_orders(store)
