"""Normalize converted extract rows into the four model tables.

The input has the columns from ``validate_rows`` and ``with_conversions``, plus a unique ``row_key``
that increases with ``src_seq``. It is the surrogate key of the row's order, item and invoice, and
of its supplier if the row is the first with that name, so child rows get their foreign key without
a join. ``lineage`` lists the extract columns copied to every new row to record its source.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.contacts import ADDRESS_PARTS
from orderloom.operators.joins import lookup_join
from orderloom.plans.quality.validation import HAS_INVOICE

SUPPLIER_DETAILS = (
    "supp_contact_name",
    "supp_address",
    "supp_contact_number",
    "supp_email",
)


def filter_unknown_suppliers(df: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return rows with no exact name match in ``suppliers``. Expects one row per supplier name."""
    return df.join(
        suppliers.select("supplier_name").distinct(), "supplier_name", "left_anti"
    )


def build_new_suppliers(
    df: DataFrame, existing: DataFrame, lineage: Collection[str] = ()
) -> DataFrame:
    """Build one supplier per new name, taking all values from the first row with that name."""
    first_row = f"min_by(struct({', '.join(['row_key', *SUPPLIER_DETAILS, *lineage])}), row_key)"
    deduplicated = df.groupBy("supplier_name").agg(F.expr(f"{first_row} AS first"))
    return filter_unknown_suppliers(deduplicated, existing).selectExpr(
        "first.row_key AS supplier_id",
        "supplier_name",
        "first.supp_contact_name AS contact_name",
        *(
            f"{parse('first.supp_address')} AS {part}"
            for part, parse in ADDRESS_PARTS.items()
        ),
        "first.supp_contact_number AS contact_number",
        "first.supp_email AS email",
        *(f"first.{column}" for column in lineage),
    )


def build_new_orders(
    df: DataFrame, suppliers: DataFrame, lineage: Collection[str] = ()
) -> DataFrame:
    """Build one order per row. ``suppliers`` must include both existing and new suppliers."""
    supplier_keys = suppliers.select("supplier_name", "supplier_id")
    return lookup_join(df, supplier_keys, "supplier_name", "row_key").selectExpr(
        "row_key AS order_id",
        "supplier_id",
        "string(order_number) AS order_ref",
        "order_day AS order_date",
        "order_total AS order_total_amount",
        "order_description",
        "order_status",
        *lineage,
    )


def build_new_items(df: DataFrame, lineage: Collection[str] = ()) -> DataFrame:
    """Build one item per row whose line amount was parsed successfully."""
    return df.filter("item_amount IS NOT NULL").selectExpr(
        "row_key AS item_id",
        "row_key AS order_id",
        "order_description AS item_description",
        "item_amount",
        *lineage,
    )


def build_new_invoices(df: DataFrame, lineage: Collection[str] = ()) -> DataFrame:
    """Build one invoice per row with an invoice reference, even if its date or amount is null."""
    return df.filter(HAS_INVOICE).selectExpr(
        "row_key AS invoice_id",
        "row_key AS order_id",
        "invoice_reference",
        "invoice_day AS invoice_date",
        "invoice_status",
        "invoice_hold_reason",
        "invoiced AS invoice_amount",
        "invoice_description",
        *lineage,
    )
