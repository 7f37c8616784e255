"""Supplier follow-up worklist and aging report for outstanding invoices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.invoices import (
    IS_PENDING,
    IS_UNVERIFIED,
    PENDING,
    action_status,
)
from orderloom.functions.sql import exprs
from orderloom.model import INVOICES, MONEY_SUM
from orderloom.plans.relations import REGION, with_order
from orderloom.sources.tables import Tables

AS_OF = date(2024, 11, 30)

AGING_BUCKET = """
    CASE WHEN age IS NULL THEN 'undated'
         WHEN age < 0 THEN 'future'
         WHEN age <= 30 THEN '0-30'
         WHEN age <= 60 THEN '31-60'
         WHEN age <= 90 THEN '61-90'
         ELSE '91+'
    END"""


def build_worklist(
    invoices: DataFrame, orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """List each supplier to contact, with its oldest pending date and most frequent hold reason."""
    outstanding = with_order(
        invoices.filter(f"{IS_PENDING} OR {IS_UNVERIFIED}"), orders, "supplier_id"
    )
    by_reason = outstanding.groupBy(
        "supplier_id", "invoice_status", "invoice_hold_reason"
    ).agg(
        *exprs(
            "count(*) AS n",
            "sum(invoice_amount) AS amount",
            "min(invoice_date) AS oldest",
        )
    )
    by_supplier = by_reason.groupBy("supplier_id").agg(
        *exprs(
            f"sum(if({IS_PENDING}, n, 0)) AS pending_rows",
            f"CAST(sum(if({IS_PENDING}, amount, NULL)) AS {MONEY_SUM}) AS pending_amount",
            f"sum(if({IS_UNVERIFIED}, n, 0)) AS unverified_rows",
            f"CAST(sum(if({IS_UNVERIFIED}, amount, NULL)) AS {MONEY_SUM}) AS unverified_amount",
            f"min(if({IS_PENDING}, oldest, NULL)) AS oldest_pending_date",
            f"""min_by(invoice_hold_reason, struct(-n, invoice_hold_reason))
                FILTER (WHERE {IS_PENDING} AND invoice_hold_reason IS NOT NULL)
                AS main_hold_reason""",
        )
    )
    contacts = suppliers.select(
        "supplier_id", "supplier_name", "contact_name", "contact_number"
    )
    return contacts.join(by_supplier, "supplier_id").selectExpr(
        "*",
        f"{action_status('pending_rows > 0', 'unverified_rows > 0')} AS action_status",
    )


def build_aging_report(
    invoices: DataFrame, orders: DataFrame, suppliers: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate pending invoices by region, hold reason and aging bucket.

    Pre-aggregating by supplier reduces the join input and counts each supplier once per group.
    """
    pending_with_age = invoices.filter(IS_PENDING).selectExpr(
        "*",
        f"datediff(DATE '{as_of}', invoice_date) AS age",
        f"{AGING_BUCKET} AS age_band",
    )
    by_supplier = (
        with_order(pending_with_age, orders, "supplier_id")
        .groupBy(
            *exprs("supplier_id", "invoice_hold_reason AS hold_reason", "age_band")
        )
        .agg(
            *exprs("count(*) AS n", "sum(invoice_amount) AS amount", "max(age) AS age")
        )
    )
    return (
        by_supplier.join(suppliers.selectExpr("supplier_id", REGION), "supplier_id")
        .groupBy("region", "hold_reason", "age_band")
        .agg(
            *exprs(
                "sum(n) AS invoice_rows",
                "count(*) AS supplier_count",
                f"CAST(sum(amount) AS {MONEY_SUM}) AS pending_amount",
                "max(age) AS max_age_days",
            )
        )
    )


def follow_up_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the suppliers with pending or unverified invoices, with the outstanding amounts."""
    tables = Tables(spark, data_dir)
    outstanding = tables.read(INVOICES, invoice_status=[PENDING, None])
    return build_worklist(outstanding, tables.orders, tables.suppliers)


def pending_invoice_aging(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate pending invoices by region, hold reason and age on the ``as_of`` date."""
    tables = Tables(spark, data_dir)
    pending = tables.read(INVOICES, invoice_status=[PENDING])
    return build_aging_report(pending, tables.orders, tables.suppliers, as_of)
