"""Dry-run reports that preview a load's effect on the stored tables without writing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.numbers import clean_amount
from orderloom.functions.sql import exprs, struct
from orderloom.operators.reuse import union_by_name, with_columns_evaluated_once
from orderloom.plans.quality.validation import (
    HAS_INVOICE,
    find_ambiguous_names,
    validate_rows,
    filter_valid_rows,
)
from orderloom.plans.relations import with_supplier
from orderloom.sources.tables import Tables


def compute_control_totals(extract: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute row counts and amount totals per batch, broken down by load outcome."""

    def sum_if(column: str, condition: str) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)"

    validated = with_columns_evaluated_once(
        validate_rows(extract, find_ambiguous_names(suppliers)),
        ordered=clean_amount("order_total_amount"),
        itemised=clean_amount("order_line_amount"),
        invoiced=clean_amount("invoice_amount"),
    )
    return validated.groupBy("batch_id").agg(
        *exprs(
            "count(*) AS extract_rows",
            "count_if(is_valid) AS loaded_rows",
            "count_if(NOT is_valid) AS rejected_rows",
            f"{sum_if('ordered', 'is_valid')} AS loaded_order_total",
            f"{sum_if('ordered', 'NOT is_valid')} AS rejected_order_total",
            f"{sum_if('itemised', 'is_valid')} AS loaded_item_total",
            f"{sum_if('invoiced', f'is_valid AND {HAS_INVOICE}')} AS loaded_invoice_total",
            f"{sum_if('invoiced', f'is_valid AND NOT {HAS_INVOICE}')} AS dropped_invoice_total",
            f"{sum_if('invoiced', 'NOT is_valid')} AS rejected_invoice_total",
        )
    )


def compare_orders(
    extract: DataFrame, orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compare the latest row of each purchase order in the extract with its latest stored row.

    Both sides are unioned and aggregated in one shuffle, which avoids joining two large tables.
    """
    key_columns = ["supplier_name", "order_ref"]
    total_expr = clean_amount("order_total_amount")
    incoming = filter_valid_rows(extract, suppliers).selectExpr(
        "supplier_name",
        "string(order_number) AS order_ref",
        "src_seq",
        f"{struct(day='order_day', total=total_expr, status='order_status')} AS facts",
    )
    stored = with_supplier(orders, suppliers, "supplier_name").selectExpr(
        *key_columns,
        "order_id",
        f"{struct(day='order_date', total='order_total_amount', status='order_status')} AS facts",
    )
    latest = (
        union_by_name([incoming, stored])
        .groupBy(*key_columns)
        .agg(
            *exprs(
                "max_by(facts, src_seq) AS arriving",
                "max(order_id) AS stored_order_id",
                "max_by(facts, order_id) AS stored",
            )
        )
    )
    return latest.filter("arriving IS NOT NULL").selectExpr(
        *key_columns,
        """CASE WHEN stored IS NULL THEN 'new' WHEN stored = arriving THEN 'same' ELSE 'changed' END
           AS state""",
        "arriving.day AS order_date",
        "arriving.total AS order_total_amount",
        "arriving.status AS order_status",
        "stored_order_id",
        "stored.day AS stored_date",
        "stored.total AS stored_total",
        "stored.status AS stored_status",
    )


def reconcile_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and amounts per batch that a load would accept, reject or silently drop."""
    tables = Tables(spark, data_dir)
    return compute_control_totals(tables.extract, tables.suppliers)


def compare_extract_with_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each purchase order in the extract as new, unchanged or changed."""
    tables = Tables(spark, data_dir)
    return compare_orders(tables.extract, tables.orders, tables.suppliers)
