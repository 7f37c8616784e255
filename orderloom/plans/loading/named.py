"""Load a staging table or view into the four model tables registered in the Spark catalog."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.catalog import register_functions
from orderloom.functions.dates import is_before
from orderloom.functions.sql import exprs
from orderloom.model import EXTRACT, INVOICES, ITEMS, MONEY_SUM, ORDERS, SUPPLIERS
from orderloom.operators.reuse import union_by_name
from orderloom.plans.loading.files import as_extract
from orderloom.plans.loading.load import LoadResult, OnInvalid, load_extract
from orderloom.plans.loading.setup import open_store
from orderloom.plans.relations import REGION
from orderloom.plans.reports.order_summary import aggregate_invoice_groups
from orderloom.sources.catalog import NamedTables, TableNames
from orderloom.sources.scans import empty_strings_to_null
from orderloom.sources.tables import Tables

_TABLES_BY_KIND = {"order": ORDERS, "item": ITEMS, "invoice": INVOICES}


def load_named_tables(
    spark: SparkSession,
    staging_table: str,
    names: TableNames = TableNames(),
    load_id: str | None = None,
    on_invalid: str = OnInvalid.QUARANTINE_ROW,
) -> LoadResult:
    """Append a staging table or view to the tables registered by ``NamedTables.publish``.

    The input needs only the 17 text columns. After the load, the catalog tables are republished
    and the SQL conversion functions are registered. Rerunning completes an interrupted run.
    """
    catalog = NamedTables(spark, names)
    staging_df = spark.table(staging_table)
    has_all_columns = set(EXTRACT.columns) <= set(map(str.lower, staging_df.columns))
    extract = (
        empty_strings_to_null(staging_df, EXTRACT)
        if has_all_columns
        else as_extract(staging_df)
    )
    store = catalog.store()
    result = load_extract(store, extract, load_id, on_invalid)
    catalog.publish(store)
    register_functions(spark)
    return result


def compute_region_totals(catalog: NamedTables) -> DataFrame:
    """Return row counts, amounts and order summary row counts per region from the catalog tables.

    Each table is pre-aggregated by its parent key, so every join is one-to-one.
    """
    tables = {table: catalog.read(table) for table in catalog.names}

    def select_metrics(kind: str, parent_key: str) -> DataFrame:
        amount = f"{_TABLES_BY_KIND[kind].amount} AS {kind}_total"
        return tables[_TABLES_BY_KIND[kind]].selectExpr(
            parent_key, f"1L AS {kind}_rows", amount
        )

    def sum_by_key(key: str, *dfs: DataFrame) -> DataFrame:
        df = union_by_name(dfs)
        counts = (
            f"coalesce(sum({c}), 0) AS {c}" for c in df.columns if c.endswith("_rows")
        )
        amounts = (
            f"CAST(sum({c}) AS {MONEY_SUM}) AS {c}"
            for c in df.columns
            if c.endswith("_total")
        )
        return df.groupBy(key).agg(*exprs(*counts, *amounts))

    orders = tables[ORDERS]
    suppliers = tables[SUPPLIERS]
    order_totals = sum_by_key(
        "order_id",
        select_metrics("item", "order_id"),
        select_metrics("invoice", "order_id"),
    )
    supplier_totals = sum_by_key(
        "supplier_id",
        select_metrics("order", "supplier_id"),
        order_totals.join(orders, "order_id"),
    )
    regions = suppliers.selectExpr("supplier_id", REGION, "1L AS supplier_rows")
    order_summary = aggregate_invoice_groups(orders, suppliers, tables[INVOICES])
    return sum_by_key(
        "region",
        regions.join(supplier_totals, "supplier_id", "left"),
        order_summary.selectExpr("region", "1L AS report_rows"),
    ).selectExpr("* EXCEPT (report_rows)", "report_rows")


def migrate_named_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefix: str | None = None,
    split_day: date = date(2024, 7, 1),
) -> DataFrame:
    """Load the catalog tables in two batches and return the region totals after each.

    The staging view and the four tables are named ``po_extract``, ``po_orders`` and so on, with a
    ``prefix`` such as ``purchasing.``; by default a unique prefix is generated. The first batch
    contains the rows recorded before ``split_day``.
    """
    tables = Tables(spark, data_dir)
    prefix = f"run_{uuid.uuid4().hex[:12]}_" if prefix is None else prefix
    names = TableNames(*(prefix + name for name in TableNames()))
    catalog = NamedTables(spark, names)
    staging_view = prefix.replace(".", "_") + EXTRACT.name
    catalog.publish(open_store(tables, out_dir))

    is_early = is_before("recorded_at", split_day)
    totals = []
    for stage, predicate in {
        "first": is_early,
        "second": f"{is_early} IS NOT TRUE",
    }.items():
        tables.read_raw(EXTRACT).filter(predicate).createOrReplaceTempView(staging_view)
        load_named_tables(spark, staging_view, names)
        totals.append(
            compute_region_totals(catalog).selectExpr(f"'{stage}' AS stage", "*")
        )
    return union_by_name(totals)
