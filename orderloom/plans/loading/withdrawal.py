"""Roll back a load that was committed in error.

Each load is stored in its own parts, so a rollback rewrites no orders, items or invoices. The
parts move to ``withdrawn_`` tables, where they can still be audited.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import is_before
from orderloom.functions.sql import exprs
from orderloom.model import (
    INVOICES,
    ITEMS,
    MODEL_TABLES,
    MONEY_SUM,
    ORDERS,
    SUPPLIERS,
    Table,
)
from orderloom.operators.reuse import union_by_name
from orderloom.plans.loading.load import (
    BATCHES,
    DIAGNOSTICS,
    LINEAGE,
    QUARANTINE,
    load_extract,
)
from orderloom.plans.loading.setup import open_store
from orderloom.plans.maintenance.archive import get_archive_table
from orderloom.sources.folders import new_folder_path
from orderloom.sources.store import Store
from orderloom.sources.tables import Tables


def get_withdrawn_table(table: Table) -> Table:
    """Return the table that holds the rows withdrawn from ``table``, one part per load."""
    return table.renamed(f"withdrawn_{table.name}")


def roll_back_load(store: Store, load_id: str) -> None:
    """Remove a load's rows from all tables in one commit; a no-op if already rolled back.

    A supplier created by the load is retained if any other order references it, even an archived
    one. The extract can be reloaded afterwards under a different id. A load cannot be rolled back
    once archiving or a stream has merged its rows with those of other loads.
    """
    change_id = f"withdraw/{load_id}"
    if store.has(change_id):
        return
    if not (
        store.has(load_id)
        and all(load_id in store.parts(t) for t in (ORDERS, DIAGNOSTICS))
    ):
        raise LookupError(
            f"{store.root} does not hold the rows of a load {load_id!r} apart"
        )

    change = store.begin(change_id)
    new_suppliers = store.read(SUPPLIERS.with_columns(**LINEAGE), [load_id])
    for table in (*MODEL_TABLES, QUARANTINE, DIAGNOSTICS, BATCHES):
        if folder := store.folders(table).get(load_id):
            change.add_part(get_withdrawn_table(table), load_id, folder)
            change.clear(table, [load_id])
    referenced_ids = union_by_name(
        change.read(table).select("supplier_id")
        for table in (ORDERS, get_archive_table(ORDERS))
    )
    retained_suppliers = new_suppliers.join(
        referenced_ids.distinct(), "supplier_id", "left_semi"
    )
    change.append(SUPPLIERS.with_columns(**LINEAGE), retained_suppliers, load_id)
    change.revoke_input(load_id)
    change.commit()


def _aggregate_by_supplier(
    orders: DataFrame, items: DataFrame, invoices: DataFrame, suffix: str
) -> DataFrame:
    """Return row counts and order totals per supplier, pre-aggregating for a one-to-one join."""
    children = union_by_name(
        [items.select("order_id", "item_id"), invoices.select("order_id", "invoice_id")]
    )
    child_counts = children.groupBy("order_id").agg(
        *exprs("count(item_id) AS items", "count(invoice_id) AS invoices")
    )
    return (
        orders.join(child_counts, "order_id", "left")
        .groupBy("supplier_id")
        .agg(
            *exprs(
                f"count(*) AS orders_{suffix}",
                f"sum(items) AS items_{suffix}",
                f"sum(invoices) AS invoices_{suffix}",
                f"CAST(sum(order_total_amount) AS {MONEY_SUM}) AS order_total_{suffix}",
            )
        )
    )


def build_withdrawal_report(store: Store, load_id: str) -> DataFrame:
    """Summarize removed and remaining rows for each supplier with an order in a withdrawn load."""
    fact_tables = (ORDERS, ITEMS, INVOICES)
    removed = _aggregate_by_supplier(
        *(store.read(get_withdrawn_table(table), [load_id]) for table in fact_tables),
        "removed",
    )
    remaining = _aggregate_by_supplier(*map(store.read, fact_tables), "left")
    new_suppliers = store.read(get_withdrawn_table(SUPPLIERS), [load_id])
    count_columns = [*removed.columns[1:-1], *remaining.columns[1:-1]]
    return (
        removed.join(remaining, "supplier_id", "left")
        .join(store.read(SUPPLIERS), "supplier_id", "left")
        .join(
            new_suppliers.selectExpr("supplier_id", "supplier_name AS created"),
            "supplier_id",
            "left",
        )
        .selectExpr(
            "coalesce(supplier_name, created) AS supplier_name",
            """CASE WHEN created IS NULL THEN 'earlier'
                    WHEN supplier_name IS NULL THEN 'removed'
                    ELSE 'kept'
               END AS outcome""",
            "contact_name",
            *(f"coalesce({column}, 0) AS {column}" for column in count_columns),
            "order_total_left",
        )
    )


def withdraw_load(
    spark: SparkSession,
    data_dir: str,
    load_id: str | None = None,
    start: date = date(2024, 1, 1),
    stop: date = date(2024, 7, 1),
) -> DataFrame:
    """Roll back the load ``load_id`` in the store at ``data_dir`` and report on its suppliers.

    Without an id, run a drill in a new, isolated store: load the extract in three batches and roll
    back the middle one, which has the rows recorded from ``start`` to ``stop`` (exclusive).
    """
    if load_id:
        store = Store(spark, data_dir)
    else:
        tables = Tables(spark, data_dir)
        store = open_store(tables, new_folder_path(spark, "drill"))
        load_id = "middle"
        period = f"""CASE WHEN {is_before("recorded_at", start)} IS NOT FALSE THEN 'early'
                          WHEN {is_before("recorded_at", stop)} THEN 'middle' ELSE 'late' END"""
        for name in ("early", "middle", "late"):
            load_extract(store, tables.extract.filter(f"{period} = '{name}'"), name)
    roll_back_load(store, load_id)
    return build_withdrawal_report(store, load_id)
