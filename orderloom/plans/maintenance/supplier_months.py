"""Incrementally maintained monthly supplier totals.

The table is partitioned by month. A refresh reads and rewrites only the months with new rows.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import month_start, utc_day
from orderloom.functions.numbers import clean_amount
from orderloom.functions.sql import exprs, quoted
from orderloom.model import MONEY_SUM, Table
from orderloom.operators.digests import compute_digest
from orderloom.operators.reuse import materialize_with_metrics, union_by_name
from orderloom.operators.sizes import rebalance_by_partition
from orderloom.plans.quality.validation import filter_valid_rows
from orderloom.plans.reports.supplier_summary import compute_monthly_totals
from orderloom.sources.folders import new_folder_path
from orderloom.sources.store import INITIAL_CHANGE_ID, Store
from orderloom.sources.tables import Tables

logger = logging.getLogger(__name__)

# ``changed_by`` is the last change to the month; ``added`` counts the rows that change added.
SUPPLIER_MONTHS = Table("supplier_months").with_columns(
    order_month="date",
    supplier_name="string",
    total_orders="bigint",
    order_total=MONEY_SUM,
    added="bigint",
    changed_by="string",
)


def _write_months(
    store: Store, change_id: str, subtotals: DataFrame, digest: str | None = None
) -> None:
    """Aggregate the subtotals and overwrite the month partitions they cover in one commit."""
    totals = subtotals.groupBy("order_month", "supplier_name").agg(
        *exprs(
            "sum(total_orders) AS total_orders",
            f"CAST(sum(order_total) AS {MONEY_SUM}) AS order_total",
            "coalesce(sum(added), 0) AS added",
            f"{quoted(change_id)} AS changed_by",
        )
    )
    change = store.begin(change_id)
    folders = change.write_split(
        SUPPLIER_MONTHS, rebalance_by_partition(totals, "order_month"), "order_month"
    )
    for month, folder in folders.items():
        change.add_part(SUPPLIER_MONTHS, month, folder)
    change.properties[SUPPLIER_MONTHS.name] = change_id
    change.commit(digest=digest)


def build_totals(store: Store, orders: DataFrame, suppliers: DataFrame) -> None:
    """Write the initial totals from the existing orders; a no-op if already initialized."""
    change_id = f"{SUPPLIER_MONTHS.name}/{INITIAL_CHANGE_ID}"
    if not store.has(change_id):
        monthly_totals = compute_monthly_totals(orders).join(suppliers, "supplier_id")
        _write_months(store, change_id, monthly_totals.selectExpr("*", "0L AS added"))


def refresh_totals(
    store: Store,
    extract: DataFrame,
    suppliers: DataFrame,
    refresh_id: str | None = None,
) -> None:
    """Idempotently add the valid extract rows to their monthly totals.

    An already applied batch is detected by its content digest, or by ``refresh_id`` if given.
    """
    change_id = refresh_id and f"{SUPPLIER_MONTHS.name}/refresh/{refresh_id}"
    digest = f"{SUPPLIER_MONTHS.name}:{compute_digest(extract)}"
    if prior_change_id := store.applied_by(digest, change_id):
        logger.warning(
            "These rows were already added by %r and are skipped", prior_change_id
        )
        return
    change_id = change_id or store.new_id(f"{SUPPLIER_MONTHS.name}/refresh")
    deltas = (
        filter_valid_rows(extract, suppliers)
        .groupBy(*exprs(f"{month_start('order_day')} AS order_month", "supplier_name"))
        .agg(
            *exprs(
                "count(*) AS total_orders",
                f"sum({clean_amount('order_total_amount')}) AS order_total",
                "count(*) AS added",
            )
        )
    )
    deltas, metrics = materialize_with_metrics(
        deltas, months="collect_set(string(order_month))"
    )
    existing_totals = store.read(SUPPLIER_MONTHS, metrics["months"]).drop("added")
    _write_months(store, change_id, union_by_name([existing_totals, deltas]), digest)


def read_current_totals(store: Store) -> DataFrame:
    """Return the totals, with the number of rows added by the last refresh as ``last_added``."""
    last_change = quoted(store.properties[SUPPLIER_MONTHS.name])
    return store.read(SUPPLIER_MONTHS).selectExpr(
        "* EXCEPT (added, changed_by)",
        f"if(changed_by = {last_change}, added, 0) AS last_added",
    )


def refresh_supplier_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh_id: str | None = None,
    recent_from: date = date(2024, 12, 1),
) -> DataFrame:
    """Incrementally refresh the monthly supplier totals at ``out_dir`` from the extract.

    The backlog is applied first, followed by the rows recorded since ``recent_from``, so
    ``last_added`` shows which months recent batches have changed.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir or new_folder_path(spark, "supplier-months"))
    build_totals(store, tables.orders, tables.suppliers)
    is_recent = f"({utc_day('recorded_at')} >= DATE '{recent_from}')"
    for batch, predicate in {
        "backlog": f"{is_recent} IS NOT TRUE",
        "recent": is_recent,
    }.items():
        batch_df = tables.extract.filter(predicate)
        refresh_totals(
            store, batch_df, tables.suppliers, refresh_id and f"{refresh_id}/{batch}"
        )
    return read_current_totals(store)
