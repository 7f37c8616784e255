"""Archive settled orders from the live tables, together with their items and invoices."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import period
from orderloom.functions.invoices import PENDING
from orderloom.functions.sql import exprs
from orderloom.model import INVOICES, ITEMS, ORDERS, Table
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import run_concurrently, share, union_by_name
from orderloom.operators.sizes import rebalance_by_partition
from orderloom.plans.loading.keys import FreeKeyRanges
from orderloom.plans.loading.load import LINEAGE
from orderloom.plans.loading.setup import open_store
from orderloom.sources.scans import scan_matching
from orderloom.sources.store import Store
from orderloom.sources.tables import Tables

ARCHIVED_TABLES = (ORDERS, ITEMS, INVOICES)
_LIVE = "live"


def get_archive_table(table: Table) -> Table:
    """Return the table that holds a model table's archived rows, one part per run and month."""
    return table.renamed(f"{table.name}_archive")


def find_unsettled_orders(store: Store) -> DataFrame:
    """Return the ``order_id`` of each order with a pending or unverified invoice."""
    paths = store.paths(INVOICES)
    unsettled = scan_matching(
        store.spark, INVOICES, *paths, invoice_status=[PENDING, None]
    )
    return unsettled.select("order_id").distinct()


def with_destination(
    orders: DataFrame, unsettled: DataFrame, cutoff: date
) -> DataFrame:
    """Add ``order_period`` and ``destination`` (the period for settled orders, else ``live``)."""
    is_settled = (
        f"order_date < DATE '{cutoff}' AND order_status = 'Closed' AND waits IS NULL"
    )
    return orders.join(
        unsettled.selectExpr("*", "true AS waits"), "order_id", "left"
    ).selectExpr(
        *orders.columns,
        f"{period('order_date')} AS order_period",
        f"if({is_settled}, order_period, '{_LIVE}') AS destination",
    )


def archive_orders(store: Store, cutoff: date) -> None:
    """Split the three tables into live rows and monthly archive parts in one atomic commit.

    An interrupted run changes nothing, and a rerun finds no more rows to archive.
    """
    change = store.begin(f"archive/{store.version}")
    live_dfs = {
        table: store.read(table.with_columns(**LINEAGE)) for table in ARCHIVED_TABLES
    }
    orders = with_destination(live_dfs[ORDERS], find_unsettled_orders(store), cutoff)
    destinations = share(orders.select("order_id", "order_period", "destination"))

    def archive_table(table: Table) -> None:
        df = orders
        if table is not ORDERS:
            df = lookup_join(
                live_dfs[table], destinations, "order_id", table.key, "left"
            )
        # Most rows stay live, so salt them to avoid skew; each archived month stays co-located.
        salted = df.fillna(_LIVE, "destination").selectExpr(
            "*", f"if(destination = '{_LIVE}', {table.key}, 0) AS lane"
        )
        output_table = table.with_columns(**LINEAGE, order_period="string")
        rebalanced = rebalance_by_partition(salted, "destination", "lane")
        folders = change.write_split(output_table, rebalanced, "destination")
        change.clear(table)
        for destination, folder in folders.items():
            target = table if destination == _LIVE else get_archive_table(table)
            change.add_part(target, f"{change.id}/{destination}", folder)

    def reserve_keys() -> None:
        """Save the free key ranges so that later loads do not reuse the keys of archived rows."""
        FreeKeyRanges.of_store(store).save(change)

    run_concurrently(
        store.spark,
        reserve_keys,
        *(partial(archive_table, table) for table in ARCHIVED_TABLES),
    )
    change.commit()


def summarize_live_and_archived(store: Store) -> DataFrame:
    """Return row counts and amounts per table and order month, for archived and live data."""
    df = union_by_name(
        store.read(source.with_columns(order_period="string")).selectExpr(
            f"'{tier}' AS store",
            f"'{table.name}' AS table_name",
            "order_period",
            f"{table.amount} AS amount",
        )
        for table in ARCHIVED_TABLES
        for tier, source in (("archive", get_archive_table(table)), (_LIVE, table))
    )
    totals = exprs("count(*) AS row_count", "sum(amount) AS amount_sum")
    return df.groupBy("store", "table_name", "order_period").agg(*totals)


def archive_closed_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Archive closed orders dated before ``cutoff`` that have no pending or unverified invoice.

    Updates the store at ``out_dir`` and returns a summary of the archive and live tables.
    """
    store = open_store(Tables(spark, data_dir), out_dir)
    archive_orders(store, cutoff)
    return summarize_live_and_archived(store)
