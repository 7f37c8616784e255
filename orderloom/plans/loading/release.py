"""Reprocess quarantined rows after manual corrections or renames that disambiguate suppliers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import is_before
from orderloom.functions.sql import exprs, struct
from orderloom.model import CORRECTIONS, EXTRACT, ORDERS, RENAMES, SUPPLIERS, Table
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import run_concurrently, materialize, union_by_name
from orderloom.operators.sizes import rebalance_by_partition
from orderloom.plans.loading.files import FILE_LINEAGE
from orderloom.plans.loading.load import (
    DIAGNOSTICS,
    LINEAGE,
    QUARANTINE,
    checked_load,
    load_extract,
)
from orderloom.plans.loading.migrations import read_loaded_orders
from orderloom.plans.loading.setup import open_store
from orderloom.sources.store import Change, Store
from orderloom.sources.tables import Tables

# Preserve the lineage columns of every load type.
_LINEAGE = LINEAGE | FILE_LINEAGE


def _read_with_part_index(
    change: Change, table: Table, parts: Sequence[str]
) -> DataFrame:
    """Read the given parts, adding each part's index in ``parts`` as the ``part`` column."""
    groups = [[part] for part in parts] or [[]]
    return union_by_name(
        change.read(table, group).selectExpr("*", f"{i} AS part")
        for i, group in enumerate(groups)
    )


def _rewrite_parts(
    change: Change, table: Table, parts: Sequence[str], df: DataFrame
) -> None:
    """Overwrite ``parts`` with rows from ``_read_with_part_index``, keeping each with its load."""
    folders = change.write_split(table, rebalance_by_partition(df, "part"), "part")
    change.clear(table, parts)
    for part_index, folder in folders.items():
        change.add_part(table, parts[int(part_index)], folder)


def rename_suppliers(change: Change, renames: DataFrame) -> None:
    """Apply each supplier's latest rename within the length limit, rewriting only changed parts."""
    valid = renames.filter(
        f"length(new_name) <= {SUPPLIERS['supplier_name'].max_length}"
    )
    latest = valid.groupBy("supplier_id").agg(
        F.expr("max_by(new_name, rename_id) AS new_name")
    )
    table, latest = SUPPLIERS.with_columns(**_LINEAGE), materialize(latest)

    def with_new_name(parts: Sequence[str]) -> DataFrame:
        return _read_with_part_index(change, table, parts).join(
            latest, "supplier_id", "left"
        )

    parts = change.parts(table)
    affected = (
        with_new_name(parts)
        .filter("new_name != supplier_name")
        .select("part")
        .distinct()
    )
    if parts := [parts[row.part] for row in affected.collect()]:
        renamed = with_new_name(parts).withColumn(
            "supplier_name", F.coalesce("new_name", "supplier_name")
        )
        _rewrite_parts(change, table, parts, renamed)


def apply_corrections(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest correction to each text column, including corrections to null."""
    fields = EXTRACT.text_columns
    correction = struct(correction_id="correction_id", value="new_value")
    latest = corrections.groupBy("src_seq").agg(
        *exprs(
            *(
                f"max({correction}) FILTER (WHERE field = '{field}') AS new_{field}"
                for field in fields
            )
        )
    )
    values = {f: F.expr(f"if(new_{f} IS NULL, {f}, new_{f}.value)") for f in fields}
    return df.join(latest, "src_seq", "left").withColumns(values).select(df.columns)


def release(store: Store, corrections: DataFrame, renames: DataFrame) -> str:
    """Apply renames and corrections, load quarantined rows that are now valid; return the load id.

    Rows are loaded and removed from quarantine in one commit, so a release can be rerun without
    creating duplicates. Invalid rows stay quarantined with their corrections and updated reasons.
    """
    change = store.begin(store.new_id("release"))
    rename_suppliers(change, renames)
    quarantine = QUARANTINE.with_columns(**_LINEAGE)
    parts = change.parts(QUARANTINE)
    corrected = apply_corrections(
        _read_with_part_index(change, quarantine, parts).drop("reasons"), corrections
    )
    prior_diagnostics = change.read(DIAGNOSTICS.with_columns(**_LINEAGE))
    # Source sequence numbers are not necessarily unique across loads.
    with checked_load(change, corrected, lineage=_LINEAGE, seq_is_unique=False) as load:
        run_concurrently(
            store.spark,
            load.write_model_tables,
            lambda: load.append(
                DIAGNOSTICS,
                load.diagnostics()
                .select(prior_diagnostics.columns)
                .subtract(prior_diagnostics),
            ),
            lambda: _rewrite_parts(change, quarantine, parts, load.rejected()),
        )
        change.commit()
    return change.id


def get_release_outcomes(store: Store, release_ids: Sequence[str]) -> DataFrame:
    """Return the rows loaded by these releases and those still quarantined, with their reasons."""
    released = (
        read_loaded_orders(store, release_id).selectExpr(
            "*", f"{number} AS released_in"
        )
        for number, release_id in enumerate(release_ids, 1)
    )
    reasons = (
        "array_join(sort_array(transform(reasons, r -> r.field || ':' || r.rule)), '|')"
    )
    quarantined = store.read(QUARANTINE.with_columns(**LINEAGE)).selectExpr(
        "src_seq", f"{reasons} AS reasons"
    )
    return union_by_name([*released, quarantined]).select(
        "src_seq",
        "released_in",
        "reasons",
        "order_id",
        "supplier_id",
        "supplier_name",
        "town",
        *ORDERS.columns[2:],
        "item_amount",
        "invoice_reference",
        "invoice_status",
        "invoice_amount",
    )


def release_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split_day: date = date(2024, 7, 1),
) -> DataFrame:
    """Load the extract, then release its corrected rows from quarantine.

    The first release applies the edits entered before ``split_day``; the second applies them all.
    Renames apply only to suppliers in ``data_dir``, since those are the keys clerks have seen.
    """
    tables = Tables(spark, data_dir)
    store = open_store(tables, out_dir)
    load_extract(store, tables.extract)
    corrections = tables.read(CORRECTIONS)
    known_ids = tables.suppliers.select("supplier_id")
    renames = lookup_join(
        tables.read(RENAMES), known_ids, "supplier_id", "rename_id", "left_semi"
    )
    release_ids = [
        release(store, corrections.filter(predicate), renames.filter(predicate))
        for predicate in (is_before("corrected_at", split_day), "true")
    ]
    return get_release_outcomes(store, release_ids)
