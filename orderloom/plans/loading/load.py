"""Validate an extract, write its rows to the model tables, and commit them atomically.

The extract is read, converted and validated once, into a scratch table. Each target table then
reads only the columns it needs from there.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.sql import exprs
from orderloom.model import EXTRACT, INVOICES, ITEMS, ORDERS, SUPPLIERS, Table
from orderloom.operators.digests import digest, compute_digest, row_hash
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import run_concurrently, materialize_with_metrics
from orderloom.operators.sizes import (
    compact_partitions,
    is_broadcastable,
    repartition_small_input,
)
from orderloom.plans.loading.keys import FreeKeyRanges
from orderloom.plans.loading.normalize import (
    build_new_invoices,
    build_new_items,
    build_new_orders,
    build_new_suppliers,
)
from orderloom.plans.quality.conversions import (
    CONVERSIONS,
    find_failed_conversions,
    with_conversions,
)
from orderloom.plans.quality.validation import (
    VIOLATED_RULES,
    find_ambiguous_names,
    validate_rows,
)
from orderloom.sources.folders import ScratchFolder
from orderloom.sources.store import Change, Store

logger = logging.getLogger(__name__)

# Extract columns retained on loaded rows to trace them back to their source batch.
LINEAGE = {"src_seq": "bigint", "batch_id": "bigint"}

QUARANTINE = Table("quarantine").with_columns(
    reasons="array<struct<field:string,rule:string>>",
    **dict.fromkeys(EXTRACT.text_columns, "string"),
)
DIAGNOSTICS = Table("diagnostics").with_columns(
    field="string", raw_value="string", message="string"
)
BATCHES = Table("batches").with_columns(
    batch_id="bigint",
    outcome="string",
    extract_rows="bigint",
    invalid_rows="bigint",
    first_invalid_seq="bigint",
)


class OnInvalid(StrEnum):
    """Policy for an invalid row: reject the row, its batch or the whole load."""

    QUARANTINE_ROW = "quarantine"
    ABORT_BATCH = "abort_batch"
    FAIL_LOAD = "fail"


class InvalidExtractError(ValueError):
    """Raised when a load with the ``FAIL_LOAD`` policy finds an invalid row."""


class LoadResult(NamedTuple):
    """The ID of the load containing the input's rows, and whether this call created it."""

    load_id: str
    is_new: bool


@dataclass(frozen=True)
class Load:
    """A validated extract, ready to be written. Writes are not visible until ``change.commit``."""

    change: Change
    checked: DataFrame
    accepted: DataFrame
    lineage: Mapping[str, str]
    digest: str

    def write_all(self) -> None:
        run_concurrently(
            self.change.spark,
            self.write_model_tables,
            lambda: self.append(DIAGNOSTICS, compact_partitions(self.diagnostics())),
            lambda: self.append(QUARANTINE, compact_partitions(self.rejected())),
        )

    def write_model_tables(self) -> None:
        run_concurrently(
            self.change.spark,
            self.write_suppliers_and_orders,
            lambda: self.append(ITEMS, build_new_items(self.accepted, self.lineage)),
            lambda: self.append(
                INVOICES, build_new_invoices(self.accepted, self.lineage)
            ),
        )

    def write_suppliers_and_orders(self) -> None:
        stored = self.change.read(SUPPLIERS)
        if not is_broadcastable(stored) and is_broadcastable(
            names := self.checked.select("supplier_name")
        ):
            # Prefilter with a broadcast semi-join to avoid shuffling all suppliers for a small load.
            stored = stored.join(F.broadcast(names), "supplier_name", "left_semi")
        self.append(SUPPLIERS, build_new_suppliers(self.accepted, stored, self.lineage))
        suppliers = stored.unionByName(self.change.appended(SUPPLIERS))
        self.append(ORDERS, build_new_orders(self.accepted, suppliers, self.lineage))

    def diagnostics(self) -> DataFrame:
        return find_failed_conversions(self.checked, *self.lineage)

    def rejected(self) -> DataFrame:
        """Return the invalid rows with their rejection ``reasons``."""
        return self.checked.filter("NOT is_valid").selectExpr(
            "*", f"{VIOLATED_RULES} AS reasons"
        )

    def append(self, table: Table, df: DataFrame) -> None:
        self.change.append(table.with_columns(**self.lineage), df)


def load_extract(
    store: Store,
    extract: DataFrame,
    load_id: str | None = None,
    on_invalid: str = OnInvalid.QUARANTINE_ROW,
) -> LoadResult:
    """Append an extract to the store, unless it has already been loaded.

    Without ``load_id``, an extract is identified by its content digest, so reruns are idempotent and
    any other extract is appended. A new ID forces a load, even of the same rows. A committed ID is
    skipped if the rows are the same, and raises ``ReusedIdError`` if they differ.
    """
    if store.has(load_id):
        return skipped_result(store.applied_by(compute_digest(extract), load_id))
    with checked_load(
        store.begin(load_id or store.new_id("load")), extract, on_invalid
    ) as load:
        if existing_load_id := store.applied_by(load.digest, load_id):
            return skipped_result(existing_load_id)
        load.write_all()
        load.change.commit(digest=load.digest)
    return LoadResult(load.change.id, is_new=True)


def skipped_result(load_id: str) -> LoadResult:
    logger.warning("This input is already committed as %r and is skipped", load_id)
    return LoadResult(load_id, is_new=False)


@contextmanager
def checked_load(
    change: Change,
    extract: DataFrame,
    on_invalid: str = OnInvalid.QUARANTINE_ROW,
    lineage: Mapping[str, str] = LINEAGE,
    ambiguous: DataFrame | None = None,
    seq_is_unique: bool = True,
) -> Iterator[Load]:
    """Convert and validate every row, apply ``on_invalid`` and assign keys to the accepted rows.

    Successive loads can pass in the store's ``ambiguous`` names to avoid recomputing them.
    """
    store = change.store
    policy = OnInvalid(on_invalid)
    ambiguous = (
        find_ambiguous_names(change.read(SUPPLIERS)) if ambiguous is None else ambiguous
    )
    hashed = repartition_small_input(extract, "src_seq").selectExpr(
        "*", f"{row_hash(extract)} AS row_hash"
    )
    converted = with_conversions(validate_rows(hashed, ambiguous))
    with ScratchFolder(store.spark) as scratch:
        (checked, metrics), free_keys = run_concurrently(
            store.spark,
            lambda: materialize_with_metrics(
                _clear_unneeded_raw_text(converted.drop("recorded_at")),
                scratch,
                rows="count(*)",
                digest=digest("row_hash"),
                first_seq="coalesce(min(src_seq), 0)",
                last_seq="coalesce(max(src_seq), -1)",
                invalid="count_if(NOT is_valid)",
                first_invalid="min(if(is_valid, NULL, src_seq))",
            ),
            lambda: FreeKeyRanges.of_store(store),
        )
        logger.info(
            "Load %r: %d of %d rows invalid",
            change.id,
            metrics["invalid"],
            metrics["rows"],
        )
        if policy is OnInvalid.FAIL_LOAD and metrics["invalid"]:
            raise InvalidExtractError(
                f"{metrics['invalid']} invalid rows, the first at src_seq {metrics['first_invalid']}"
            )

        accepted = checked.filter("is_valid")
        if policy is OnInvalid.ABORT_BATCH:
            aborted = (
                _record_batches(change, checked)
                .filter("invalid_rows > 0")
                .select("batch_id")
            )
            accepted = lookup_join(
                accepted, aborted, "batch_id", "src_seq", "left_anti"
            )
        if seq_is_unique:
            keyed = free_keys.assign(
                accepted, metrics["rows"], metrics["first_seq"], metrics["last_seq"]
            )
        else:
            keyed = free_keys.number(accepted, metrics["rows"] - metrics["invalid"])
        free_keys.save(change)
        yield Load(change, checked, keyed, lineage, metrics["digest"])


def _clear_unneeded_raw_text(df: DataFrame) -> DataFrame:
    """Null out the raw text of converted fields unless the quarantine or diagnostics need it."""
    return df.selectExpr(
        f"* EXCEPT ({', '.join(c.field for c in CONVERSIONS)})",
        *(
            f"if(is_valid AND {c.column} IS NOT NULL, NULL, {c.field}) AS {c.field}"
            for c in CONVERSIONS
        ),
    )


def _record_batches(change: Change, checked: DataFrame) -> DataFrame:
    """Write and return the outcome of each batch."""
    outcomes = checked.groupBy("batch_id").agg(
        *exprs(
            "if(every(is_valid), 'committed', 'aborted') AS outcome",
            "count(*) AS extract_rows",
            "count_if(NOT is_valid) AS invalid_rows",
            "min(src_seq) FILTER (WHERE NOT is_valid) AS first_invalid_seq",
        )
    )
    change.append(BATCHES, outcomes)
    return change.appended(BATCHES)
