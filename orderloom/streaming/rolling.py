"""A merge-on-read table that a stream updates without a full rewrite on every micro-batch."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from orderloom.functions.sql import exprs
from orderloom.model import Table
from orderloom.operators.sizes import rebalance_by_partition
from orderloom.sources.store import Change, Version

PARTS_PER_TIER = 16


def find_tiers_to_compact(parts: Iterable[str], size: int) -> dict[int, list[str]]:
    """Return the parts due for compaction, grouped by tier.

    Parts are named ``<section>/<tier>/<number>``. Once a section's tier reaches ``size`` parts,
    they are compacted into one part in the next tier. Both the part count and write amplification
    therefore grow logarithmically with the number of micro-batches.
    """
    parts_by_tier = defaultdict(list)
    to_compact = defaultdict(list)
    for part in parts:
        section, tier, _ = part.rsplit("/", 2)
        parts_by_tier[section, int(tier)].append(part)
    for (_, tier), tier_parts in parts_by_tier.items():
        if len(tier_parts) >= size:
            to_compact[tier] += tier_parts
    return to_compact


class MergeOnReadTable:
    """A table whose rows are merged on read. Each micro-batch appends at most one row per key.

    Each column takes its latest value, unless ``combine`` maps it to an aggregate such as ``sum``.
    ``merge`` overrides this logic entirely. ``section`` is a partitioning expression, which lets a
    micro-batch read only the partitions (sections) that it needs.
    """

    def __init__(
        self,
        table: Table,
        key: Sequence[str] = (),
        combine: Mapping[str, str] | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        section: str | None = None,
    ):
        self.name = table.name
        self.table = table.with_columns(version="bigint")
        self.merged = merge or self._merged_by_key
        self._key = list(key)
        self._combine = combine or {}
        self._section = section

    def add(self, change: Change, rows: DataFrame) -> None:
        self._write(change, rows, tier=0)
        while to_compact := find_tiers_to_compact(
            change.parts(self.table), PARTS_PER_TIER
        ):
            tier, parts = to_compact.popitem()
            merged_df = self.merged(change.read(self.table, parts))
            change.clear(self.table, parts)
            self._write(change, merged_df, tier + 1)

    def _write(self, change: Change, rows: DataFrame, tier: int) -> None:
        if "version" not in rows.columns:
            rows = rows.selectExpr("*", f"{change.version}L AS version")
        if not self._section:
            change.append(self.table, rows, f"all/{tier}/{change.version}")
            return
        partitioned_df = rebalance_by_partition(
            rows.selectExpr("*", f"{self._section} AS section"), "section"
        )
        for section, folder in change.write_split(
            self.table, partitioned_df, "section"
        ).items():
            change.add_part(self.table, f"{section}/{tier}/{change.version}", folder)

    def read(self, store: Version) -> DataFrame:
        rows = store.read(self.table)
        write_ids = {part.partition("/")[2] for part in store.parts(self.table)}
        return (self.merged(rows) if len(write_ids) > 1 else rows).drop("version")

    def written_in(self, store: Version, sections: Collection) -> DataFrame:
        """Read the rows of the given sections without merging them."""
        section_names = set(map(str, sections))
        parts = (
            part
            for part in store.parts(self.table)
            if part.partition("/")[0] in section_names
        )
        return store.read(self.table, parts)

    def _merged_by_key(self, rows: DataFrame) -> DataFrame:
        agg_exprs = (
            (
                f"CAST({self._combine[f.name]}({f.name}) AS {f.type}) AS {f.name}"
                if f.name in self._combine
                else f"max_by({f.name}, version) AS {f.name}"
            )
            for f in self.table.fields
            if f.name not in self._key
        )
        return (
            rows.groupBy(*self._key)
            .agg(*exprs(*agg_exprs))
            .selectExpr(*self.table.columns)
        )


def time_bucket_expr(timestamp_expr: str, hours: int) -> str:
    """Return SQL for the index of a timestamp's ``hours``-wide bucket; nulls map to bucket 0."""
    return f"floor(coalesce(unix_seconds({timestamp_expr}), 0) / {hours * 3600})"
