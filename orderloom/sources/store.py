"""A Parquet table store with atomic multi-table commits.

Spark commits each write separately, but a load spans many tables. Each change therefore writes to
its own directory and then publishes a small, numbered manifest listing every table's current
directories. Readers use the latest manifest. As a result, uncommitted changes are invisible,
retries are detected by change ID or input digest, and data is never overwritten or deleted.

The manifest is published with a non-overwriting rename, so only one of two changes based on the
same version can commit. On file systems without an atomic rename-if-absent, such as local disks
and most object stores, run only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable
from copy import deepcopy
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import Table
from orderloom.sources.folders import HadoopPath
from orderloom.sources.scans import scan

# ID of the change that initializes a store or table.
INITIAL_CHANGE_ID = "opening"

_DATA = "data/"
_SPLIT = "_split"


class ConcurrentChangeError(RuntimeError):
    """Another change was committed after this one read its snapshot."""


class ReusedIdError(ValueError):
    """A committed change ID was reused with different input."""


class Version:
    """A snapshot of the tables. Each consists of named parts and reads as empty if it has none."""

    def __init__(self, spark: SparkSession, root: str, version: int, state: dict):
        self.spark = spark
        self.root = root
        self.version = version
        self.state = state

    @property
    def properties(self) -> dict:
        """Small JSON metadata values, committed atomically with the tables."""
        return self.state["properties"]

    def folders(self, table: Table) -> dict[str, str]:
        """Map each part name to its directory, in the form accepted by ``Change.add_part``."""
        return self.state["tables"].get(table.name, {})

    def parts(self, table: Table) -> list[str]:
        return list(self.folders(table))

    def paths(self, table: Table, parts: Iterable[str] | None = None) -> list[str]:
        """Return the paths of the given parts (all by default), ignoring unknown parts."""
        part_dirs = self.folders(table)
        folders = (
            part_dirs[part]
            for part in (part_dirs if parts is None else parts)
            if part in part_dirs
        )
        return [
            f"{self.root}/{name}" if name.startswith(_DATA) else name
            for name in folders
        ]

    def has_written(self, path: str) -> bool:
        """Return whether a path from ``paths`` is store-managed rather than attached data."""
        return path.startswith(f"{self.root}/{_DATA}")

    def read(self, table: Table, parts: Iterable[str] | None = None) -> DataFrame:
        return scan(self.spark, table, *self.paths(table, parts))


class Store(Version):
    """The committed tables under ``root``, as of when this instance was opened or last committed."""

    def __init__(self, spark: SparkSession, root: str):
        empty_state = {"changes": [], "inputs": {}, "tables": {}, "properties": {}}
        super().__init__(spark, str(root).rstrip("/"), 0, empty_state)
        self.version = self._newest_version()
        if self.version:
            self.state |= json.loads(
                HadoopPath(spark, self.commit_path(self.version)).read_text()
            )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, relying on contiguous commit numbers."""

        def is_missing(version: int) -> bool:
            return not HadoopPath(self.spark, self.commit_path(version)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def has(self, change_id: str | None) -> bool:
        """Return whether a change with this ID has been committed."""
        return change_id in self.state["changes"]

    def applied_by(self, digest: str, change_id: str | None) -> str | None:
        """Return the ID of the committed change that applied the input with this digest, if any.

        If ``change_id`` is given, only that change is checked, so a new ID can reapply an input.
        """
        inputs = self.state["inputs"]
        if change_id is None:
            return next(
                (prior_id for prior_id in inputs if inputs[prior_id] == digest), None
            )
        if inputs.get(change_id, digest) != digest:
            raise ReusedIdError(f"{change_id!r} is already committed, with other input")
        return change_id if self.has(change_id) else None

    def new_id(self, prefix: str) -> str:
        """Generate an ID for the next change, such as ``load-000002``."""
        return f"{prefix}-{self.version + 1:06d}"

    def begin(self, change_id: str) -> Change:
        if self.has(change_id):
            raise ValueError(f"Change {change_id!r} is already committed")
        return Change(self, change_id)


class Change(Version):
    """A transaction whose writes are invisible to other readers until ``commit``."""

    def __init__(self, store: Store, change_id: str):
        super().__init__(
            store.spark, store.root, store.version + 1, deepcopy(store.state)
        )
        self.store = store
        self.id = change_id
        self._folder = f"{_DATA}{self.version:010d}-{uuid.uuid4().hex}"

    def _new_folder(self, table: Table) -> str:
        return f"{self._folder}/{table.name}-{uuid.uuid4().hex[:8]}"

    def add_part(self, table: Table, part: str, folder: str) -> None:
        """Register an existing directory as a table part, replacing any part with the same name."""
        self.state["tables"].setdefault(table.name, {})[part] = folder

    def clear(self, table: Table, parts: Iterable[str] | None = None) -> None:
        """Remove the given parts (all by default) from the table."""
        part_dirs = self.folders(table)
        for part in list(part_dirs if parts is None else parts):
            part_dirs.pop(part, None)

    def attach(self, table: Table, paths: Iterable[str]) -> None:
        """Register external Parquet data in place as read-only parts, without copying it."""
        for path in paths:
            absolute_path = HadoopPath(self.spark, path).absolute()
            self.add_part(table, absolute_path, absolute_path)

    def append(self, table: Table, df: DataFrame, part: str | None = None) -> None:
        """Write ``df`` as a table part. The part name defaults to the change ID."""
        folder = self._new_folder(table)
        df.selectExpr(*table.columns).write.parquet(f"{self.root}/{folder}")
        self.add_part(table, part or self.id, folder)

    def appended(self, table: Table) -> DataFrame:
        """Return the rows that this change appended to the table under its own ID."""
        return self.read(table, [self.id])

    def replace(self, table: Table, df: DataFrame) -> None:
        self.clear(table)
        self.append(table, df)

    def write_split(self, table: Table, df: DataFrame, by: str) -> dict[str, str]:
        """Write ``df`` partitioned by the ``by`` column in a single pass.

        Return a mapping of partition value to directory, for use with ``add_part``.
        """
        folder = self._new_folder(table)
        path = f"{self.root}/{folder}"
        output_df = df.selectExpr(*table.columns, f"string({by}) AS {_SPLIT}")
        output_df.write.partitionBy(_SPLIT).parquet(path)
        return {
            unquote(name.removeprefix(f"{_SPLIT}=")): f"{folder}/{name}"
            for name in HadoopPath(self.spark, path).names()
            if name.startswith(f"{_SPLIT}=")
        }

    def revoke_input(self, change_id: str) -> None:
        """Allow an earlier change's input to be reapplied. Its ID no longer matches any digest."""
        self.state["inputs"][change_id] = None

    def commit(self, digest: str | None = None, forget: Collection[str] = ()) -> None:
        """Atomically publish all writes in this change.

        ``digest`` identifies the applied input. ``forget`` lists change IDs to prune from the
        history because they can no longer be retried.
        """
        retained_ids = [
            change_id for change_id in self.state["changes"] if change_id not in forget
        ]
        inputs = self.state["inputs"] | ({self.id: digest} if digest else {})
        state = {**self.state, "changes": [*retained_ids, self.id], "inputs": inputs}
        staged_manifest = HadoopPath(
            self.spark, f"{self.root}/{self._folder}/commit.json"
        )
        staged_manifest.write_text(json.dumps(state, indent=1))
        try:
            staged_manifest.move_to(self.store.commit_path(self.version))
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"Change {self.id!r} must be run again"
            ) from error
        self.store.version, self.store.state = self.version, state
