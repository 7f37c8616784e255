"""Access to a job's input tables by name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model import (
    EXTRACT,
    INVOICES,
    ITEMS,
    MODEL_TABLES,
    ORDERS,
    SUPPLIERS,
    Table,
)
from orderloom.sources.folders import HadoopPath
from orderloom.sources.scans import scan_matching, scan_raw
from orderloom.sources.store import INITIAL_CHANGE_ID, Store


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


class Tables:
    """The tables in a data directory, read with their declared schemas.

    The directory contains one ``<table>.parquet`` file or directory per table. It may also be the
    root of a :class:`Store` written by a load, in which case only committed rows are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @cached_property
    def _store(self) -> Store:
        return Store(self.spark, self.folder)

    def _is_committed(self, table: Table) -> bool:
        is_initialized = table in MODEL_TABLES and self._store.has(INITIAL_CHANGE_ID)
        return is_initialized or bool(self._store.parts(table))

    def has(self, table: Table) -> bool:
        path = table_path(self.folder, table)
        return self._is_committed(table) or HadoopPath(self.spark, path).exists()

    def paths(self, table: Table) -> list[str]:
        if self._is_committed(table):
            return self._store.paths(table)
        return [table_path(self.folder, table)]

    def read(self, table: Table, **filters: Sequence[str | None]) -> DataFrame:
        """Read a table. Optional ``filters`` map string columns to their allowed values."""
        return scan_matching(self.spark, table, *self.paths(table), **filters)

    def read_raw(self, table: Table) -> DataFrame:
        """Read a table without converting empty strings to null."""
        return scan_raw(self.spark, table, *self.paths(table))

    @cached_property
    def model(self) -> dict[Table, DataFrame]:
        """The supplier, order, item and invoice tables."""
        return {table: self.read(table) for table in MODEL_TABLES}

    @cached_property
    def extract(self) -> DataFrame:
        return self.read(EXTRACT)

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.read(SUPPLIERS)

    @cached_property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @cached_property
    def items(self) -> DataFrame:
        return self.read(ITEMS)

    @cached_property
    def invoices(self) -> DataFrame:
        return self.read(INVOICES)
