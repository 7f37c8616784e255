"""Expose the model tables in the Spark catalog for consumers that do not use this library.

The four tables are published as views, so their lifetime and visibility are those of the session
catalog. Committed directories are registered as partitions of a single external table, and a
commit view selects the partitions of the latest commit. Replacing that view makes a load visible
in all four views atomically.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import quoted
from orderloom.model import INVOICES, ITEMS, MODEL_TABLES, ORDERS, SUPPLIERS, Table
from orderloom.sources.folders import HadoopPath
from orderloom.sources.scans import empty_strings_to_null, null_if_empty
from orderloom.sources.store import Store

_STORE_PROPERTY = "orderloom.store"
_TYPES = {field.name: field.type for table in MODEL_TABLES for field in table.fields}


class TableNames(NamedTuple):
    """Catalog table names, optionally qualified, in ``MODEL_TABLES`` order."""

    suppliers: str = SUPPLIERS.name
    orders: str = ORDERS.name
    items: str = ITEMS.name
    invoices: str = INVOICES.name


class NamedTables:
    """Catalog access to the model tables. Reads any table or view that has the model's columns."""

    def __init__(self, spark: SparkSession, names: TableNames = TableNames()):
        self.spark = spark
        self.names = dict(zip(MODEL_TABLES, names))
        self._parts_table = f"{names.orders}_parts"
        self._commit_view = f"{names.orders}_commit"

    def read(self, table: Table) -> DataFrame:
        return empty_strings_to_null(self.spark.table(self.names[table]), table)

    def store(self) -> Store:
        """Return the store backing the views, at its latest commit."""
        if root := self._root():
            return Store(self.spark, root)
        raise LookupError(f"No store has been published as {self.names[ORDERS]}")

    def _root(self) -> str | None:
        if not self.spark.catalog.tableExists(self._parts_table):
            return None
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self._parts_table}").collect()
        return dict(properties).get(_STORE_PROPERTY)

    def publish(self, store: Store) -> None:
        """Point the views at the store's latest commit. Raise on a catalog name conflict."""
        sql = self.spark.sql
        root = HadoopPath(self.spark, store.root).absolute()
        names = [self._parts_table, self._commit_view, *self.names.values()]
        existing = list(filter(self.spark.catalog.tableExists, names))
        if existing and self._root() != root:
            raise FileExistsError(f"These names are taken: {', '.join(existing)}")
        if not existing:
            HadoopPath(self.spark, f"{root}/catalog").make_folder()
            columns = ", ".join(f"{name} {dtype}" for name, dtype in _TYPES.items())
            sql(
                f"""CREATE TABLE {self._parts_table} ({columns}, table_name string, part string)
                    USING parquet PARTITIONED BY (table_name, part)
                    LOCATION {quoted(f"{root}/catalog")}
                    TBLPROPERTIES ('{_STORE_PROPERTY}' = {quoted(root)})"""
            )

        command = "ALTER" if self._commit_view in existing else "CREATE"
        sql(f"{command} VIEW {self._commit_view} AS {self._committed_rows(store)}")
        for table, name in self.names.items():
            if name not in existing:
                sql(f"""CREATE VIEW {name} AS SELECT {", ".join(null_if_empty(table))}
                        FROM {self._commit_view} WHERE table_name = '{table.name}'""")

    def _committed_rows(self, store: Store) -> str:
        """Register store-managed directories as partitions and return a query for all store rows."""
        part_ids = ["NULL"]
        partitions = []
        external_queries = []
        for table in MODEL_TABLES:
            for path in store.paths(table):
                location = HadoopPath(self.spark, path).absolute()
                if store.has_written(path):
                    part_ids.append(
                        quoted(uuid.uuid5(uuid.NAMESPACE_URL, location).hex)
                    )
                    partition = f"PARTITION (table_name = '{table.name}', part = {part_ids[-1]})"
                    partitions.append(f"{partition} LOCATION {quoted(location)}")
                else:
                    # Attached data may be a single file, which is not a valid partition location.
                    source = f"parquet.`{location.replace('`', '``')}`"
                    external_queries.append(
                        f"SELECT '{table.name}', {_null_padded_columns(table.columns)} FROM {source}"
                    )
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self._parts_table} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
        managed_query = f"""SELECT table_name, {", ".join(_TYPES)} FROM {self._parts_table}
                  WHERE part IN ({", ".join(part_ids)})"""
        return " UNION ALL ".join([managed_query, *external_queries])


def _null_padded_columns(columns: Collection[str]) -> str:
    """Build a select list of one table's columns, with typed nulls for the other tables' columns."""
    return ", ".join(
        f"CAST({c if c in columns else 'NULL'} AS {dtype})"
        for c, dtype in _TYPES.items()
    )
