"""Helpers for building small test datasets and comparing Spark results against DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from orderloom import crosscheck
from orderloom.model import (
    CORRECTIONS,
    EXTRACT,
    FILE_LINES,
    INVOICES,
    ITEMS,
    MONEY,
    ORDERS,
    RENAMES,
    SUPPLIERS,
    Table,
)
from orderloom.operators import components, joins, near_match, quantiles
from orderloom.plans.suppliers import duplicates

TABLES = {
    "extract": EXTRACT,
    "file_lines": FILE_LINES,
    "suppliers": SUPPLIERS,
    "orders": ORDERS,
    "items": ITEMS,
    "invoices": INVOICES,
    "corrections": CORRECTIONS,
    "renames": RENAMES,
}

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(24, 6),
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small tables: no auto-broadcast joins, many small tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "HOT_KEY_ROWS", 40)
        patch.setattr(quantiles, "LISTABLE_ROWS", 3)
        patch.setattr(quantiles, "BANDS_PER_SPLIT", 8)
        patch.setattr(components, "LINKS_PER_TASK", 50)
        patch.setattr(near_match, "SMALL_BLOCK_TEXTS", 3)
        patch.setattr(near_match, "TEXTS_PER_TILE", 4)
        patch.setattr(duplicates, "SUPPLIERS_PER_TILE", 7)
        yield


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def make_df(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a DataFrame from ``column_name=values`` keyword arguments."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert row tuples to dicts keyed by the whitespace-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``, filling missing columns with nulls."""
    schema = pa.schema({field.name: ARROW_TYPES[field.type] for field in table.fields})
    return pa.Table.from_pylist(list(rows), schema)


def write_rows(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def write_data_folder(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write every table as Parquet from e.g. ``orders=[...]``; omitted tables are written empty."""
    for name, table in TABLES.items():
        write_rows(data_dir / f"{table.name}.parquet", table, rows.get(name, ()))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in TABLES.values():
        path = Path(data_dir, f"{table.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def expected_result(job: str, data_dir: str) -> pa.Table:
    return pa.table(connect_duckdb(data_dir).sql(crosscheck.build_query(job)))


def collect_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, preserving order, with timestamps in UTC."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_row_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    rows = collect_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows
    return Counter(
        tuple(f"{value:.10g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order."""
    actual = _to_row_multiset(actual)
    expected = _to_row_multiset(expected)
    surplus = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not surplus and not missing
    ), f"Surplus: {surplus[:2]}; missing: {missing[:2]}"


def _timestamps_to_utc(table: pa.Table) -> pa.Table:
    """Cast timestamp columns to timezone-naive UTC to match the reference SQL output."""
    type_overrides = {ARROW_TYPES["timestamp"]: pa.timestamp("us")}
    return table.cast(
        pa.schema({f.name: type_overrides.get(f.type, f.type) for f in table.schema})
    )


def assert_matches_sql(result_df: DataFrame, job: str, data_dir: str) -> None:
    """Assert that the result has the columns, types and rows of the job's reference SQL query."""
    expected = expected_result(job, data_dir)
    common_columns = [
        column for column in result_df.columns if column in expected.column_names
    ]
    actual = _timestamps_to_utc(result_df.toArrow().select(common_columns))
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(actual, expected)


def assert_near_rank(estimate, values: Iterable, quantile: float, error: float) -> None:
    """Assert the estimate is in ``values``, ranked within ``error * n + 1`` of ``quantile * n``."""
    ordered = sorted(values)
    ranks = (rank for rank, value in enumerate(ordered, 1) if value == estimate)
    assert any(
        abs(rank - quantile * len(ordered)) <= error * len(ordered) + 1
        for rank in ranks
    )
