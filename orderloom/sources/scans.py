"""File scans that use explicit schemas instead of inference and convert empty strings to null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model import Table


def null_if_empty(table: Table) -> list[str]:
    """Return select expressions that convert ``''`` to null, preserving whitespace-only strings."""
    string_cols = table.text_columns
    return [
        f"if({c} = '', NULL, {c}) AS {c}" if c in string_cols else c
        for c in table.columns
    ]


def empty_strings_to_null(df: DataFrame, table: Table) -> DataFrame:
    return df.selectExpr(*null_if_empty(table))


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    nulls = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    return spark.sql(f"SELECT {nulls} WHERE false")


def scan_raw(
    spark: SparkSession,
    table: Table,
    *paths: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read ``paths`` without normalization, in any file format that Spark supports."""
    if not paths:
        return empty_table(spark, table)
    return spark.read.load(list(paths), format=file_format, schema=table.ddl, **options)


def scan(
    spark: SparkSession,
    table: Table,
    *paths: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read ``paths`` and convert empty strings to null, as the jobs expect."""
    df = scan_raw(spark, table, *paths, file_format=file_format, **options)
    return empty_strings_to_null(df, table)


def scan_matching(
    spark: SparkSession, table: Table, *paths: str, **filters: Sequence[str | None]
) -> DataFrame:
    """Like ``scan`` for Parquet, with ``filters`` mapping string columns to their allowed values.

    Converting empty strings to null blocks predicate pushdown on string columns. The filters are
    applied before the conversion so that Parquet can skip row groups and pages.
    """
    df = scan_raw(spark, table, *paths)
    for name, values in filters.items():
        predicate = F.col(name).isin([value or "" for value in values])
        df = df.filter(
            predicate | F.col(name).isNull() if None in values else predicate
        )
    return empty_strings_to_null(df, table)


def save(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    df.write.parquet(path, partitionBy=list(partition_cols) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
