"""Validate database-style column, uniqueness and foreign key constraints on the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import exprs, quoted, struct
from orderloom.model import FOREIGN_KEYS, MODEL_TABLES, SUPPLIERS, Field, Table
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import union_by_name
from orderloom.sources.folders import new_folder_path
from orderloom.sources.scans import save
from orderloom.sources.tables import Tables

# The primary keys, plus the supplier name, which loads use as the supplier lookup key.
UNIQUE_COLUMNS = (
    *((table, table.key) for table in MODEL_TABLES),
    (SUPPLIERS, "supplier_name"),
)


def _violation_conditions(field: Field) -> dict[str, str]:
    """Map each of a column's rules to the SQL predicate that detects a violation."""
    conditions = {}
    if field.required:
        conditions["missing"] = f"{field.name} IS NULL"
    if field.max_length:
        conditions["too_long"] = f"length({field.name}) > {field.max_length}"
    return conditions


def check_column_constraints(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per column with its constraints and violation count, in a single scan."""
    checks = (
        struct(
            table_name=quoted(table.name),
            column_name=quoted(field.name),
            required=str(field.required),
            max_length=f"int({field.max_length or 'NULL'})",
            row_count="count(*)",
            null_rows=f"count(*) - count({field.name})",
            longest=(
                f"max(length({field.name}))" if field.type == "string" else "int(NULL)"
            ),
            violations=f"count_if({' OR '.join(_violation_conditions(field).values()) or 'false'})",
        )
        for field in table.fields
    )
    return df.selectExpr(f"array({', '.join(checks)}) AS checks").selectExpr(
        "inline(checks)"
    )


def find_column_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per violation, identifying the stored row, column and rule."""
    conditions = {
        struct(column_name=quoted(field.name), rule=quoted(rule)): condition
        for field in table.fields
        for rule, condition in _violation_conditions(field).items()
    }
    violations_sql = ", ".join(
        f"if({condition}, {rule}, NULL)" for rule, condition in conditions.items()
    )
    return df.filter(" OR ".join(conditions.values())).selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key} AS row_id",
        f"inline(array_compact(array({violations_sql})))",
    )


def faulty_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return null or duplicate ``UNIQUE_COLUMNS`` values as strings, counted in ``key_rows``."""
    return union_by_name(
        tables[table]
        .groupBy(column)
        .count()
        .filter(f"count > 1 OR {column} IS NULL")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS key_column",
            f"string({column}) AS key_value",
            "count AS key_rows",
        )
        for table, column in UNIQUE_COLUMNS
    )


def check_key_uniqueness(
    tables: Mapping[Table, DataFrame], invalid_keys: DataFrame
) -> DataFrame:
    """Return pass/fail per unique column. Keys absent from ``invalid_keys`` are assumed unique."""
    row_counts = (
        tables[table].selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS key_column",
            "count(*) AS table_rows",
        )
        for table, column in UNIQUE_COLUMNS
    )
    totals = (
        union_by_name([*row_counts, invalid_keys])
        .groupBy("table_name", "key_column")
        .agg(
            *exprs(
                "sum(table_rows) AS row_count",
                "coalesce(sum(key_rows) FILTER (WHERE key_value IS NULL), 0) AS null_rows",
                "count(key_value) AS repeated_keys",
                "sum(if(key_value IS NULL, 0, key_rows - 1)) AS surplus_rows",
            )
        )
    )
    return totals.selectExpr(
        "table_name",
        "key_column",
        "row_count",
        "null_rows",
        "row_count - null_rows - surplus_rows AS distinct_keys",
        "repeated_keys",
        "surplus_rows",
        "null_rows = 0 AND repeated_keys = 0 AS passed",
    )


def find_orphans(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the rows whose direct parent does not exist."""

    def find_unmatched_children(child: Table, parent: Table) -> DataFrame:
        children = tables[child].select(child.key, parent.key)
        parents = tables[parent].select(parent.key)
        return lookup_join(
            children, parents, parent.key, child.key, "left_anti"
        ).selectExpr(
            f"'{child.name}' AS child_table",
            f"{child.key} AS child_id",
            f"'{parent.name}' AS parent_table",
            f"{parent.key} AS missing_id",
        )

    return union_by_name(
        find_unmatched_children(child, parent) for child, parent in FOREIGN_KEYS
    )


def validate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored rows that lack a required value or exceed a declared length."""
    tables = Tables(spark, data_dir).model
    return union_by_name(
        find_column_violations(df, table) for table, df in tables.items()
    )


def validate_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that primary keys and supplier names are non-null and unique.

    The offending values are written to ``out_dir/faulty_keys``.
    """
    tables = Tables(spark, data_dir).model
    out_dir = out_dir or new_folder_path(spark, "keys")
    return check_key_uniqueness(
        tables, save(faulty_keys(tables), f"{out_dir}/faulty_keys")
    )


def validate_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders, items and invoices that reference a missing parent."""
    return find_orphans(Tables(spark, data_dir).model)
