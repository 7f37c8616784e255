"""Profile an extract's column completeness and cardinality, and deduplicate its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import exprs, quoted
from orderloom.model import EXTRACT
from orderloom.operators.reuse import union_by_name
from orderloom.sources.folders import new_folder_path
from orderloom.sources.scans import save
from orderloom.sources.tables import Tables, table_path


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact statistics for each string column in one scan, even if the table is empty."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    column_names_expr = (
        f"explode(array({', '.join(map(quoted, columns))})) AS column_name"
    )
    zero_counts = df.sparkSession.sql(f"SELECT {column_names_expr}, 0L AS count")
    non_empty_filter = "FILTER (WHERE value != '')"
    return (
        union_by_name([unpivoted.groupBy("column_name", "value").count(), zero_counts])
        .groupBy("column_name")
        .agg(
            *exprs(
                "sum(if(value IS NULL, count, 0)) AS null_rows",
                "sum(if(value = '', count, 0)) AS empty_rows",
                "sum(if(value != '', count, 0)) AS filled_rows",
                f"count(*) {non_empty_filter} AS distinct_values",
                f"max(length(value)) {non_empty_filter} AS longest",
                f"min_by(value, struct(-count, value)) {non_empty_filter} AS top_value",
                "max(if(value != '', count, 0)) AS top_rows",
            )
        )
    )


def deduplicate_rows(extract: DataFrame) -> DataFrame:
    """Deduplicate on text columns, keeping the first row with ``copies`` and ``last_src_seq``."""
    return (
        extract.groupBy(*EXTRACT.text_columns)
        .agg(
            *exprs(
                "min(src_seq) AS src_seq",
                "min_by(batch_id, src_seq) AS batch_id",
                "min_by(recorded_at, src_seq) AS recorded_at",
                "count(*) AS copies",
                "max(src_seq) AS last_src_seq",
            )
        )
        .selectExpr(*EXTRACT.columns, "copies", "last_src_seq")
    )


def profile_extract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract column's missing and distinct counts and its most frequent value."""
    return profile_columns(
        Tables(spark, data_dir).read_raw(EXTRACT), EXTRACT.text_columns
    )


def deduplicate_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop duplicate extract rows, each of which a load would store as an additional order.

    The deduplicated rows are written to ``out_dir`` as an extract that any job can read.
    """
    path = table_path(out_dir or new_folder_path(spark, "deduplicated"), EXTRACT)
    deduplicated = save(deduplicate_rows(Tables(spark, data_dir).extract), path)
    return deduplicated.select("src_seq", "batch_id", "copies", "last_src_seq")
