"""Supplier contact history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import exprs
from orderloom.operators.ordering import POSITION, sort_with_position
from orderloom.operators.reuse import checkpoint
from orderloom.plans.loading.normalize import SUPPLIER_DETAILS
from orderloom.sources.tables import Tables


def build_contact_history(extract: DataFrame) -> DataFrame:
    """Return one row per supplier name and validity interval of its contact details.

    A null detail means no update, so the last known value is forward-filled. A name's rows may
    span many range partitions; only rows that start a new version are kept after the first pass.
    """
    updates = extract.filter("supplier_name IS NOT NULL AND recorded_at IS NOT NULL")
    key_columns = ["supplier_name"]
    ordered = sort_with_position(
        updates,
        [*key_columns, "recorded_at", "src_seq"],
        [*key_columns, "recorded_at", *SUPPLIER_DETAILS],
    )
    with_previous = ordered.with_earlier(
        key_columns,
        sums={"rows_before": "1"},
        latest={f"last_{column}": column for column in SUPPLIER_DETAILS},
    )
    fill_exprs = {
        column: f"coalesce({column}, last_{column})" for column in SUPPLIER_DETAILS
    }
    has_changed = " OR ".join(
        f"{expr} IS DISTINCT FROM last_{column}" for column, expr in fill_exprs.items()
    )
    version_starts = checkpoint(
        with_previous.filter(f"rows_before = 0 OR {has_changed}").selectExpr(
            *key_columns,
            POSITION,
            "rows_before",
            "recorded_at AS valid_from",
            *(f"{expr} AS {column}" for column, expr in fill_exprs.items()),
        )
    )

    versions = ordered.reduced_to(version_starts).with_earlier(
        key_columns, sums={"earlier": "1"}
    )
    closed_versions = versions.selectExpr(
        *key_columns,
        "earlier - 1 AS earlier",
        "valid_from AS valid_to",
        "rows_before AS rows_through",
    )
    current_versions = (
        version_starts.groupBy(*key_columns)
        .agg(*exprs("count(*) - 1 AS earlier"))
        .join(
            ordered.rows.groupBy(*key_columns).agg(*exprs("count(*) AS rows_through")),
            key_columns,
        )
    )
    version_ends = closed_versions.unionByName(
        current_versions, allowMissingColumns=True
    )
    return versions.join(version_ends, [*key_columns, "earlier"]).selectExpr(
        *key_columns,
        "earlier + 1 AS version_no",
        "valid_from",
        "valid_to",
        *SUPPLIER_DETAILS,
        "rows_through - rows_before AS extract_rows",
    )


def supplier_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each supplier's contact history, accounting for late-arriving rows."""
    return build_contact_history(Tables(spark, data_dir).extract)
