"""Detect extract values whose type conversion fails or is silently lossy."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import parse_date
from orderloom.functions.invoices import LIST_SEPARATOR
from orderloom.functions.numbers import clean_amount, order_number
from orderloom.functions.sql import exprs, quoted, inline_structs, struct
from orderloom.model import EXTRACT_AMOUNTS
from orderloom.operators.reuse import with_columns_evaluated_once
from orderloom.plans.quality.validation import HAS_INVOICE
from orderloom.sources.tables import Tables


class Conversion(NamedTuple):
    """A rule for converting a string field to a typed column, and for when to report a failure."""

    field: str
    column: str
    convert: Callable[[str], str]
    label: str
    attempted: str

    @property
    def failed(self) -> str:
        return (
            f"({self.column} IS NULL AND {self.field} IS NOT NULL AND {self.attempted})"
        )


def _amount(field: str, column: str, label: str) -> Conversion:
    return Conversion(field, column, clean_amount, label, f"{field} RLIKE '[0-9.]'")


# The fields to convert, each with the label that prefixes its error message.
CONVERSIONS = (
    Conversion(
        "order_ref",
        "order_number",
        order_number,
        "Invalid Order Reference",
        "order_ref RLIKE '[0-9]'",
    ),
    Conversion("order_date", "order_day", parse_date, "Invalid Date Format", "true"),
    _amount("order_total_amount", "order_total", "Invalid Order Total Amount"),
    _amount("order_line_amount", "item_amount", "Invalid Order Line Amount"),
    Conversion(
        "invoice_date", "invoice_day", parse_date, "Invalid Date Format", HAS_INVOICE
    ),
    _amount("invoice_amount", "invoiced", "Invalid Invoice Amount"),
)

# Patterns for raw amounts whose meaning is changed by cleaning. The first match is reported.
LOSS_PATTERNS = {
    "sign": "^[^0-9(-]*+[(-]",
    "stray_dot": r"[A-Za-z]\.",
    "letter": "[A-Za-z][0-9]|[0-9][A-Za-z]",
    "decimal_comma": r"^[^.]*+\.[^,]*+,|,[0-9]{1,2}\z",
}


def with_conversions(df: DataFrame) -> DataFrame:
    """Add the typed column for each conversion, unless it already exists."""
    existing_columns = df.columns
    missing = (c for c in CONVERSIONS if c.column not in existing_columns)
    return with_columns_evaluated_once(
        df, **{c.column: c.convert(c.field) for c in missing}
    )


def find_failed_conversions(
    converted: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return one error per failed value in ``with_conversions`` output, with the given columns.

    Strings with nothing to convert, such as ``n/a`` for an amount, silently become null.
    """
    failure_structs = (
        struct(
            field=quoted(c.field),
            raw_value=f"if({c.failed}, {c.field}, NULL)",
            label=quoted(c.label),
        )
        for c in CONVERSIONS
    )
    return (
        converted.filter(" OR ".join(c.failed for c in CONVERSIONS))
        .selectExpr(*passthrough_columns, inline_structs(failure_structs))
        .filter("raw_value IS NOT NULL")
        .selectExpr(
            *passthrough_columns,
            "field",
            "raw_value",
            "label || ': ' || raw_value AS message",
        )
    )


def find_lossy_amounts(extract: DataFrame) -> DataFrame:
    """Return amounts that parse successfully but whose raw value matches ``LOSS_PATTERNS``."""
    cases = (
        f"WHEN raw_value RLIKE r'{p}' THEN '{reason}'"
        for reason, p in LOSS_PATTERNS.items()
    )
    raw_amounts = extract.unpivot(
        "src_seq", list(EXTRACT_AMOUNTS), "field", "raw_value"
    )
    flagged = with_columns_evaluated_once(
        raw_amounts, reason=f"CASE {' '.join(cases)} END"
    ).filter("reason IS NOT NULL")
    return (
        with_columns_evaluated_once(flagged, cleaned_amount=clean_amount("raw_value"))
        .filter("cleaned_amount IS NOT NULL")
        .select("src_seq", "field", "raw_value", "cleaned_amount", "reason")
    )


def find_reference_collisions(extract: DataFrame) -> DataFrame:
    """Return order numbers that multiple distinct raw references map to.

    References and supplier names are deduplicated independently in one aggregation, so duplicates
    are combined before any shuffle and only the distinct references are collected in one task.
    """
    parsed = with_columns_evaluated_once(
        extract, order_number=order_number("order_ref")
    )
    refs_and_names = parsed.filter("order_number IS NOT NULL").selectExpr(
        "order_number",
        inline_structs(
            [
                struct(ref="order_ref", name="NULL"),
                struct(ref="NULL", name="supplier_name"),
            ]
        ),
    )
    value_counts = refs_and_names.groupBy("order_number", "ref", "name").count()
    return (
        value_counts.groupBy("order_number")
        .agg(
            *exprs(
                "count(ref) AS ref_count",
                f"array_join(sort_array(collect_list(ref)), '{LIST_SEPARATOR}') AS raw_refs",
                "sum(count) FILTER (WHERE ref IS NOT NULL) AS extract_rows",
                "count(name) AS supplier_count",
                "count(name) > 1 AS crosses_suppliers",
            )
        )
        .filter("ref_count > 1")
    )


def conversion_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the conversion errors that a load would record."""
    return find_failed_conversions(
        with_conversions(Tables(spark, data_dir).extract), "src_seq"
    )


def amount_cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that load without error but are likely misparsed, such as ``-80`` or ``4O5``."""
    return find_lossy_amounts(Tables(spark, data_dir).extract)


def order_ref_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct order references that a load would store under the same order number."""
    return find_reference_collisions(Tables(spark, data_dir).extract)
