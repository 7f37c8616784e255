"""Preview each conversion's row-level output on the extract without running a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.contacts import ADDRESS_PARTS
from orderloom.functions.dates import (
    DAY_STYLE,
    PERIOD_STYLE,
    format_date,
    month_label,
    parse_date,
)
from orderloom.functions.numbers import (
    clean_amount,
    format_amount_text,
    is_strict_number,
    order_number,
)
from orderloom.model import EXTRACT_AMOUNTS, EXTRACT_DATES
from orderloom.operators.sizes import compact_partitions
from orderloom.sources.folders import new_folder_path
from orderloom.sources.tables import Tables

# Diagnostic message prefix for values that cannot be formatted as an amount.
INVALID_AMOUNT = "Invalid Amount"


def parse_order_numbers(extract: DataFrame) -> DataFrame:
    """Return each order reference with its parsed number; different references may share one."""
    return extract.selectExpr(
        "src_seq", "order_ref", f"{order_number('order_ref')} AS order_number"
    )


def parse_amount_columns(extract: DataFrame) -> DataFrame:
    """Parse the three amount columns to the money type; unparseable values become null."""
    return extract.selectExpr(
        "src_seq", *(f"{clean_amount(field)} AS {field}" for field in EXTRACT_AMOUNTS)
    )


def format_amount_column(extract: DataFrame, field: str) -> DataFrame:
    """Format ``field`` as an amount without cleaning it first."""
    return extract.selectExpr("src_seq", f"{format_amount_text(field)} AS formatted")


def find_unformattable_amounts(extract: DataFrame, field: str) -> DataFrame:
    """Return a diagnostic for each populated value that is not strictly numeric."""
    return extract.filter(f"NOT {is_strict_number(field)}").selectExpr(
        "src_seq",
        f"'{field}' AS field",
        f"{field} AS raw_value",
        f"'{INVALID_AMOUNT}: ' || {field} AS message",
    )


def convert_date_columns(
    extract: DataFrame, day_style: str = DAY_STYLE, period_style: str = PERIOD_STYLE
) -> DataFrame:
    """Unpivot, parse and format the date columns. An unknown style yields null and a warning."""
    unpivoted = extract.unpivot("src_seq", list(EXTRACT_DATES), "field", "text")
    return unpivoted.selectExpr(
        "src_seq", "field", f"{parse_date('text')} AS parsed_date"
    ).selectExpr(
        "*",
        f"{format_date('parsed_date', day_style)} AS day_text",
        f"{format_date('parsed_date', period_style)} AS period",
        f"{month_label('parsed_date')} AS month_label",
    )


def parse_addresses(extract: DataFrame) -> DataFrame:
    """Parse each supplier address into street ``address``, ``town`` and ``country``."""
    return extract.selectExpr(
        "src_seq",
        *(
            f"{parser('supp_address')} AS {part}"
            for part, parser in ADDRESS_PARTS.items()
        ),
    )


def normalize_order_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized order number for each free-form order reference."""
    return parse_order_numbers(Tables(spark, data_dir).extract)


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order, line and invoice amounts to the exact decimals that a load would store."""
    return parse_amount_columns(Tables(spark, data_dir).extract)


def format_amounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    field: str = "order_total_amount",
) -> DataFrame:
    """Apply the report format mask to the strictly numeric values of an amount column.

    Invalid values are written to ``out_dir/diagnostics``, each with a message.
    """
    extract = Tables(spark, data_dir).extract
    out_dir = out_dir or new_folder_path(spark, "amounts")
    compact_partitions(find_unformattable_amounts(extract, field)).write.parquet(
        f"{out_dir}/diagnostics"
    )
    return format_amount_column(extract, field)


def convert_dates(
    spark: SparkSession,
    data_dir: str,
    day_style: str = DAY_STYLE,
    period_style: str = PERIOD_STYLE,
) -> DataFrame:
    """Parse the order and invoice date strings and format them as day, period and month."""
    return convert_date_columns(
        Tables(spark, data_dir).extract, day_style, period_style
    )


def split_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each single-line supplier address into street, town and country."""
    return parse_addresses(Tables(spark, data_dir).extract)
