"""Expose the conversions as SQL functions, which Spark inlines into the calling query."""

from __future__ import annotations

import warnings

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from orderloom.functions.contacts import title_case
from orderloom.functions.dates import DATE_STYLES, UNKNOWN_STYLE_MESSAGE, parse_date
from orderloom.functions.numbers import clean_amount, format_amount_text, order_number
from orderloom.model import MONEY


def _format_date_case_expr(date: str, style: str) -> str:
    """Build a CASE over the date styles. Spark prunes other branches for a known literal style."""
    cases = (
        f"WHEN '{name}' THEN {formatter(date)}"
        for name, formatter in DATE_STYLES.items()
    )
    return f"CASE {style} {' '.join(cases)} ELSE unknown_date_style({style}) END"


SQL_FUNCTIONS = {
    "to_order_number(text string) RETURNS bigint": order_number("text"),
    f"clean_amount(text string) RETURNS {MONEY}": clean_amount("text"),
    "format_amount(text string) RETURNS string": format_amount_text("text"),
    "parse_date(text string) RETURNS date": parse_date("text"),
    "style_date(day date, style string) RETURNS string": _format_date_case_expr(
        "day", "style"
    ),
    "convert_date(text string, style string) RETURNS string": "style_date(parse_date(text), style)",
    "date_style_message(style string) RETURNS string": (
        f"if(style IN {tuple(DATE_STYLES)}, NULL, concat_ws('', '{UNKNOWN_STYLE_MESSAGE}', style))"
    ),
    "title_case(text string) RETURNS string": title_case("text"),
}


def register_functions(spark: SparkSession) -> None:
    """Register ``SQL_FUNCTIONS`` as temporary functions in this session.

    An unknown date style returns null and logs a warning on the executors.
    ``date_style_message`` returns the same message for that style.
    """

    def unknown_date_style(styles: pa.Array) -> pa.Array:
        for style in styles.unique().to_pylist():
            warnings.warn(f"{UNKNOWN_STYLE_MESSAGE}{style or ''}", stacklevel=1)
        return pa.nulls(len(styles), pa.string())

    spark.udf.register("unknown_date_style", F.arrow_udf(unknown_date_style, "string"))
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
