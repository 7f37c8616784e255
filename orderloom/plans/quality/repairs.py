"""Suggest repairs for malformed amounts, for manual review. Loads never apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.numbers import clean_amount
from orderloom.model import EXTRACT_AMOUNTS, MONEY
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import share, with_columns_evaluated_once
from orderloom.sources.tables import Tables

# Characters commonly typed in place of digits, and their replacement digits.
LOOKALIKES = "０１２３４５６７８９OoIlS"
LOOKALIKE_REPLACEMENTS = "012345678900115"

# Plain numbers, with or without correctly placed thousands separators, need no repair.
_WELL_FORMED_AMOUNT = r"^(?:[0-9]++|[0-9]{1,3}(?:,[0-9]{3})++)(?:\.[0-9]++)?\z"
# Currency codes and symbols, spaces, parentheses and plus signs. Letters adjacent to the number
# count as a currency code only if at least one of them is not a digit lookalike.
_CURRENCY_CODE = (
    rf"(?:[A-Za-z]{{2,3}}\.? |(?![{LOOKALIKES}]+(?![A-Za-z]))[A-Za-z]{{2,3}}\.?)"
)
_AMOUNT_NOISE = (
    rf"(?<=^[ (+-]{{0,3}}){_CURRENCY_CODE}| [A-Za-z]{{2,3}}\z|/-\z|[ \xA0()+\p{{Sc}}]"
)
_DIGIT = r"[0-9０-９]"
_DECIMAL_COMMA = r"^[^,]*\.[^,]*,[0-9]+\z|^[^,]*,[0-9]{1,2}\z"
_NUMBER = r"^-?[0-9]+(?:\.[0-9]+)?(?:[eE]-?0*[0-9]{1,2})?\z"


def _with_suggestion(raw_amounts: DataFrame) -> DataFrame:
    """Add ``suggested_amount`` by leniently parsing ``raw_value``.

    Handles currency markers, signs, digit lookalikes, decimal commas and exponents. Values with no
    actual digit are treated as non-numeric text and filtered out.
    """
    stripped_expr = f"regexp_replace(raw_value, r'{_AMOUNT_NOISE}', '')"
    translated = with_columns_evaluated_once(
        raw_amounts.filter(f"raw_value RLIKE '{_DIGIT}'"),
        digits=f"translate({stripped_expr}, '{LOOKALIKES}', '{LOOKALIKE_REPLACEMENTS}')",
    )
    normalized = with_columns_evaluated_once(
        translated,
        number=f"""if(startswith(ltrim(raw_value), '('), '-', '')
                   || if(digits RLIKE r'{_DECIMAL_COMMA}',
                         translate(digits, ',.', '.'), replace(digits, ','))""",
    )
    suggestion_expr = (
        f"if(number RLIKE r'{_NUMBER}', try_cast(number AS {MONEY}), NULL)"
    )
    return with_columns_evaluated_once(normalized, suggested_amount=suggestion_expr)


def suggest_repairs(extract: DataFrame) -> DataFrame:
    """Return one row per raw amount whose suggested value differs from what a load would store.

    A suggestion is ``confirmed`` if its absolute value matches a well-formed value in any amount
    field with the same supplier name and order reference.
    """
    order_key = ["supplier_name", "order_ref"]
    raw_amounts = extract.unpivot(
        ["src_seq", *order_key], list(EXTRACT_AMOUNTS), "field", "raw_value"
    )
    is_valid = f"raw_value RLIKE r'{_WELL_FORMED_AMOUNT}'"
    malformed = with_columns_evaluated_once(
        raw_amounts.filter(f"NOT {is_valid}"), loaded_amount=clean_amount("raw_value")
    )
    suggestions = share(
        _with_suggestion(malformed)
        .filter(
            "suggested_amount IS NOT NULL AND suggested_amount IS DISTINCT FROM loaded_amount"
        )
        .selectExpr("*", "abs(suggested_amount) AS size")
    )
    valid_amounts = raw_amounts.filter(is_valid).selectExpr(
        *order_key, f"{clean_amount('raw_value')} AS size"
    )
    amount_lookup = valid_amounts.distinct().selectExpr("*", "true AS seen")
    return lookup_join(
        suggestions, amount_lookup, [*order_key, "size"], "src_seq", "left"
    ).selectExpr(
        "src_seq",
        "field",
        "raw_value",
        "loaded_amount",
        "suggested_amount",
        "seen IS NOT NULL AS confirmed",
    )


def suggest_amount_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for amounts like ``4O5`` or ``1.234,56``, checked against their order."""
    return suggest_repairs(Tables(spark, data_dir).extract)
