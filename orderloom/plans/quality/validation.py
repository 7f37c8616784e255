"""Validation rules that determine which extract rows can be loaded and why others are rejected.

The rules apply the model tables' constraints to the corresponding extract values.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.contacts import ADDRESS_PARTS
from orderloom.functions.dates import parse_date
from orderloom.functions.numbers import order_number
from orderloom.functions.sql import quoted, struct
from orderloom.model import INVOICES, ORDERS, SUPPLIERS, Field
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import share, with_columns_evaluated_once
from orderloom.sources.tables import Tables

HAS_INVOICE = "invoice_reference IS NOT NULL"


class Rule(NamedTuple):
    """A validation rule for one field; ``broken`` is the SQL predicate that detects a violation."""

    field: str
    name: str
    broken: str


def _max_length_rule(
    field: str, target_field: Field, precondition: str = "true"
) -> Rule:
    """Build a max-length rule. A cheap byte-length check short-circuits nearly every row."""
    limit = target_field.max_length
    violation_expr = f"{precondition} AND octet_length({field}) > {limit} AND length({field}) > {limit}"
    return Rule(field, "too_long", violation_expr)


def _address_part_length_rule(part: str) -> Rule:
    """Build a max-length rule for an address part.

    A part cannot be longer than the full address, so addresses within the limit are not parsed.
    """
    limit = SUPPLIERS[part].max_length
    extract_part = ADDRESS_PARTS[part]
    value = f"if(octet_length(supp_address) > {limit}, {extract_part('supp_address')}, NULL)"
    return Rule(part, "too_long", f"length({value}) > {limit}")


RULES = (
    Rule("supplier_name", "missing", "supplier_name IS NULL"),
    Rule("order_ref", "missing", "order_number IS NULL"),
    Rule("order_date", "missing", "order_day IS NULL"),
    Rule("supplier_name", "ambiguous", "is_ambiguous"),
    _max_length_rule("supplier_name", SUPPLIERS["supplier_name"]),
    _max_length_rule("supp_contact_name", SUPPLIERS["contact_name"]),
    _max_length_rule("supp_contact_number", SUPPLIERS["contact_number"]),
    _max_length_rule("supp_email", SUPPLIERS["email"]),
    *map(_address_part_length_rule, ADDRESS_PARTS),
    _max_length_rule("order_description", ORDERS["order_description"]),
    _max_length_rule("order_status", ORDERS["order_status"]),
    *(
        _max_length_rule(field, INVOICES[field], HAS_INVOICE)
        for field in INVOICES.text_columns
    ),
)

# The rules that a row from validate_rows violates, as an array of (field, rule) structs.
VIOLATED_RULES = "array_compact(array({}))".format(
    ", ".join(
        f"if({rule.broken}, {struct(field=quoted(rule.field), rule=quoted(rule.name))}, NULL)"
        for rule in RULES
    )
)


def find_ambiguous_names(suppliers: DataFrame) -> DataFrame:
    """Return supplier names stored more than once. A load never adds such duplicates."""
    duplicate_names = suppliers.groupBy("supplier_name").count().filter("count > 1")
    return share(duplicate_names.selectExpr("supplier_name", "true AS is_ambiguous"))


def validate_rows(extract: DataFrame, ambiguous_names: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the parsed ``order_number`` and ``order_day`` to the extract.

    Only the small ``ambiguous_names`` lookup is joined, so the wide extract is not shuffled even
    if the supplier table is far too large to broadcast.
    """
    parsed = with_columns_evaluated_once(
        lookup_join(extract, ambiguous_names, "supplier_name", "src_seq", "left"),
        order_number=order_number("order_ref"),
        order_day=parse_date("order_date"),
    )
    any_violation = " OR ".join(f"({rule.broken})" for rule in RULES)
    return parsed.selectExpr("*", f"({any_violation}) IS NOT TRUE AS is_valid")


def filter_valid_rows(extract: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return the rows from ``validate_rows`` that pass validation and can be loaded."""
    return validate_rows(extract, find_ambiguous_names(suppliers)).filter("is_valid")


def find_rule_violations(extract: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return one row per extract row, field and violated rule."""
    invalid = validate_rows(extract, find_ambiguous_names(suppliers)).filter(
        "NOT is_valid"
    )
    return invalid.selectExpr("src_seq", f"inline({VIOLATED_RULES})")


def validate_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing, too-long or ambiguous values that prevent extract rows from loading."""
    tables = Tables(spark, data_dir)
    return find_rule_violations(tables.extract, tables.suppliers)
