"""Helpers for composing SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as ``agg`` that reject strings."""
    return [F.expr(expression) for expression in expressions]


def quoted(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def struct(**fields: str) -> str:
    """Build a struct from the given field names and expressions."""
    field_args = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"named_struct({field_args})"


def inline_structs(structs: Iterable[str]) -> str:
    """Build a generator expression that yields one row per struct, with its fields as columns."""
    return f"inline(array({', '.join(structs)}))"


def group_key(columns: Iterable[str]) -> str:
    """Combine grouping columns into a struct key; unlike plain columns, it joins null-safely."""
    return f"struct({', '.join(columns)})"
