"""Report column definitions, shared by the table and text output formats."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from orderloom.functions.sql import quoted

FIELD_SEPARATOR = " | "


@dataclass(frozen=True)
class ReportColumn:
    """A report column with a display label and an optional SQL expression for its value."""

    name: str
    label: str
    expression: str | None = None

    @property
    def value(self) -> str:
        return self.expression or self.name

    @property
    def labelled(self) -> str:
        """SQL for the labelled value, e.g. ``Region: Avlo``; a null value renders as empty."""
        return (
            f"concat({quoted(f'{self.label}: ')}, coalesce(string({self.value}), ''))"
        )


def shown(columns: Iterable[ReportColumn]) -> list[str]:
    """Return the select expressions for a report's table output."""
    return [f"{column.value} AS {column.name}" for column in columns]


def format_line(columns: Iterable[ReportColumn]) -> str:
    """Return a SQL expression that concatenates a row's labelled values into one line."""
    return f"concat_ws('{FIELD_SEPARATOR}', {', '.join(column.labelled for column in columns)})"
