"""Parse mixed-format dates, day first, and format them in the report styles."""

from __future__ import annotations

import datetime
import warnings
from collections.abc import Iterable

from orderloom.functions.sql import quoted

# Output style names that callers can request.
DAY_STYLE = "DD-MON-YYYY"
PERIOD_STYLE = "YYYY-MM"

MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [name[:3].upper() for name in MONTHS]

_DAY = "([0-9]{1,2})"
_MONTH = "([0-9]{1,2}|[A-Za-z]{3,9})"
_YEAR = "((?!0000)[0-9]{4})"
_SEPARATOR = "[^A-Za-z0-9]++"
_DATE_PATTERNS = (
    _SEPARATOR.join((_DAY, _MONTH, _YEAR)),
    _SEPARATOR.join((_YEAR, _MONTH, _DAY)),
    "([0-9]{2})([0-9]{2}|[A-Za-z]{3})" + _YEAR,
)
# Only one pattern matches, so the capture groups of the other two are empty.
_YMD_REPLACEMENT = "$3$4$9-$2$5$8-$1$6$7"


def _full_match(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^{pattern}\z'"


def _parse_any_format(text: str) -> str:
    combined_pattern = rf"(?s)^ *+(?:{'|'.join(_DATE_PATTERNS)}) *+\z|^.*"
    reordered = f"regexp_replace({text}, r'{combined_pattern}', '{_YMD_REPLACEMENT}')"
    is_eight_digits = _full_match(text, f" *+{_YEAR}[0-9]{{4}} *+")
    return f"""
        coalesce(try_to_date({reordered}, 'yyyy-[M-d][MMM-d][MMMM-d]'),
                 if({is_eight_digits}, try_to_date(trim({text}), 'yyyyMMdd'), NULL))"""


def parse_date(text: str) -> str:
    """Parse a string as a date; null if it cannot be parsed.

    Day-month-year is tried before year-month-day. Months are numbers or English names, years
    have four digits, and any punctuation is a separator; DDMMYYYY, DDMONYYYY and YYYYMMDD need
    none. The three common formats take a fast path, which is more than twice as fast.
    """

    def parse_day_first(month: str) -> str:
        parts = f"substr({text}, -4), string({month}), substr({text}, 1, 2)"
        return f"try_cast(concat_ws('-', {parts}) AS date)"

    by_number = parse_day_first(f"substr({text}, 4, 2)")
    by_name = parse_day_first(
        f"find_in_set(substr({text}, 4, 3), '{','.join(_SHORT_MONTHS)}')"
    )
    return f"""
        CASE WHEN {_full_match(text, _YEAR + "-[0-9]{2}-[0-9]{2}")} THEN try_cast({text} AS date)
             WHEN {_full_match(text, "[0-9]{2}-[0-9]{2}-" + _YEAR)} THEN {by_number}
             WHEN {_full_match(text, "[0-9]{2}-[A-Z]{3}-" + _YEAR)} THEN {by_name}
             ELSE {_parse_any_format(text)}
        END"""


def _month_name(date: str, names: Iterable[str]) -> str:
    return f"elt(month({date}), {', '.join(map(quoted, names))})"


def _format_iso_fields(date: str, count: int) -> str:
    """Take the first or last fields of an ISO date; ``date_format`` would involve a time zone."""
    return f"substring_index(string({date}), '-', {count})"


def day_text(date: str) -> str:
    """Format a date like ``09-MAR-2024``."""
    month = _month_name(date, _SHORT_MONTHS)
    return f"concat({_format_iso_fields(date, -1)}, '-', {month}, '-', {_format_iso_fields(date, 1)})"


def period(date: str) -> str:
    """Format a date like ``2024-03``."""
    return _format_iso_fields(date, 2)


def month_label(date: str) -> str:
    """Format a date like ``March     2024``, padding the month to the longest name's width."""
    month = _month_name(date, (name.ljust(9) for name in MONTHS))
    return f"concat({month}, ' ', {_format_iso_fields(date, 1)})"


DATE_STYLES = {DAY_STYLE: day_text, PERIOD_STYLE: period}
UNKNOWN_STYLE_MESSAGE = "Invalid Format Specifier: "


def format_date(date: str, style: str) -> str:
    """Format a date in one of ``DATE_STYLES``. An unknown style warns and yields null."""
    if style not in DATE_STYLES:
        warnings.warn(f"{UNKNOWN_STYLE_MESSAGE}{style}", stacklevel=2)
        return "CAST(NULL AS string)"
    return DATE_STYLES[style](date)


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'month')"


def months_since(date: str, start_date: str) -> str:
    """Count the calendar months from ``start_date`` to ``date``, ignoring the day of the month."""
    return f"(12 * (year({date}) - year({start_date})) + month({date}) - month({start_date}))"


def utc_day(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def is_before(timestamp: str, cutoff_date: datetime.date) -> str:
    """Check whether a timestamp is before 00:00 UTC on ``cutoff_date``."""
    return f"({timestamp} < TIMESTAMP '{cutoff_date} 00:00:00Z')"
