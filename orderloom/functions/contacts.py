"""Parse and normalise supplier names, addresses and phone numbers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from orderloom.functions.numbers import extract_digits

# The two phone number formats that reports extract, and the placeholder used if there is no match.
SHORT_PHONE_PATTERN = "[0-9]{3}-[0-9]{4}"
LONG_PHONE_PATTERN = "[0-9]{4}-[0-9]{4}"
MISSING_PHONE_PLACEHOLDER = "N/A"

# All ASCII characters except letters and digits.
_ASCII_NON_ALPHANUMERIC = r"[\x00-/:-@\[-`{-\x7F]"


def street(address: str) -> str:
    """Extract the first three comma-separated fields, if none is empty; drop hyphens and commas."""
    fields = f"regexp_extract({address}, '^[^,]++,[^,]++,[^,]++', 0)"
    return f"nullif(replace(replace(trim({fields}), '-'), ','), '')"


def _extract_address_field(address: str, position: int) -> str:
    pattern = f"^,*+(?:[^,]++,++){{{position - 1}}}([^,]++)"
    return f"nullif(trim(regexp_extract({address}, '{pattern}', 1)), '')"


def town(address: str) -> str:
    """Extract the fourth non-empty field of an address."""
    return _extract_address_field(address, 4)


def country(address: str) -> str:
    """Extract the fifth non-empty field of an address."""
    return _extract_address_field(address, 5)


# Supplier columns parsed from a single-line address.
ADDRESS_PARTS = {"address": street, "town": town, "country": country}


def contact_number(text: str, pattern: str) -> str:
    """Extract the first match of ``pattern`` from a free-text phone field, or ``N/A`` if none."""
    return (
        f"coalesce(regexp_substr({text}, '{pattern}'), '{MISSING_PHONE_PLACEHOLDER}')"
    )


def title_case(name: str) -> str:
    """Capitalise each alphanumeric run; ``initcap`` would only split on spaces."""
    runs = rf"regexp_extract_all({name}, r'[\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+', 0)"
    return rf"""
        array_join(transform({runs}, run ->
            if(run RLIKE r'^[\p{{L}}\p{{N}}]', upper(left(run, 1)) || lower(substr(run, 2)), run)
        ), '')"""


def ascii_lower(text: str) -> str:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def name_key(name: str) -> str:
    """Build a match key that ignores ASCII case, whitespace and punctuation; null if empty."""
    stripped = f"regexp_replace({name}, r'{_ASCII_NON_ALPHANUMERIC}+', '')"
    return f"nullif({ascii_lower(stripped)}, '')"


def email_key(email: str) -> str:
    """Normalise an email address for matching; null for placeholders without an ``@``."""
    return f"if(contains({email}, '@'), {ascii_lower(f'trim({email})')}, NULL)"


def phone_key(number: str) -> str:
    """Extract the digits of a phone field; null if there are fewer than seven or all are zero."""
    return f"regexp_substr({extract_digits(number)}, '^(?!0++$)[0-9]{{7,}}')"
