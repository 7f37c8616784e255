"""Parse order numbers and monetary amounts from free text, and format them."""

from __future__ import annotations

from orderloom.model import MONEY

# Reports format amounts as 999,999,990.00 with a position for the sign, or as hashes on overflow.
AMOUNT_WIDTH = 15
AMOUNT_OVERFLOW = "#" * AMOUNT_WIDTH
SMALLEST_OVERFLOWING_AMOUNT = "999999999.995"

STRICT_NUMBER_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def extract_digits(text: str) -> str:
    """Extract the ASCII digits of a string, in order."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def order_number(text: str) -> str:
    """Cast the digits of an order reference to bigint; null if there are none or on overflow."""
    return f"try_cast(nullif({extract_digits(text)}, '') AS bigint)"


def clean_amount(text: str) -> str:
    """Keep only digits and dots and cast to ``MONEY``; null if the result is not a valid number.

    Malformed input is not repaired: signs are dropped, and ``Zk. 700`` becomes 0.7.
    """
    return f"try_cast(nullif(regexp_replace({text}, '[^0-9.]+', ''), '') AS {MONEY})"


def format_amount(amount: str) -> str:
    """Format a decimal for reports, like ``-1,234.50``, right-aligned to a fixed width."""
    # Round first: format_number alone would round half to even instead of away from zero.
    return f"""
        if(abs({amount}) >= {SMALLEST_OVERFLOWING_AMOUNT}, '{AMOUNT_OVERFLOW}',
           lpad(format_number(round({amount}, 2), 2), {AMOUNT_WIDTH}, ' '))"""


def is_strict_number(text: str) -> str:
    """Check whether a string is a number with an optional sign, decimal point and exponent."""
    return f"{text} RLIKE r'{STRICT_NUMBER_PATTERN}'"


def format_amount_text(text: str) -> str:
    """Format a strictly numeric string for reports; null for any other string."""
    # An exponent can put a value far outside the range of any decimal type. The double is only
    # used for range checks; every output digit comes from the exact decimal.
    magnitude = f"abs(try_cast({text} AS double))"
    return f"""
        CASE WHEN {is_strict_number(text)} THEN
            CASE WHEN {magnitude} < 1e-3 THEN {format_amount("0")}
                 WHEN {magnitude} > 1e10 THEN '{AMOUNT_OVERFLOW}'
                 ELSE {format_amount(f"try_cast({text} AS decimal(18,2))")}
            END
        END"""
