"""Rule-based detection of PII in standard formats. Rule matches are always reported."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Patterns for the four PII kinds. Email matches are anchored at the @ and IP matches at the first
# digit of a number, so long runs of letters or digits are scanned only once.
_EMAIL_NAME_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMERIC_CANDIDATE = re.compile(r"[+0-9][ ().0-9+-]{6,}")


class Span(NamedTuple):
    """A labelled text range. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int

    def order(self) -> tuple[int, int]:
        return self.start, KINDS.index(self.kind)


def extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def is_ipv4(text: str) -> bool:
    parts = [part.lstrip("0") for part in re.findall(r"[0-9]+", text)]
    return len(parts) == 4 and all(
        len(part) <= 3 and int(part or 0) <= 255 for part in parts
    )


def _is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


_NUMERIC_RULES = [
    ("ip", _IP, is_ipv4),
    ("card", _CARD, is_card),
    ("phone", _PHONE, _is_phone),
]


def _find_emails(text: str) -> Iterator[Span]:
    last_end = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _EMAIL_NAME_CHARACTERS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield Span("email", start, last_end)


def find_rule_spans(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation. Different kinds may overlap."""
    numeric_spans = (
        Span(kind, *match.span())
        for candidate in _NUMERIC_CANDIDATE.finditer(text)
        for kind, pattern, is_valid in _NUMERIC_RULES
        for match in pattern.finditer(text, *candidate.span())
        if is_valid(match[0])
    )
    return sorted([*_find_emails(text), *numeric_spans], key=Span.order)
