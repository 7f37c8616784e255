"""Generate training examples for the PII tagger without manual annotation.

Corpus text provides the context, and the rules label any PII it contains. Synthetic PII values,
many in formats the rules miss, are then inserted between words, along with non-PII numbers such as
dates and prices.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

from orderloom.llm.pii_rules import KINDS, Span, passes_luhn, find_rule_spans

EXAMPLE_CHARS = 72

# Templates for synthetic values; each # is replaced with a random digit.
_PHONE_FORMATS = (
    "+# (###) ###-####",
    "+## ## #### ####",
    "+## ### #######",
    "+## # ## ## ## ##",
    "+###########",
    "+#-###-###-####",
    "(###) ###-####",
    "(###) ### ####",
    "###-###-####",
    "###.###.####",
    "### ### ####",
    "1-###-###-####",
    "0## #### ####",
    "0# ## ## ## ##",
    "0###/#######",
)
_CARD_FORMATS = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "#### ###### #####",
    "###############",
)
_NON_PII_FORMATS = (
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "#####",
    "#.#",
    "#.#.",
    "v#.##.#",
    "##%",
    "$##.##",
    "#,###",
    "#,###,###",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#.0#.20##",
    "##:##",
    "##:##:##",
    "19##-20##",
    "(20##)",
    "[##]",
    "at",
    "dot",
    "@",
    "+",
    "-",
    "|",
)
_DOMAIN_SUFFIXES = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")
_EMAIL_OBFUSCATIONS = (
    ("@", "."),
    ("@", "."),
    (" [at] ", " [dot] "),
    ("[at]", "[dot]"),
    (" (at) ", " (dot) "),
    ("(at)", "."),
    (" [at] ", "."),
    (" @ ", "."),
)


def _fill_random_digits(template: str, rng: Random) -> str:
    return re.sub("#", lambda _: rng.choice(string.digits), template)


def _random_name(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))


def generate_pii_value(kind: str, rng: Random) -> str:
    """Generate a random PII value of the given kind in a realistic format."""
    if kind == "email":
        at, dot = rng.choice(_EMAIL_OBFUSCATIONS)
        suffix = rng.choice(
            ["", "", "##", ".##", f".{_random_name(rng)}", f"_{_random_name(rng)}"]
        )
        host = _random_name(rng) + rng.choice(["", "", "", f"#.{_random_name(rng)}"])
        domain = f"{host}.{rng.choice(_DOMAIN_SUFFIXES)}".replace(".", dot)
        address = _fill_random_digits(_random_name(rng) + suffix + at + domain, rng)
        return rng.choices([address, address.capitalize(), address.upper()], [8, 1, 1])[
            0
        ]
    if kind == "ip":
        if rng.random() < 0.6:
            return rng.choice([".", ".", "[.]"]).join(
                str(rng.randrange(256)) for _ in range(4)
            )
        groups = [f"{rng.getrandbits(rng.choice([8, 16, 16])):x}" for _ in range(8)]
        return ":".join(
            rng.choice([groups, [*groups[:2], "", *groups[rng.randint(5, 7) :]]])
        )
    if kind == "card":
        template = rng.choice(_CARD_FORMATS)
        while not passes_luhn(
            re.sub(r"\D", "", number := _fill_random_digits(template, rng))
        ):
            pass
        return number
    return _fill_random_digits(rng.choice(_PHONE_FORMATS), rng)


def _generate_non_pii_value(rng: Random) -> str:
    if rng.random() < 0.05:
        return f"{rng.getrandbits(rng.choice([32, 64, 160])):x}"
    if rng.random() < 0.15:
        return rng.choice(
            ["www.{}.com", "https://{}.org/", "@{}", "({})", "{}:"]
        ).format(_random_name(rng))
    return _fill_random_digits(rng.choice(_NON_PII_FORMATS), rng)


def generate_examples(
    text: str, count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield up to ``count`` short labelled examples from one document."""
    rng = Random(seed)
    rule_spans = find_rule_spans(text)
    # Exclude words that may be PII from the context, since they would be left unlabelled.
    words = [
        word
        for word in re.findall(r"\S+\s?", text)
        if not re.search(r"[0-9@]|^.{24}", word)
    ]
    words = words or [_random_name(rng) + " " for _ in range(20)]
    real_spans = [span for span in rule_spans if span.end - span.start < EXAMPLE_CHARS][
        : count // 2
    ]
    for i in range(count):
        word_idx = rng.randrange(len(words))
        line = ""
        spans = []
        # A quarter of the examples are plain text.
        inject_values = i < len(real_spans) or rng.random() < 0.75
        while len(line) < EXAMPLE_CHARS:
            draw = rng.random() if inject_values else 1
            if draw < 0.3:
                kind = rng.choice(KINDS)
                value = generate_pii_value(kind, rng)
                if i < len(real_spans) and not spans:
                    kind = real_spans[i].kind
                    value = text[real_spans[i].start : real_spans[i].end]
                if len(line) + len(value) + 1 < EXAMPLE_CHARS:
                    prefix, suffix = rng.choices(
                        [
                            ("", " "),
                            ("", ", "),
                            ("", ". "),
                            ("", "\n"),
                            ("", "!! "),
                            ("<", "> "),
                            ('"', '" '),
                        ],
                        [12, 2, 2, 1, 1, 1, 1],
                    )[0]
                    spans.append(
                        Span(kind, len(line + prefix), len(line + prefix + value))
                    )
                    line += prefix + value + suffix
            elif draw < 0.42:
                line += _generate_non_pii_value(rng) + " "
            if draw > 0.03:
                word = words[word_idx % len(words)]
                line = line + (word if word[-1].isspace() else word + " ")
                word_idx = word_idx + 1
        yield line[:EXAMPLE_CHARS], spans
