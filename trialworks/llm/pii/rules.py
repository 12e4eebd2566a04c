"""Rule-based detection of PII spans by format alone, independent of the model."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "iban", "national_id")


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _is_email(value: str) -> bool:
    return "@" in value


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card(value: str) -> bool:
    return 16 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15


_DOMAIN_LABEL = "[A-Za-z0-9-]++"

# The email and IP patterns also consume incomplete matches, which their validators then reject.
# This avoids retrying from every character, which would take quadratic time and find nothing new.
_RULES = {
    "email": (
        re.compile(rf"[A-Za-z0-9._%+-]++(?:@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})+)?"),
        _is_email,
    ),
    "ip": (re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def find_rule_spans(line: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches per kind, skipping those that fail validation."""
    for kind, (pattern, is_valid) in _RULES.items():
        for match in pattern.finditer(line):
            if is_valid(match[0]):
                yield Span(kind, *match.span())
