"""Candidate span generation and feature extraction for PII detection.

Candidates may overlap: a run of digit groups yields every contiguous span that could be a numeric
PII kind, and the model classifies them. Spans never cross line boundaries.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator

from trialworks.llm.pii.rules import KINDS, Span, extract_digits, passes_luhn

CONTEXT_CHARS = 32

# Context keywords that precede phone numbers, payment numbers, national IDs, addresses and
# non-PII numbers, respectively. Covers English, German, French and Spanish.
CUE_WORDS = (
    "phone tel telephone call mobile cell fax telefon handy téléphone appelez teléfono móvil",
    "card visa mastercard amex credit debit account iban karte konto carte compte tarjeta cuenta",
    "ssn social security taxpayer",
    "ip host server client address mail email contact adresse kontakt dirección correo",
    "order invoice tracking serial isbn sku ref ticket version build release section timestamp"
    " total bestellung rechnung commande facture pedido factura",
)

# Inclusive (min, max) digit counts for each kind of number.
DIGIT_COUNT_RANGES = {"phone": (7, 15), "card": (13, 19), "national_id": (9, 9)}

_CUE_WORD_SETS = [frozenset(words.split()) for words in CUE_WORDS]
_PUNCTUATION_CHARS = " -./():+@"
_MAX_GROUPS = 7

_TRIGGER = re.compile(r"[0-9@\[(]")
_DIGIT_GROUP = re.compile(r"[+(]?[0-9]++")
_GROUP_SEPARATOR = re.compile(r"\)?[ ./-]?")
_WORD = re.compile(r"\w+")
_NUMBER_CONTINUATION = re.compile(r"[ ./:,()-]{1,2}[0-9]")
_PATTERNS = {
    "email": re.compile(
        r"(?<![\w.%+-])[\w.%+-]++(?:@| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*",
        re.IGNORECASE,
    ),
    "ip": re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
}


def find_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line that could contain a rule match or a candidate."""
    end = 0
    while match := _TRIGGER.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, text[start:end]


def generate_candidates(line: str) -> Iterator[Span]:
    for kind, pattern in _PATTERNS.items():
        yield from (Span(kind, *match.span()) for match in pattern.finditer(line))
    run: list[re.Match] = []
    for group in _DIGIT_GROUP.finditer(line):
        continues_run = run and _GROUP_SEPARATOR.fullmatch(
            line, run[-1].end(), group.start()
        )
        run = [*run[1 - _MAX_GROUPS :], group] if continues_run else [group]
        for first_group in run:
            value = line[first_group.start() : group.end()]
            start = first_group.start() + (value[0] == "(" and ")" not in value)
            n_digits = len(extract_digits(value))
            kinds = [
                kind
                for kind, (low, high) in DIGIT_COUNT_RANGES.items()
                if low <= n_digits <= high
            ]
            if value.count(".") == 3 == group.end() - start - n_digits:
                kinds.append("ip")
            yield from (Span(kind, start, group.end()) for kind in kinds)


def features(line: str, span: Span) -> bytes:
    """Encode the span's format features followed by its context features, one byte each."""
    value = line[span.start : span.end]
    before = line[max(0, span.start - CONTEXT_CHARS) : span.start]
    after = line[span.end : span.end + CONTEXT_CHARS]
    digits = extract_digits(value)
    group_sizes = [len(word) for word in _WORD.findall(value)] or [0]
    words_before = _WORD.findall(before.lower())[-3:]
    format_features = [
        *(span.kind == kind for kind in KINDS),
        _is_well_formed(span.kind, value, digits),
        *(len(value), len(digits), len(set(digits)), int(digits[:2] or 0)),
        *(
            len(group_sizes),
            min(group_sizes),
            max(group_sizes),
            group_sizes[0],
            group_sizes[len(group_sizes) // 2],
            group_sizes[-1],
        ),
        *map(value.count, _PUNCTUATION_CHARS),
        value[0] == "+",
    ]
    context_features = [
        *(
            _attachment_level(before[::-1]),
            _attachment_level(after),
            before.endswith(tuple("$€£#")),
        ),
        *(not cues.isdisjoint(words_before) for cues in _CUE_WORD_SETS),
        *(len(extract_digits(before)), len(extract_digits(after))),
    ]
    return bytes(min(255, feature) for feature in format_features + context_features)


def _attachment_level(context: str) -> int:
    """Classify a span boundary from the adjacent ``context``, read outward from the span.

    Returns 3 for a directly adjacent alphanumeric character, 2 for digits joined by punctuation,
    1 for digits whose separator includes a space, and 0 otherwise.
    """
    if context[:1].isalnum():
        return 3
    if _NUMBER_CONTINUATION.match(context):
        return 1 if " " in context[:2] else 2
    return 0


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    if kind == "card":
        return passes_luhn(digits)
    if kind == "iban":
        compact = value.replace(" ", "")
        return (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        )
    if kind == "email":
        return bool(re.search(r"(?:\.|dot[\])] ?)[^\W\d]{2,}$", value, re.IGNORECASE))
    try:
        return kind == "ip" and bool(ipaddress.ip_address(value))
    except ValueError:
        return False
