"""Synthetic labelled training data for use when no annotated corpus is available.

Each line embeds fake PII or hard negatives (non-PII with a similar format) in neutral filler text.
The format placeholders are ``#`` for a digit, ``%`` for a digit from 2 to 9, ``^`` for a hex digit,
``&`` for a number up to 255, ``~`` for a day or month and ``*`` for a name.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trialworks.llm.pii.candidates import CUE_WORDS
from trialworks.llm.pii.rules import Span, extract_digits, passes_luhn
from trialworks.sources.tables import create_local_dataframe

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

PHONE_CUES, PAYMENT_CUES, IDENTITY_CUES, ADDRESS_CUES, OTHER_CUES = CUE_WORDS
NAMES = (
    "anna",
    "li",
    "maría",
    "jürgen",
    "noël",
    "smith",
    "okafor",
    "info",
    "dupont",
    "kim",
)
FILLER_WORDS = (
    "the",
    "is",
    "at",
    "and",
    "please",
    "we",
    "und",
    "der",
    "le",
    "est",
    "el",
    "por",
    "Yes.",
)
CUE_SUFFIXES = ("", ":", " no.", " is")
VALUE_TEMPLATES = ("{}",) * 8 + (
    "{}.",
    "{},",
    "{};",
    "{}!",
    "({})",
    '"{}"',
    "<{}>",
    "**{}**",
    "| {} |",
)


@dataclass(frozen=True)
class FormatFamily:
    """Formats for one PII kind (None for negatives) and the probability of a preceding cue word."""

    kind: str | None
    formats: str
    cues: str = OTHER_CUES
    cue_share: float = 0.3
    checksum_share: float = 0.0


_CARD_FORMATS = "################|#### #### #### ####|####-####-####-####"
FORMAT_FAMILIES = (
    FormatFamily(
        "email",
        "*@*.example|*.*@mx#.example.com|*.##@*.example.org|*+*@*.test",
        ADDRESS_CUES,
    ),
    FormatFamily(
        "email",
        "* [at] example [dot] com|*(at)example.org|*.*[at]*[dot]test",
        ADDRESS_CUES,
    ),
    FormatFamily("ip", "&.&.&.&", ADDRESS_CUES),
    FormatFamily(
        "ip",
        "2001:db8:^^^^:^^^:^^^^:^^:^^^^:^^^^|2001:db8::^^^^:^^|fe80::^^^^",
        ADDRESS_CUES,
    ),
    # Include invalid checksums, since a mistyped card number is still PII.
    FormatFamily("card", _CARD_FORMATS, PAYMENT_CUES, checksum_share=0.5),
    FormatFamily(
        "card",
        f"{_CARD_FORMATS}|37## ###### #####|37#############",
        PAYMENT_CUES,
        checksum_share=1,
    ),
    FormatFamily(
        "phone",
        "+# (###) ###-####|+## ## ########|+## # ## ## ## ##|+###########",
        PHONE_CUES,
    ),
    FormatFamily(
        "phone", "(%##) ###-####|%##-###-####|%##.###.####|0# ## ## ## ##", PHONE_CUES
    ),
    FormatFamily(
        "phone",
        "%#########|%##-####|### ### ###|0### #######|0##/#######",
        PHONE_CUES,
        1,
    ),
    FormatFamily(
        "iban",
        "DE00 #### #### #### #### ##|ES00####################|GB00 BANK #### #### #### ##",
        PAYMENT_CUES,
        checksum_share=1,
    ),
    FormatFamily("national_id", "###-##-####", IDENTITY_CUES),
    FormatFamily("national_id", "#########|### ## ####", IDENTITY_CUES, 1),
    FormatFamily(
        None, f"{_CARD_FORMATS}|#.#.#.#|#.##.#.&|%##-###-####|###-##-####", cue_share=1
    ),
    FormatFamily(
        None, "20##-~-~|~.~.19##|~/~/20##|20##-~-~ ~:##:##|19##-20##|~:##:##|20##~~"
    ),
    FormatFamily(
        None,
        "#######|########|#########|##########|############|1############|#####-####",
    ),
    FormatFamily(
        None, "% ### ###|%#.###.###|%.###.###.###|$%######.##|#.########|##.######|#.##"
    ),
    FormatFamily(
        None,
        "978-#-###-#####-#|978##########|%##.9##.###.###|#.#.#.#.#.#|0.################",
    ),
    FormatFamily(
        None,
        "## ## ## ## ## ## ## ##|# # # # # # # #|19## 19## 20## 20## 20##|### ## # ####",
    ),
    FormatFamily(
        None,
        f"{'^' * 40}|{'^' * 8}-^^^^-^^^^-^^^^-{'^' * 12}|^^:^^:^^:^^:^^:^^|{'#' * 24}",
    ),
    FormatFamily(
        None,
        "^^^e##########a^^|c#############f^^|a################b|AB## #### #### #### ####",
    ),
    FormatFamily(None, "*@#.#.#|*@*|* (at) *|*@##"),
)


def generate_synthetic_examples(
    spark: SparkSession, n_lines: int = 8000, seed: int = 0
) -> DataFrame:
    rng = random.Random(seed)
    return create_local_dataframe(
        spark, (generate_labelled_line(rng) for _ in range(n_lines)), LABELLED_SCHEMA
    )


def generate_labelled_line(rng: random.Random) -> tuple[str, list[Span]]:
    line, spans = "", []
    for family in rng.choices(FORMAT_FAMILIES, k=rng.randint(1, 2)):
        words = rng.choices(FILLER_WORDS, k=rng.randint(0, 6))
        if rng.random() < family.cue_share:
            words.append(rng.choice(family.cues.split()) + rng.choice(CUE_SUFFIXES))
        value = _generate_value(family, rng)
        template = rng.choice(VALUE_TEMPLATES)
        line += "".join(f"{word} " for word in words)
        if family.kind:
            start = len(line) + template.index("{")
            spans.append(Span(family.kind, start, start + len(value)))
        line += template.format(value) + " "
    return line + " ".join(rng.choices(FILLER_WORDS, k=rng.randint(0, 3))), spans


def _generate_value(family: FormatFamily, rng: random.Random) -> str:
    placeholders = {
        "#": "0123456789",
        "%": "23456789",
        "^": "0123456789abcdef",
        "&": range(256),
        "~": ("01", "03", "04", "07", "09", "10", "12"),
        "*": NAMES,
    }
    pattern = rng.choice(family.formats.split("|"))
    value = re.sub(
        "[#%^&~*]", lambda match: str(rng.choice(placeholders[match[0]])), pattern
    )
    if rng.random() >= family.checksum_share:
        return value
    if family.kind == "iban":
        digits = "".join(
            str(int(char, 36)) for char in value[4:].replace(" ", "") + value[:4]
        )
        return f"{value[:2]}{98 - int(digits) % 97:02}{value[4:]}"
    candidates = (value[:-1] + digit for digit in placeholders["#"])
    return next(card for card in candidates if passes_luhn(extract_digits(card)))
