"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns match normalised text: lower case, with the American spelling of "license" and each run of
non-alphanumeric characters replaced by one space. Licences are named by their SPDX identifiers.
Both tables are ordered, and earlier entries take precedence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

# Ordered from most to least restrictive.
LICENCE_CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)

# Used as a prefilter: every known sentence contains one of these stems.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "warrant",
    "liab",
    "redistribut",
    "permission",
    "domain",
    "commons",
    "advertis",
    "under",
    "terms",
)

# Identifier for a sentence that grants or restricts rights in unrecognised wording.
UNKNOWN = "UNKNOWN"


class SentencePattern(NamedTuple):
    identifier: str
    pattern: str


class LicenceRule(NamedTuple):
    """Maps consecutive sentence identifiers to a licence. A ``?`` suffix marks one as optional."""

    licence: str
    terms: str
    sentences: str


# Versions and name pattern for each GNU licence.
_GNU_LICENCES = {
    "AGPL": (("3.0",), "affero general public license|agpl"),
    "LGPL": (("3.0", "2.1", "2.0"), "(?:lesser|library) general public license|lgpl"),
    "GPL": (("3.0", "2.0"), "general public license|gpl"),
    "GFDL": (("1.3", "1.2"), "free documentation license|gfdl"),
}

# Creative Commons licences with their categories, and the name pattern for each element.
_CC_LICENCES = {
    "BY-NC-ND": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")
_CC_ELEMENTS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv[a-z]*",
    "SA": "sa|share ?alike",
}

# Category and name pattern for other licences that a single sentence can grant.
_OTHER_LICENCES = {
    "MPL-2.0": ("copyleft", "(?:mozilla public license|mpl) (?:version |v ?)?2"),
    "EPL-2.0": ("copyleft", "(?:eclipse public license|epl) (?:version |v ?)?2"),
    "Apache-2.0": (
        "permissive",
        "apache (?:software )?(?:license )?(?:version |v ?)?2",
    ),
    "BSD-3-Clause": (
        "permissive",
        "bsd 3 clause|(?:3 clause|new|revised|modified) bsd",
    ),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "CC0-1.0": ("public_domain", "cc0|creative commons zero"),
    "Unlicense": ("public_domain", "unlicense"),
}

_GRANT_VERBS = "(?:licensed|released|distributed|available|published|provided|modify (?:it|this \\w+))"
_GRANT_PATTERN = (
    f"(?:{_GRANT_VERBS} under|subject to the terms of|license identifier|^license)"
)
_ARTICLES = "(?: the terms(?: and conditions)? of)?(?: the| an?)?"


def _iter_licence_patterns() -> Iterator[tuple[str, str, str]]:
    """Yield (licence, category, name pattern) tuples, with more specific patterns first."""
    for family, (versions, aliases) in _GNU_LICENCES.items():
        pattern = f"(?:gnu )?(?:{aliases})"
        for version in versions:
            version_pattern = version.replace(".0", "(?: 0)?").replace(".", " ")
            full_pattern = f"{pattern}(?:.{{0,80}}? version | ?v ?| ){version_pattern}"
            yield f"{family}-{version}-or-later", "copyleft", f"{full_pattern} (?:.{{0,50}} )?later"
            yield f"{family}-{version}-only", "copyleft", full_pattern
        yield family, "copyleft", pattern
    for code, category in _CC_LICENCES.items():
        elements = " ".join(
            f"(?:{_CC_ELEMENTS[element]})" for element in code.split("-")
        )
        pattern = f"(?:cc|creative commons) {elements}"
        for version in _CC_VERSIONS:
            yield f"CC-{code}-{version}", category, f"{pattern} (?:license )?{version.replace('.', ' ')}"
        yield f"CC-{code}", category, pattern
    for licence, (category, pattern) in _OTHER_LICENCES.items():
        yield licence, category, pattern


# Key phrases that identify each sentence in the full MIT, ISC, BSD and Unlicense texts, in standard
# notices, and in sentences that grant a licence by name.
SENTENCE_PATTERNS = (
    SentencePattern(
        "DENIAL",
        f"(?:not|never|no longer|[a-z]+n t) (?:be |been )?{_GRANT_VERBS} under",
    ),
    SentencePattern(
        "MIT_GRANT",
        "permission is hereby granted free of charge to any person obtaining",
    ),
    SentencePattern(
        "MIT_NOTICE",
        "copyright notice and this permission notice .{0,40}shall be included",
    ),
    SentencePattern(
        "ISC_GRANT", "permission to use copy modify .{0,60}with or without fee"
    ),
    SentencePattern("BSD_GRANT", "redistribution and use in source and binary forms"),
    SentencePattern("BSD_SOURCE", "redistributions of source code must retain"),
    SentencePattern("BSD_BINARY", "redistributions in binary form must reproduce"),
    SentencePattern("BSD_ADVERTISING", "all advertising materials mentioning features"),
    SentencePattern(
        "BSD_ENDORSEMENT", "be used to endorse or promote products .{0,80}permission"
    ),
    SentencePattern(
        "UNLICENSE_GRANT",
        "free and unencumbered software released into the public domain",
    ),
    *(
        SentencePattern(
            f"UNDER_{licence}", f"{_GRANT_PATTERN}{_ARTICLES} (?:{pattern})"
        )
        for licence, _, pattern in _iter_licence_patterns()
    ),
    SentencePattern(
        "DEDICATION",
        "(?:released|dedicated|placed|work is) (?:in|to)+ the public domain",
    ),
    SentencePattern(
        "NO_WARRANTY", "as is .{0,60}warrant(?:y|ies)|without any warranty"
    ),
    SentencePattern("NO_LIABILITY", "in no event shall .{0,120}be liable"),
    SentencePattern(
        "SEE_LICENCE", "(?:(?:obtain|received) a copy of|see) the .{0,40}license"
    ),
    SentencePattern("RESERVED", "all rights reserved"),
    SentencePattern("COPYRIGHT", "copyright (?:c )?[0-9]{4}"),
    SentencePattern(
        UNKNOWN,
        "licensed under|license identifier|terms of .{0,40}license|redistributions?",
    ),
)

_BSD = "BSD_GRANT BSD_SOURCE BSD_BINARY"
_DISCLAIMER = "NO_WARRANTY? NO_LIABILITY?"

# A rule consumes the sentences it matches, so the longer of two overlapping rules must come first.
LICENCE_RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD} BSD_ADVERTISING BSD_ENDORSEMENT {_DISCLAIMER}",
    ),
    LicenceRule("BSD-3-Clause", "permissive", f"{_BSD} BSD_ENDORSEMENT {_DISCLAIMER}"),
    LicenceRule("BSD-2-Clause", "permissive", f"{_BSD} {_DISCLAIMER}"),
    LicenceRule("MIT", "permissive", f"MIT_GRANT MIT_NOTICE {_DISCLAIMER}"),
    LicenceRule("MIT-0", "permissive", "MIT_GRANT NO_WARRANTY NO_LIABILITY?"),
    LicenceRule("ISC", "permissive", f"ISC_GRANT {_DISCLAIMER}"),
    LicenceRule("Unlicense", "public_domain", "UNLICENSE_GRANT"),
    *(
        LicenceRule(licence, category, f"UNDER_{licence}")
        for licence, category, _ in _iter_licence_patterns()
    ),
    LicenceRule("LicenseRef-Public-Domain", "public_domain", "DEDICATION"),
    LicenceRule("LicenseRef-All-Rights-Reserved", "proprietary", "RESERVED"),
)

# Notices often say "all rights reserved" just before a grant, so every rule consumes this prefix.
PREAMBLE = "RESERVED? COPYRIGHT?"
