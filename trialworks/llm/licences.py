"""Sentence-based licence detection (German, Manabe and Inoue, 2010) in Spark SQL.

Each text is split into sentences, which are normalised and mapped to the identifiers of known
licence sentences. Sentences without legal content are dropped. Ordered rules then match sequences
of identifiers, so detection ignores line wrapping, comment markers, case and punctuation but is
sensitive to missing or extra clauses. The scan is a single pass with no shuffle, and only texts
that contain a legal keyword are split.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower, struct

from trialworks.functions.sql import array, literal
from trialworks.llm.licence_rules import (
    LEGAL_STEMS,
    PREAMBLE,
    LICENCE_RULES,
    SENTENCE_PATTERNS,
    LICENCE_CATEGORIES,
    UNKNOWN,
    LicenceRule,
    SentencePattern,
)

# A sentence ends at terminal punctuation (except the "v." before a version), a line-ending colon or
# a line with no letters or digits. A bare newline may be wrapping, so it only splits at SPDX tags.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|:\r?\n|\n[^\p{L}\p{N}\n]*+\n"
_TAG_LINE = "spdx-license-identifier.*"

# (pattern, replacement) pairs applied in order to normalise a lower-case sentence.
_NORMALISATION_RULES = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"(?<=[0-9])\+", " or later"),
    (r"[^\p{L}\p{N}]+", " "),
)


def scan_licences(
    documents: DataFrame,
    sentence_patterns: Sequence[SentencePattern] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = LICENCE_RULES,
    stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Detect licences in each document's full ``text`` and add the results as columns.

    ``sentence_ids`` lists the legal sentences in text order, ``licences`` lists the matches in rule
    order, and ``terms`` is the most restrictive matched category. If no rule matches, ``terms`` is
    ``unknown`` when a grant has unrecognised wording and ``none`` otherwise, including for null
    and empty texts. Each sentence grants at most one licence. Duplicate rows are preserved.
    """
    punctuated_sql = f"regexp_replace(lowered, {literal(_TAG_LINE)}, '. $0. ')"
    sentences_sql = f"split({punctuated_sql}, {literal(_SENTENCE_END)})"
    candidates_sql = (
        f"filter({sentences_sql}, sentence -> {_contains_any_sql('sentence', stems)})"
    )
    normalised_sql = f"transform({candidates_sql}, sentence -> {_normalise_sentence_sql('sentence')})"
    nullable_ids_sql = f"transform({normalised_sql}, sentence -> {_sentence_id_sql('sentence', sentence_patterns)})"
    sentence_ids_sql = f"if({_contains_any_sql('lowered', stems)}, array_compact({nullable_ids_sql}), array())"
    fallback_sql = f"if(array_contains(sentence_ids, '{UNKNOWN}'), 'unknown', 'none')"
    scanned_df = (
        documents.select(struct("*").alias("document"), lower("text").alias("lowered"))
        .selectExpr("document", f"{sentence_ids_sql} AS sentence_ids")
        .selectExpr(
            "*",
            f"if(size(sentence_ids) > 0, {_match_rules_sql(rules)}, array()) AS matches",
        )
    )
    strictest_sql = (
        f"get({array(map(literal, LICENCE_CATEGORIES))}, array_min(matches.terms))"
    )
    document = (
        col("document")
        .withField("licences", col("matches.licence"))
        .withField("terms", expr(f"nvl({strictest_sql}, {fallback_sql})"))
        .withField("sentence_ids", col("sentence_ids"))
    )
    return scanned_df.select(document.alias("document")).select("document.*")


def _contains_any_sql(text: str, stems: Sequence[str]) -> str:
    return " OR ".join(f"contains({text}, {literal(stem)})" for stem in stems)


def _normalise_sentence_sql(sentence: str) -> str:
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = (
            f"regexp_replace({sentence}, {literal(pattern)}, {literal(replacement)})"
        )
    return f"trim({sentence})"


def _sentence_id_sql(
    sentence: str, sentence_patterns: Sequence[SentencePattern]
) -> str:
    whole_word_patterns = [
        (literal(rf"\b(?:{pattern})\b"), literal(identifier))
        for identifier, pattern in sentence_patterns
    ]
    cases = [
        f"WHEN {sentence} RLIKE {pattern} THEN {identifier}"
        for pattern, identifier in whole_word_patterns
    ]
    return f"CASE {' '.join(cases)} END"


def _match_rules_sql(rules: Sequence[LicenceRule]) -> str:
    """Build SQL that applies rules in order to the concatenated sentence IDs, consuming matches."""
    rules_sql = array(
        f"struct({literal(rule.licence)} AS licence, {LICENCE_CATEGORIES.index(rule.terms)} AS terms,"
        f" {literal(_build_sequence_pattern(f'{PREAMBLE} {rule.sentences}'))} AS pattern)"
        for rule in rules
    )
    return f"""aggregate(
        {rules_sql},
        struct(
            concat('<', array_join(sentence_ids, '><'), '>') AS rest,
            CAST(array() AS array<struct<licence: string, terms: int, pattern: string>>) AS found),
        (state, rule) -> if(
            state.rest RLIKE rule.pattern,
            struct(
                regexp_replace(state.rest, rule.pattern, '-') AS rest,
                array_append(state.found, rule) AS found),
            state),
        state -> state.found)"""


def _build_sequence_pattern(sequence: str) -> str:
    tokens = (token.partition("?") for token in sequence.split())
    return "".join(
        f"(?:<{re.escape(identifier)}>){quantifier}"
        for identifier, quantifier, _ in tokens
    )
