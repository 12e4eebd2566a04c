"""Test PII rules against reference regexes and the model on held-out lines. Data is synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_conflicting_columns
from tests.support import read_pandas
from trialworks.llm import queries
from trialworks.llm.pii.boosting import BoostedTrees, logistic, fit_platt_scaling
from trialworks.llm.pii.examples import (
    LABELLED_SCHEMA,
    generate_labelled_line,
    generate_synthetic_examples,
)
from trialworks.llm.pii.redaction import fit_detector, redact
from trialworks.sources.tables import create_local_dataframe

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"@@..+- (\né_a0٣",
    "1.2",
    "255.",
    "256.",
    "0001.",
    "4111 1111 ",
    "00000000",
    "b.c",
]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in reversed(match[0]) if char in "0123456789"]
            luhn = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def test_rule_findings_match_reference_patterns(detector):
    rng, kinds = random.Random(0), set()
    for _ in range(3000):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25)))
        actual = [
            finding[:3]
            for finding in detector.find(text)
            if finding.probability is None
        ]
        assert actual == list(reference_spans(text)), text
        kinds |= {kind for kind, *_ in actual}
    assert kinds == set(REFERENCE_PATTERNS)


def test_calibrated_trees_recover_noisy_xor_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (6000, 3), np.uint8)
    true_labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    labels = true_labels ^ (rng.random(6000) < 0.1)
    trees = BoostedTrees.fit(
        features[:3000], labels[:3000], n_trees=3, depth=2, rate=0.3
    )
    margins = trees.margins(features[3000:])
    probabilities = logistic(
        np.polyval(fit_platt_scaling(margins, labels[3000:]), margins)
    )
    assert probabilities == pytest.approx(
        np.where(true_labels[3000:], 0.9, 0.1), abs=0.05
    )


def test_detector_has_high_precision_and_recall_on_held_out_lines(detector):
    rng = random.Random(99)
    n_predicted = 0
    n_expected = 0
    n_true_positives = 0
    for _ in range(2000):
        line, spans = generate_labelled_line(rng)
        predicted, expected = (
            {offset for span in span_list for offset in range(span.start, span.end)}
            for span_list in (detector.find(line), spans)
        )
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(expected)
        n_true_positives += len(predicted & expected)
    assert (
        n_true_positives / n_expected > 0.98 and n_true_positives / n_predicted > 0.95
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Ring us, phone: 2025550143, any day", ["2025550143"]),
        ("Your order 2025550143 has left", []),
        (
            "😀\nwrite to zoë [at] example [dot] net today",
            ["zoë [at] example [dot] net"],
        ),
        ("paid with 4000 1234 5678 9011 yesterday", ["4000 1234 5678 9011"]),
        ("tracking 4000 1234 5678 9011 shows nothing", []),
        ("On 2021-11-28 it cost $1234567.89 in build 3f2a1234567890bc", []),
    ],
)
def test_model_uses_format_and_context_when_no_rule_matches(detector, text, expected):
    assert [
        text[finding.start : finding.end] for finding in detector.find(text)
    ] == expected


def test_detection_runs_in_linear_time_on_repetitive_input(detector):
    start_time = time.process_time()
    for text in (
        "a" * 300_000 + "@",
        "1" * 300_000,
        "a@" + "b-" * 150_000,
        "+1" + " " * 300_000,
    ):
        detector.find(text)
    assert time.process_time() - start_time < 20


def test_redact_preserves_edge_case_rows_and_merges_overlapping_spans(spark, detector):
    rows = [*EDGE_CASE_ROWS, (9, "é josé.k@example.org\nat 192.0.2.1.")]
    *edge_cases, pii_row = redact(
        with_conflicting_columns(make_documents(spark, rows)), detector
    ).collect()
    assert [(row.doc_id, row.redacted_text, row.findings) for row in edge_cases] == [
        (doc_id, text, []) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert pii_row.redacted_text == "é [EMAIL]\nat [IP]." and len(pii_row.findings) == 3
    assert redact(make_documents(spark, []), detector).isEmpty()


def test_fit_detector_raises_without_candidates(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_detector(
            create_local_dataframe(
                spark, [(None, None), ("plain words", [])], LABELLED_SCHEMA
            )
        )


def test_pii_query_flags_card_like_numbers_and_ignores_plain_prose(spark, tables):
    findings = (
        queries.pii_findings(spark, tables)
        .toPandas()
        .merge(read_pandas(tables, "documents"))
    )
    for row in findings.itertuples():
        base_spans = [":".join(map(str, span)) for span in reference_spans(row.text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        card_spans = [
            f"card:{m.start()}:{m.end()}"
            for m in re.finditer(r"\b[0-9]{16}\b", row.text)
        ]
        assert set(base_spans + card_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(base_spans + card_spans)
