"""Detect and redact PII using fixed rules and boosted trees over high-recall candidate spans.

Rule matches are always redacted. The trees score the other candidates on format and context
features. Their margins are calibrated on held-out texts, and each PII kind has its own threshold.
Detection and redaction run in a single pass over the texts, without a shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, inline, xxhash64

from trialworks.llm.pii.boosting import (
    BoostedTrees,
    find_best_threshold,
    logistic,
    fit_platt_scaling,
)
from trialworks.llm.pii.candidates import (
    features,
    generate_candidates,
    find_candidate_lines,
)
from trialworks.llm.pii.rules import KINDS, Span, find_rule_spans
from trialworks.llm.rows import with_struct_fields
from trialworks.llm.words import iter_text_chunks, to_utf8_bytes

_CANDIDATE_TYPE = "struct<kind: string, features: binary, is_personal: boolean>"
_FINDING_TYPE = "struct<kind: string, start: long, end: long, probability: double>"
_CANDIDATES_PER_BLOCK = 4096


class Finding(NamedTuple):
    """A span to redact. ``probability`` is None for rule matches."""

    kind: str
    start: int
    end: int
    probability: float | None = None


@dataclass(frozen=True)
class DetectorSettings:
    """Training settings for the PII detector.

    ``max_candidates`` caps the labelled sample size. ``miss_cost`` is the cost of a false negative
    relative to a false positive.
    """

    max_candidates: int = 30_000
    held_out_percent: int = 25
    n_trees: int = 40
    depth: int = 6
    learning_rate: float = 0.4
    miss_cost: float = 2.0


@dataclass(frozen=True)
class Detector:
    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, feature_rows: Sequence[bytes]) -> np.ndarray:
        return logistic(
            np.polyval(
                self.calibration, self.trees.margins(_to_feature_matrix(feature_rows))
            )
        )

    def find(self, text: str) -> list[Finding]:
        """Return the PII findings in ``text``, sorted by kind and then by start offset.

        When candidates that meet their threshold overlap, the most probable one is kept.
        """
        lines = list(find_candidate_lines(text))
        if not lines:
            return []
        findings = [
            _shift_span(span, offset)
            for offset, line in lines
            for span in find_rule_spans(line)
        ]
        candidates = (
            (offset, line, span)
            for offset, line in lines
            for span in generate_candidates(line)
        )
        accepted = []
        for batch in itertools.batched(candidates, _CANDIDATES_PER_BLOCK):
            probabilities = self.probabilities(
                [features(line, span) for _, line, span in batch]
            )
            for (offset, _, span), probability in zip(
                batch, probabilities.tolist(), strict=True
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted.append(
                        _shift_span(span, offset)._replace(probability=probability)
                    )

        rule_mask, model_mask = np.zeros((2, len(text)), bool)
        for finding in findings:
            rule_mask[finding.start : finding.end] = True
        for finding in sorted(
            accepted, key=lambda f: (-f.probability, f.start - f.end)
        ):
            char_range = slice(finding.start, finding.end)
            if not model_mask[char_range].any():
                model_mask[char_range] = True
                if not rule_mask[char_range].all():
                    findings.append(finding)
        return sorted(findings, key=lambda f: (KINDS.index(f.kind), f.start, f.end))


def fit_detector(
    labelled: DataFrame, settings: DetectorSettings = DetectorSettings()
) -> Detector:
    """Train a detector on rows of ``text`` and ground-truth ``spans`` (kind, start, end).

    Candidate generation and feature extraction run in Spark; the trees are fitted on a bounded
    sample on the driver. Null texts and spans are treated as empty. Raises ``ValueError`` if there
    are too few candidates for training and calibration.
    """

    @arrow_udf(f"array<{_CANDIDATE_TYPE}>")
    def extract_candidates(texts: pa.Array, spans: pa.Array) -> pa.Array:
        fields = {
            "kind": pa.string(),
            "features": pa.binary(),
            "is_personal": pa.bool_(),
        }
        candidates_per_text = map(
            _extract_labelled_candidates, texts.to_pylist(), spans.to_pylist()
        )
        return pa.array(list(candidates_per_text), pa.list_(pa.struct(fields)))

    candidates = labelled.select(
        xxhash64("text").alias("lot"), inline(extract_candidates("text", "spans"))
    )
    sample = (
        candidates.orderBy(candidates.columns).limit(settings.max_candidates).toArrow()
    )
    is_held_out = sample["lot"].to_numpy() % 100 < settings.held_out_percent
    if is_held_out.all() or not is_held_out.any():
        raise ValueError("too few labelled candidates to train and calibrate on")
    feature_matrix, labels = (
        _to_feature_matrix(sample["features"].to_pylist()),
        sample["is_personal"].to_numpy(),
    )
    hyperparams = (settings.n_trees, settings.depth, settings.learning_rate)
    trees = BoostedTrees.fit(
        feature_matrix[~is_held_out], labels[~is_held_out], *hyperparams
    )

    margins, labels = trees.margins(feature_matrix[is_held_out]), labels[is_held_out]
    calibration = fit_platt_scaling(margins, labels)
    kinds = sample["kind"].to_numpy()[is_held_out]
    probabilities = logistic(np.polyval(calibration, margins))
    thresholds = {
        kind: find_best_threshold(
            probabilities[kinds == kind], labels[kinds == kind], settings.miss_cost
        )
        for kind in KINDS
    }
    return Detector(trees, calibration, thresholds)


def redact(documents: DataFrame, detector: Detector) -> DataFrame:
    """Scan each full ``text``, adding ``findings`` and ``redacted_text`` (PII replaced by tags).

    A null text has no findings and stays null. Rows are processed independently, so duplicates are
    preserved. Overlapping findings are replaced by a single tag, taken from the first finding.
    """

    @arrow_udf(f"findings array<{_FINDING_TYPE}>, redacted_text string")
    def detect_and_redact(texts: pa.Array) -> pa.Array:
        findings, redacted = [], []
        for _, chunk in iter_text_chunks(texts):
            for text in (encoded.decode(errors="replace") for encoded in chunk):
                findings.append(detector.find(text))
                redacted.append(
                    _redact_text(text, findings[-1]) if findings[-1] else None
                )
        types = [pa.string(), pa.int64(), pa.int64(), pa.float64()]
        findings_array = pa.array(
            findings, pa.list_(pa.struct(zip(Finding._fields, types, strict=True)))
        )
        columns = {
            "findings": findings_array,
            "redacted_text": pa.array(redacted, pa.string()),
        }
        return pa.record_batch(columns).to_struct_array()

    with_findings = with_struct_fields(
        documents, detect_and_redact(to_utf8_bytes("text"))
    )
    return with_findings.withColumn("redacted_text", coalesce("redacted_text", "text"))


def _extract_labelled_candidates(
    text: str | None, spans: list[dict] | None
) -> list[tuple]:
    ground_truth = {
        Span(span["kind"], span["start"], span["end"]) for span in spans or [] if span
    }
    return [
        (span.kind, features(line, span), _shift_span(span, offset)[:3] in ground_truth)
        for offset, line in find_candidate_lines(text or "")
        for span in generate_candidates(line)
    ]


def _redact_text(text: str, findings: Sequence[Finding]) -> str:
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda f: f.start):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def _shift_span(span: Span, offset: int) -> Finding:
    return Finding(span.kind, span.start + offset, span.end + offset)


def _to_feature_matrix(feature_rows: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(feature_rows), np.uint8).reshape(
        len(feature_rows), -1
    )
