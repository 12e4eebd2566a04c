"""Quality rules: reject documents that are short, repetitive or perplexity outliers.

Under an n-gram model, garbled text has high perplexity, while menus and lists have low perplexity.
Typical values vary by language, so each language has its own band of accepted perplexities. Scoring
is leave-one-out: each word is predicted with one occurrence of its n-gram removed from the counts,
so that a text does not bias its own score. The word model and the pattern model each have a band,
and a document must fall within both.

Documents require ``doc_id``, ``text`` and ``lang``. Rows are evaluated independently, so null and
duplicate ids are preserved. A null or blank text has no words and a null perplexity, and fails the
base rules. Null languages are grouped as one language. Empty input gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    log,
    percentile,
    struct,
    when,
)
from pyspark.sql.types import StructType

from trialworks.llm.counting import language_index
from trialworks.llm.kneser_ney import KneserNeyModel, NgramSettings, fit_kneser_ney
from trialworks.llm.pooling import ROWS, Block, factorize_keys
from trialworks.llm.shards import LookupFn, with_lookup_fields
from trialworks.llm.words import WHITE_SPACE, HashedWords, Words, mix, to_utf8_bytes
from trialworks.sources.tables import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 3
CLUSTER_SHINGLE_WORDS = 5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PERPLEXITY_COLUMNS = ("perplexity", "pattern_perplexity")
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in PERPLEXITY_COLUMNS),
    ]
    + ["family long"]
)
_SCORES = "perplexities"

# Whitespace and UTF-8 continuation bytes.
_NON_WORD_CHAR_START_BYTES = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the width of the perplexity bands.

    On a log scale, a band extends ``fence`` interquartile ranges beyond its language's quartiles,
    so a clean corpus loses almost no documents. It always spans at least a factor of
    ``min_band_ratio`` on either side of the median, since a small sample's IQR can be near zero.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_band_ratio: float = 4.0
    ngrams: NgramSettings = NgramSettings()


@dataclass(frozen=True)
class QualityFilter:
    """A fitted filter. ``bands`` holds the bounds of each perplexity metric by language index."""

    rules: QualityRules
    model: KneserNeyModel
    bands: dict[str, dict[int, tuple[float, float]]]

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add quality metrics and ``kept`` to any documents, scored as if in the training corpus."""
        return self.with_verdict(
            with_quality_metrics(documents, self.model, self.rules)
        )

    def with_verdict(self, metrics_df: DataFrame) -> DataFrame:
        """Add the perplexity bounds and ``kept``. Languages without bands use only the base rules."""
        language_ids = range(len(self.model.languages) + 1)
        language = language_index(self.model.languages)
        passes = ~col("base_failed")
        columns = {}
        for name, bands in self.bands.items():
            bounds = zip(
                *(bands.get(i, (None, None)) for i in language_ids), strict=True
            )
            low, high = (
                get(lit([*values]).cast("array<double>"), language) for values in bounds
            )
            passes &= coalesce(col(name).between(low, high), lit(True))
            columns |= {f"min_{name}": low, f"max_{name}": high}
        return metrics_df.withColumns({"kept": passes, **columns})


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> tuple[QualityFilter, DataFrame]:
    """Fit a filter on all documents. Return it with their metrics and ``kept`` flags (no text)."""
    model, metrics_df = _fit_and_compute_metrics(
        documents, rules, col("doc_id"), with_text=False
    )
    metrics_df = materialize(metrics_df)
    quality_filter = QualityFilter(
        rules, model, _fit_perplexity_bands(metrics_df, model, rules)
    )
    return quality_filter, quality_filter.with_verdict(metrics_df)


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the quality rules, unchanged."""
    metadata = struct("*").withField("text", isnotnull("text")).alias("document")
    model, metrics_df = _fit_and_compute_metrics(
        documents, rules, metadata, with_text=True
    )
    bands = _fit_perplexity_bands(
        materialize(metrics_df.drop("text", "document")), model, rules
    )
    flagged_df = QualityFilter(rules, model, bands).with_verdict(metrics_df)
    text = when(col("document.text"), col("text").cast("string"))
    restored_document = col("document").withField("text", text).alias("document")
    return flagged_df.filter("kept").select(restored_document).select("document.*")


def with_quality_metrics(
    documents: DataFrame, model: KneserNeyModel, rules: QualityRules
) -> DataFrame:
    """Add ``PERPLEXITY_COLUMNS``, ``base_failed``, the near-duplicate key ``family``, and counts.

    The counts are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the
    words covered by trigrams that occur more than once in the text.
    """
    scorer = model.scorer
    language = language_index(model.languages)

    def get_lookup_keys(batch: pa.RecordBatch) -> np.ndarray:
        return scorer.keys(
            Words.of(batch["text"].to_pylist()), batch["language"].to_numpy()
        )

    def compute_metrics(batch: pa.RecordBatch, lookup: LookupFn) -> pa.StructArray:
        texts = batch["text"].to_pylist()
        languages = batch["language"].to_numpy()
        words = Words.of(texts)
        perplexities = _compute_perplexities(
            words, scorer.log_probabilities(words, languages, lookup)
        )
        text_metrics = pa.record_batch(_compute_text_metrics(texts, words))
        return _with_perplexities(text_metrics, perplexities).to_struct_array()

    metrics_df = with_lookup_fields(
        documents,
        model.table,
        get_lookup_keys,
        compute_metrics,
        _METRICS_SCHEMA,
        language=language,
    )
    return _with_base_rules(metrics_df, rules)


def _fit_and_compute_metrics(
    documents: DataFrame,
    rules: QualityRules,
    passthrough_column: Column,
    with_text: bool,
) -> tuple[KneserNeyModel, DataFrame]:
    """Fit a model and compute the same metrics as ``with_quality_metrics`` on its training data.

    The output has the binary ``text`` (if requested), ``passthrough_column``, ``lang`` and then the
    metrics. Fitting already stores each n-gram's values with its texts, so no lookup is needed.
    """
    columns = [passthrough_column, col("lang")]
    text_columns = [to_utf8_bytes("text").alias("text")] if with_text else []
    passthrough_schema = documents.select(*text_columns, *columns).schema

    def project_rows(batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
        passthrough = {name: batch[name] for name in passthrough_schema.names}
        return pa.record_batch(
            passthrough | _compute_text_metrics(batch["text"].to_pylist(), words)
        )

    model = fit_kneser_ney(documents, rules.ngrams, columns, project_rows)
    scorer = model.scorer

    def score_block(block: Block) -> np.ndarray:
        return _compute_perplexities(
            block.words, scorer.log_probabilities_in(block)
        ).view(np.uint64)

    def read_metrics(block: Block) -> pa.RecordBatch:
        perplexities = np.array(block.note(_SCORES), np.uint64).view(np.float64)
        return _with_perplexities(block.rows(), perplexities)

    scored_corpus = model.corpus.with_note(_SCORES, score_block, scorer.topics())
    schema = StructType([*passthrough_schema, *StructType.fromDDL(_METRICS_SCHEMA)])
    return model, _with_base_rules(
        scored_corpus.map(read_metrics, schema, [ROWS, _SCORES]), rules
    )


def _with_base_rules(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    is_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    failed = expr(f"n_words < {rules.min_words} OR {is_repetitive}")
    return metrics_df.withColumn("base_failed", failed)


def _fit_perplexity_bands(
    metrics_df: DataFrame, model: KneserNeyModel, rules: QualityRules
) -> dict[str, dict[int, tuple[float, float]]]:
    return {
        name: _fit_bands_for_metric(name, metrics_df, model, rules)
        for name in PERPLEXITY_COLUMNS
    }


def _fit_bands_for_metric(
    metric: str, metrics_df: DataFrame, model: KneserNeyModel, rules: QualityRules
) -> dict[int, tuple[float, float]]:
    """Fit per-language bounds from a histogram (1% bins) of documents that pass the base rules.

    Each near-duplicate cluster counts once, so that copies of one text can't skew the distribution.
    """
    histogram = (
        metrics_df.filter("NOT base_failed AND n_words > 0")
        .groupBy(language_index(model.languages).alias("language"), "family")
        .agg(F.round(log(F.max(metric)), 2).alias("level"))
        .groupBy("language", "level")
        .count()
    )
    quartiles = histogram.groupBy("language").agg(
        percentile("level", [0.25, 0.5, 0.75], col("count"))
    )
    bands = {}
    for language, (q1, median, q3) in quartiles.collect():
        margin = rules.fence * (q3 - q1)
        min_margin = math.log(rules.min_band_ratio)
        low = min(q1 - margin, median - min_margin)
        high = max(q3 + margin, median + min_margin)
        bands[language] = (math.exp(low), math.exp(high))
    return bands


def _compute_text_metrics(texts: Sequence[bytes], words: Words) -> dict[str, pa.Array]:
    """Compute the metrics that don't require a language model."""
    columns = [
        words.counts,
        [len(text.translate(None, _NON_WORD_CHAR_START_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
        _compute_cluster_keys(words),
    ]
    return dict(zip([*COUNT_COLUMNS, "family"], map(pa.array, columns), strict=True))


def _compute_perplexities(
    words: HashedWords, log_probabilities: Sequence[np.ndarray]
) -> np.ndarray:
    log_likelihoods = np.stack(
        [words.sum_per_text(per_word) for per_word in log_probabilities]
    )
    return np.exp(-log_likelihoods / np.maximum(words.counts, 1))


def _with_perplexities(
    batch: pa.RecordBatch, perplexities: np.ndarray
) -> pa.RecordBatch:
    """Insert the perplexity columns before ``family``, which must be the last column."""
    is_blank = batch["n_words"].to_numpy() == 0
    *columns, cluster_keys = batch.columns
    columns += [pa.array(perplexity, mask=is_blank) for perplexity in perplexities]
    return pa.record_batch(
        [*columns, cluster_keys],
        [*batch.schema.names[:-1], *PERPLEXITY_COLUMNS, "family"],
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes = words.windows(REPEAT_WINDOW_WORDS)
    hashes ^= mix(words.text_of[starts])
    _, inverse = factorize_keys(hashes)
    repeated_starts = starts[np.bincount(inverse)[inverse] > 1]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_repeated[repeated_starts + offset] = True
    return np.bincount(words.text_of[is_repeated], minlength=len(words.counts))


def _compute_cluster_keys(words: Words) -> np.ndarray:
    """Combine each text's min and max shingle hashes into one key, or 0 if it has no shingles."""
    starts, hashes = words.windows(CLUSTER_SHINGLE_WORDS)
    boundaries = np.flatnonzero(np.diff(words.text_of[starts], prepend=-1))
    min_hashes = np.minimum.reduceat(hashes, boundaries)
    max_hashes = np.maximum.reduceat(hashes, boundaries)
    cluster_keys = np.zeros(len(words.counts), np.uint64)
    cluster_keys[words.text_of[starts[boundaries]]] = mix(min_hashes) ^ max_hashes
    return cluster_keys.view(np.int64)
