"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context; the document's score is
the sum of the log-probabilities. The network is trained on every word of the corpus. An epoch is
split into *passes*, each over a subset of the documents: every task trains a replica of the weights
on its own partition, and Spark averages the replicas. Training never shuffles texts.

Each language's frequent words have their own tokens. Any other word maps to the token for its
*shape* and gets a fraction of that token's probability based on its corpus-wide count. Those counts
stay in a DataFrame and are looked up during scoring; see ``shards``.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from trialworks.llm.counting import (
    ITEM_BITS,
    collect_as_arrays,
    count_keys,
    filter_by_coverage,
    compute_group_totals,
    pack_group_keys,
    language_index,
    filter_most_frequent,
    get_top_languages,
)
from trialworks.llm.hash_arrays import SortedHashArray
from trialworks.llm.shards import LookupFn, with_lookup_fields
from trialworks.llm.window_network import WindowNetwork
from trialworks.llm.words import Words, iter_text_chunks, to_utf8_bytes
from trialworks.sources.tables import materialize

# A word's shape combines its first and last character classes, each with an extra "other" class.
FIRST_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
)
LAST_CHAR_CLASSES = (".!?", ",;:", "\"#$%&'()*+-/<=>@[\\]^_`{|}~")
N_SHAPES = (len(FIRST_CHAR_CLASSES) + 1) * (len(LAST_CHAR_CLASSES) + 1)

# Number of hash bits in a per-language word count key. The shape is stored in the bits above them.
_HASH_BITS = ITEM_BITS - (N_SHAPES - 1).bit_length()
_HASH_MASK = (1 << _HASH_BITS) - 1

# Weights are averaged in slices of this length to spread the work across tasks.
_SLICE_LENGTH = 512
_WEIGHT_SLICE_SCHEMA = "slice int, n_words long, weights binary"
_SCORES_SCHEMA = "n_words long, n_rare_words long, pseudo_log_likelihood double, pseudo_perplexity double"


@dataclass(frozen=True)
class MaskedModelSettings:
    """Masked model hyperparameters. ``reach`` is the number of context words on each side.

    The vocabulary has the ``vocabulary_size`` most frequent words, plus enough others to cover the
    ``coverage`` fraction of each language's text. Words seen only once are not added for coverage.
    """

    vocabulary_size: int = 4096
    reach: int = 2
    embedding_size: int = 8
    hidden_size: int = 24
    epochs: int = 1
    passes_per_epoch: int = 3
    batch_size: int = 8192
    learning_rate: float = 0.1
    seed: int = 0
    coverage: float = 2 / 3


@dataclass(frozen=True)
class MaskedModel:
    """``shape_tokens`` and ``rare_totals`` hold each shape's token id and total rare-word count.

    The totals apply add-one smoothing to ``word_counts``, reserving one count for unseen words.
    """

    settings: MaskedModelSettings
    word_tokens: SortedHashArray
    shape_tokens: np.ndarray
    rare_totals: np.ndarray
    network: WindowNetwork
    weights: np.ndarray
    word_counts: DataFrame

    def __getstate__(self) -> dict:
        """Exclude the ``word_counts`` DataFrame when the model is serialized for a task."""
        return vars(self) | {"word_counts": None}

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one padded token sequence, each word's position in it, and a rare-word mask."""
        shapes = _shapes(words)
        token_ids = self.word_tokens[_word_keys(words, shapes)]
        context_size = self.network.reach
        padding = self.network.padding
        length = len(token_ids) + context_size * (len(words.counts) + 1)
        tokens = np.full(length, padding, np.min_scalar_type(padding))
        positions = np.arange(len(token_ids)) + context_size * (words.text_of + 1)
        tokens[positions] = np.where(
            token_ids < 0, self.shape_tokens[shapes], token_ids
        )
        return tokens, positions, token_ids < 0


def fit_masked_model(
    documents: DataFrame, settings: MaskedModelSettings = MaskedModelSettings()
) -> MaskedModel:
    """Count words and train on the full ``text`` of all documents. Null texts are ignored.

    Training is deterministic for the same rows and partitioning. If there are no words, the network
    stays untrained. Without a ``lang`` column, all documents are treated as one language.
    """
    texts = documents.select(to_utf8_bytes("text").alias("text"))
    model = _init_model(_count_words_by_language(documents), settings)
    for epoch in range(settings.epochs):
        assigned_pass = pmod(
            xxhash64("text", lit(epoch)), lit(settings.passes_per_epoch)
        )
        for pass_index in range(settings.passes_per_epoch):
            model = _train_epoch(model, texts.filter(assigned_pass == pass_index))
    return model


def with_pseudo_likelihood(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_words``, ``n_rare_words``, ``pseudo_log_likelihood`` and ``pseudo_perplexity``.

    Each row is scored independently on its full text, so duplicate rows are preserved and get the
    same score. A null or blank text has no words, a log-likelihood of 0 and a null perplexity.
    """

    def get_rare_word_keys(batch: pa.RecordBatch) -> np.ndarray:
        words = Words.of(batch["text"].to_pylist())
        keys = _word_keys(words, _shapes(words))
        return keys[model.word_tokens[keys] < 0]

    def score_batch(batch: pa.RecordBatch, lookup: LookupFn) -> pa.StructArray:
        return _score_texts(model, Words.of(batch["text"].to_pylist()), lookup)

    return with_lookup_fields(
        documents, model.word_counts, get_rare_word_keys, score_batch, _SCORES_SCHEMA
    )


def _build_byte_class_table(char_classes: tuple[str, ...]) -> np.ndarray:
    table = np.full(256, len(char_classes))
    for class_id, characters in enumerate(char_classes):
        table[list(characters.encode())] = class_id
    return table


def _shapes(words: Words) -> np.ndarray:
    data = np.frombuffer(words.joined, np.uint8)
    first_classes = _build_byte_class_table(FIRST_CHAR_CLASSES)[data[words.starts]]
    return (
        first_classes * (len(LAST_CHAR_CLASSES) + 1)
        + _build_byte_class_table(LAST_CHAR_CLASSES)[data[words.ends - 1]]
    )


def _word_keys(words: Words, shapes: np.ndarray) -> np.ndarray:
    return pack_group_keys(shapes, words.hashes & _HASH_MASK)


def _count_words_by_language(documents: DataFrame) -> DataFrame:
    """Count words per language. The ``word`` column is the word's language-independent key."""

    def iter_word_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        languages = batch["language"].to_numpy()
        for rows, chunk in iter_text_chunks(batch["text"]):
            words = Words.of(chunk)
            items = (
                _shapes(words) << _HASH_BITS | words.hashes.view(np.int64) & _HASH_MASK
            )
            yield pack_group_keys(languages[rows][words.text_of], items)

    has_language = "lang" in map(str.lower, documents.columns)
    language = language_index(get_top_languages(documents)) if has_language else lit(0)
    texts = documents.select(
        to_utf8_bytes("text").alias("text"), language.alias("language")
    )
    shape_sql = f"shiftright(key & {(1 << ITEM_BITS) - 1}, {_HASH_BITS})"
    word_key = expr(f"shiftleft({shape_sql}, {ITEM_BITS}) | (key & {_HASH_MASK})")
    return count_keys(texts, iter_word_keys).withColumn("word", word_key)


def _init_model(
    language_counts: DataFrame, settings: MaskedModelSettings
) -> MaskedModel:
    counts = materialize(
        language_counts.groupBy(col("word").alias("key")).agg(F.sum("n").alias("n"))
    )
    coverage_keys = (
        filter_by_coverage(language_counts, settings.coverage)
        .filter("n > 1")
        .selectExpr("word AS key")
    )
    vocabulary = coverage_keys.union(
        filter_most_frequent(counts, settings.vocabulary_size).select("key")
    )
    keys, frequencies = collect_as_arrays(
        counts.join(broadcast(vocabulary), "key", "semi")
    )
    keys, frequencies = np.sort(keys), frequencies[np.argsort(keys)]
    n_words, n_occurrences = (
        totals[:N_SHAPES] for totals in compute_group_totals(counts)
    )
    n_rare = n_words - np.bincount(keys >> ITEM_BITS, minlength=N_SHAPES)
    rare_frequencies = n_occurrences - np.bincount(
        keys >> ITEM_BITS, frequencies, N_SHAPES
    )

    frequencies = np.concatenate([rare_frequencies, frequencies])
    by_frequency = np.argsort(-frequencies, kind="stable")
    shape_tokens, word_tokens = np.split(np.argsort(by_frequency), [N_SHAPES])
    network = WindowNetwork(
        frequencies[by_frequency],
        settings.reach,
        settings.embedding_size,
        settings.hidden_size,
    )
    token_lookup = SortedHashArray(keys, word_tokens, default=-1)
    weights = network.initial_weights(settings.seed)
    rare_totals = rare_frequencies + n_rare + 1
    return MaskedModel(
        settings, token_lookup, shape_tokens, rare_totals, network, weights, counts
    )


def _train_epoch(model: MaskedModel, texts: DataFrame) -> MaskedModel:
    replicas = texts.mapInArrow(
        lambda batches: _train_replica(model, batches), _WEIGHT_SLICE_SCHEMA
    )
    averages = sorted(
        replicas.repartition("slice")
        .mapInArrow(_average_weights, _WEIGHT_SLICE_SCHEMA)
        .collect()
    )
    weights = np.frombuffer(b"".join(row.weights for row in averages), np.float32)
    return replace(model, weights=weights) if averages else model


def _train_replica(
    model: MaskedModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Maximize one partition's pseudo-likelihood with AdaGrad and yield the updated weights."""
    settings = model.settings
    weights = model.weights.copy()
    rng = np.random.default_rng(settings.seed)
    squared_grad_sum = np.ones_like(weights)
    n_words = 0
    for batch in batches:
        for _, chunk in iter_text_chunks(batch["text"]):
            tokens, positions, _ = model.encode(Words.of(chunk))
            n_words += len(positions)
            for masked_positions in _split_into_chunks(
                rng.permutation(positions), settings.batch_size
            ):
                gradient = np.zeros_like(weights)
                model.network.log_probabilities(
                    weights, tokens, masked_positions, gradient
                )
                squared_grad_sum += gradient * gradient
                weights += settings.learning_rate * gradient / np.sqrt(squared_grad_sum)
    slices = (
        dict(enumerate(_split_into_chunks(weights, _SLICE_LENGTH))) if n_words else {}
    )
    yield from _slices_to_batches(slices, dict.fromkeys(slices, n_words))


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a streaming average of each slice, weighting replicas by training word count."""
    sums, n_words = {}, {}
    for batch in batches:
        for slice_id, n, weights in zip(*batch.to_pydict().values(), strict=True):
            sums[slice_id] = sums.get(slice_id, 0) + np.frombuffer(
                weights, np.float32
            ) * np.float64(n)
            n_words[slice_id] = n_words.get(slice_id, 0) + n
    yield from _slices_to_batches(
        {slice_id: sums[slice_id] / n_words[slice_id] for slice_id in sums}, n_words
    )


def _slices_to_batches(
    slices: dict[int, np.ndarray], n_words: dict[int, int]
) -> list[pa.RecordBatch]:
    columns = {
        "slice": pa.array(list(slices), pa.int32()),
        "n_words": [n_words[slice_id] for slice_id in slices],
        "weights": [values.astype(np.float32).tobytes() for values in slices.values()],
    }
    return [pa.record_batch(columns)] if slices else []


def _score_texts(model: MaskedModel, words: Words, lookup: LookupFn) -> pa.StructArray:
    tokens, positions, is_rare = model.encode(words)
    shapes = _shapes(words)
    log_probabilities = np.zeros(len(positions))
    (counts,) = lookup(_word_keys(words, shapes)[is_rare])
    log_probabilities[is_rare] = np.log(
        (counts + 1) / model.rare_totals[shapes[is_rare]]
    )
    for batch_indices in _split_into_chunks(
        np.arange(len(positions)), model.settings.batch_size
    ):
        log_probabilities[batch_indices] += model.network.log_probabilities(
            model.weights, tokens, positions[batch_indices]
        )
    log_likelihood = words.sum_per_text(log_probabilities)
    perplexity = np.exp(-log_likelihood / np.maximum(words.counts, 1))
    columns = {
        "n_words": pa.array(words.counts),
        "n_rare_words": pa.array(words.sum_per_text(is_rare).astype(np.int64)),
        "pseudo_log_likelihood": pa.array(log_likelihood),
        "pseudo_perplexity": pa.array(perplexity, mask=words.counts == 0),
    }
    return pa.record_batch(columns).to_struct_array()


def _split_into_chunks(values: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    return [
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    ]
