"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), one per language.

Spark counts all word n-grams in the corpus and derives continuation counts, discounts and context
totals for each order. The counts stay distributed, co-located with the text blocks that contain
the n-grams; see ``pooling``. Other texts are scored by looking those counts up; see ``shards``.

A second, class-based model learns *patterns*, such as a bar after every other word, which word
n-grams miss when the words vary. It maps all but a language's most frequent words to a single
class, within which words are weighted by their unigram counts.

A word is represented by a hash of its letters and language. An n-gram key combines its word hashes,
each bit-rotated by its distance from the last word. The *tokens* of a batch of texts are all of its
words, followed by one start token per text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.llm.byte_planes import Rows, narrowed
from trialworks.llm.counting import (
    ITEM_BITS,
    N_GROUPS,
    collect_as_arrays,
    compute_group_totals,
    language_index,
    filter_most_frequent,
    get_top_languages,
)
from trialworks.llm.hash_arrays import SortedHashArray
from trialworks.llm.pooling import (
    VOCABULARY,
    WORD_TOPICS,
    Block,
    Corpus,
    RowProjector,
    factorize_keys,
    first_occurrence_indices,
    sum_by_index,
)
from trialworks.llm.reprints import ORIGINALS, build_corpus_input, with_original_flags
from trialworks.llm.shards import LookupFn, fetch_values
from trialworks.llm.words import HashedWords, mix

# Standard discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_KEY_BITS = 64
# Small enough for the intermediate scoring arrays to fit in the CPU cache.
_WORDS_PER_BATCH = 1 << 13
_COUNT_FIELDS = ("n", "total", "n1", "n2", "n3")
# The first of the word model's ``_ngram_topics``. It is keyed by word, so it also stores word counts.
_UNIGRAM_TOPIC = "words 1"
# Ratio of data size to shuffle wave size for the highest order, lower orders and unigrams. There
# are nearly as many word n-grams as words, and all but the highest order have five values. Pattern
# n-grams are fewer, but are shuffled when most block annotations are already on disk.
_WORD_WAVES = (2, 3, 1.5)
_PATTERN_WAVES = (2, 2, 1)


@dataclass(frozen=True)
class NgramSettings:
    """Model settings. ``pattern_words`` caps the pattern model's vocabulary per language."""

    order: int = 3
    pattern_words: int = 1000

    def __post_init__(self) -> None:
        if not 1 <= self.order <= _KEY_BITS // 4:
            raise ValueError(
                f"an n-gram needs a word at least, and {_KEY_BITS // 4} at most"
            )


@dataclass(frozen=True)
class Smoothing:
    """Converts n-gram counts to smoothed probabilities.

    ``discounts`` is indexed by order, language and count (0 to 3). ``unigrams`` stores each
    language's statistics for the empty context: its total and the number of counts equal to 1, 2
    and 3+. If ``common`` is set, the counts belong to the pattern model.
    """

    discounts: np.ndarray
    unigrams: np.ndarray
    common: SortedHashArray | None

    def keys(self, words: HashedWords, languages: np.ndarray) -> np.ndarray:
        """Return the keys of the n-grams ending at each token, concatenated by order."""
        tokens = _hash_tokens(words, languages, self.common)
        keys = _ngram_keys(tokens, _predecessors(words.counts), len(self.discounts))
        return np.concatenate(keys).view(np.int64)

    def log_probabilities_in(self, block: Block) -> np.ndarray:
        """Return the leave-one-out log probability of each word in a training block.

        Words that end the same n-gram have equal probability, so only the first one is scored.
        """
        topics = _ngram_topics(len(self.discounts), self.common)
        n_words = len(block.word_ids)
        positions = _word_positions(block.lengths)
        predecessors = _predecessors(block.lengths)
        first_indices, ngram_ids = _index_ngrams(block, self.common, len(topics))
        # Store each n-gram's values contiguously so a lookup takes one memory read instead of five.
        tables = [narrowed(_values(block, topic)[0].T) for topic in topics]
        lookups = [*zip(tables, ngram_ids, strict=True)]
        is_first = np.zeros(len(predecessors), bool)
        log_probs = np.empty(len(first_indices))
        is_first[first_indices] = True
        score_indices = np.flatnonzero(is_first[:n_words])
        for batch in np.split(
            score_indices, range(_WORDS_PER_BATCH, len(score_indices), _WORDS_PER_BATCH)
        ):
            counts = [
                table.take(ids.take(batch), 0)[:, 0].astype(np.int64)
                for table, ids in lookups
            ]
            contexts, prev_indices = [
                self.unigrams[:, block.language]
            ], predecessors.take(batch)
            contexts += [
                table.take(ids.take(prev_indices), 0).T[1:]
                for table, ids in lookups[:-1]
            ]
            smoothed = self._smoothed(
                block.language, positions.take(batch), counts, contexts, True
            )
            log_probs[ngram_ids[-1].take(batch)] = smoothed
        return log_probs.take(ngram_ids[-1][:n_words])

    def log_probabilities(
        self,
        words: HashedWords,
        languages: np.ndarray,
        values_by_order: Sequence[np.ndarray],
        leave_one_out: bool,
    ) -> np.ndarray:
        """Return each word's conditional log probability from the values looked up for ``keys``.

        With ``leave_one_out``, one occurrence of the word's own n-gram is first subtracted from the
        counts. Otherwise a training text predicts itself and scores well even if it is garbled.
        """
        language_ids = languages[words.text_of]
        positions = _word_positions(words.counts)
        predecessors = _predecessors(words.counts)
        context_stats = [
            np.ascontiguousarray(values[1:]) for values in values_by_order[:-1]
        ]
        log_probs = np.empty(len(positions))
        for start in range(0, len(positions), _WORDS_PER_BATCH):
            batch = slice(start, min(start + _WORDS_PER_BATCH, len(positions)))
            counts = [values[0, batch].astype(np.int64) for values in values_by_order]
            contexts = [self.unigrams.take(language_ids[batch], axis=1)]
            contexts += [
                values.take(predecessors[batch], axis=1) for values in context_stats
            ]
            log_probs[batch] = self._smoothed(
                language_ids[batch], positions[batch], counts, contexts, leave_one_out
            )
        return log_probs

    def _smoothed(
        self,
        language_ids: np.ndarray | int,
        positions: np.ndarray,
        counts: list[np.ndarray],
        contexts: list[np.ndarray],
        leave_one_out: bool,
    ) -> np.ndarray:
        probability = np.zeros(len(positions))
        weight = np.ones(len(positions))
        left_out = (counts[-1] > 0) & leave_one_out
        for context_length in reversed(range(len(counts))):
            discounts, offset = self.discounts[context_length].ravel(), 4 * language_ids
            full_count, (total, *count_of_counts) = counts[
                context_length
            ], np.ascontiguousarray(contexts[context_length], np.int64)
            n, total = full_count - left_out, total - left_out
            discount = discounts.take(offset + np.minimum(n, 3))
            backoff_mass = sum(
                discounts[offset + k] * n_k
                for k, n_k in enumerate(count_of_counts, start=1)
            )
            backoff_mass += discount - discounts.take(
                offset + np.minimum(full_count, 3)
            )
            divisor = np.maximum(total, 1.0)
            probability += weight * (n - discount) / divisor
            weight *= np.where(total > 0, backoff_mass / divisor, 1)
            left_out &= (n == 0) | (positions < context_length - 1)
        vocabulary_size = self.unigrams[1:].sum(axis=0)[language_ids] - left_out
        return np.log(probability + weight / (1 + vocabulary_size))


@dataclass(frozen=True)
class Scorer:
    """Scores text with the word and pattern models using a single lookup.

    ``rare_totals`` is each language's total rare-word count, with add-one smoothing over the rare
    words and one unseen word.
    """

    words: Smoothing
    patterns: Smoothing
    rare_totals: np.ndarray

    def keys(self, words: HashedWords, languages: np.ndarray) -> np.ndarray:
        """Return both models' n-gram keys, followed by word count keys (bit-inverted hashes)."""
        ngram_keys = [
            model.keys(words, languages) for model in (self.words, self.patterns)
        ]
        return np.concatenate(
            [*ngram_keys, ~_hash_tokens(words, languages).view(np.int64)]
        )

    def topics(self) -> list[str]:
        """Return the topics required to score a corpus block."""
        order = len(self.words.discounts)
        return [
            *WORD_TOPICS,
            *_ngram_topics(order, None),
            *_ngram_topics(order, self.patterns.common),
        ]

    def log_probabilities(
        self, words: HashedWords, languages: np.ndarray, lookup_fn: LookupFn
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's leave-one-out log probability under the word and pattern models."""
        order = len(self.words.discounts)
        *ngram_values, word_values = np.split(
            lookup_fn(self.keys(words, languages)), 2 * order + 1, axis=1
        )
        word_log_probs = self.words.log_probabilities(
            words, languages, ngram_values[:order], True
        )
        pattern_log_probs = self.patterns.log_probabilities(
            words, languages, ngram_values[order:], True
        )
        return word_log_probs, pattern_log_probs + self._within_class(
            words, languages, word_values[0]
        )

    def log_probabilities_in(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Compute ``log_probabilities`` for a corpus block from its locally stored counts."""
        vocabulary = _vocabulary(block)
        counts, _ = _word_counts(block)
        token_counts = counts[factorize_keys(_hash_tokens(*vocabulary))[1]]
        pattern_log_probs = self.patterns.log_probabilities_in(block)
        pattern_log_probs += self._within_class(*vocabulary, token_counts).take(
            block.word_ids
        )
        return self.words.log_probabilities_in(block), pattern_log_probs

    def entries_in(self, block: Block) -> pa.RecordBatch:
        """Return the keys owned by a corpus block, with their values."""
        order = len(self.words.discounts)
        predecessors = _predecessors(block.lengths)
        words, counts = _owned_word_counts(block)
        entries = [(~words, [counts])]
        for common in (None, self.patterns.common):
            keys_by_order = _ngram_keys(
                _block_tokens(block, common), predecessors, order
            )
            entries += map(
                partial(_owned_entries, block),
                _ngram_topics(order, common),
                keys_by_order,
            )
        keys = np.concatenate([keys for keys, _ in entries]).view(np.int64)
        padded = [
            np.pad(rows, [(0, len(_COUNT_FIELDS) - len(rows)), (0, 0)])
            for _, rows in entries
        ]
        return pa.record_batch([keys, *np.hstack(padded)], ["key", *_COUNT_FIELDS])

    def _within_class(
        self, words: HashedWords, languages: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each rare word's log probability within its class, given the token counts."""
        n_words = len(words.hashes)
        totals = self.rare_totals[languages[words.text_of]]
        is_rare = ~self.patterns.common[_hash_tokens(words, languages)[:n_words]]
        return is_rare * np.log(np.maximum(counts[:n_words], 1) / totals)


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted Kneser-Ney model. Null and unlisted languages share the last language index.

    ``corpus`` stores the training texts and their counts. ``table`` is a view over it with each
    n-gram's count, followed by its statistics as a context of higher-order n-grams.
    """

    settings: NgramSettings
    languages: list[str]
    scorer: Scorer
    table: DataFrame
    corpus: Corpus

    def log_probabilities(
        self, words: HashedWords, languages: np.ndarray
    ) -> np.ndarray:
        """Return the conditional log probability of each word in a batch of in-memory texts."""
        values = fetch_values(self.table, self.scorer.words.keys(words, languages))
        values_by_order = np.split(values, self.settings.order, axis=1)
        return self.scorer.words.log_probabilities(
            words, languages, values_by_order, False
        )


def fit_kneser_ney(
    documents: DataFrame,
    settings: NgramSettings = NgramSettings(),
    columns: Sequence[Column] = (),
    projector: RowProjector | None = None,
) -> KneserNeyModel:
    """Fit a model per ``lang`` on the ``text`` of all documents. Null texts add no counts.

    Passages duplicated across documents are counted in only one of them; see ``reprints``.
    The model's corpus also stores the output of ``projector`` for the texts and extra ``columns``.
    """
    languages = get_top_languages(documents)
    order = settings.order
    texts = build_corpus_input(documents, language_index(languages), *columns)
    corpus = with_original_flags(Corpus.of(texts, projector))
    # Run the largest shuffles first, while block annotations still use little disk space.
    corpus = _with_ngram_counts(corpus, order, None, _WORD_WAVES)
    common, rare_totals = _find_common_words(corpus, settings.pattern_words)
    corpus = _with_ngram_counts(corpus, order, common, _PATTERN_WAVES)
    scorer = Scorer(
        _estimate_smoothing(corpus, order, None),
        _estimate_smoothing(corpus, order, common),
        rare_totals,
    )
    schema = ", ".join(f"{name} long" for name in ("key", *_COUNT_FIELDS))
    table = corpus.map(scorer.entries_in, schema, scorer.topics())
    return KneserNeyModel(settings, languages, scorer, table, corpus)


def _ngram_topics(order: int, common: SortedHashArray | None) -> list[str]:
    """Return the topic names under which blocks store n-gram values, one per order."""
    return [
        f"{'words' if common is None else 'patterns'} {context_length + 1}"
        for context_length in range(order)
    ]


def _with_word_occurrences(block: Block, terms: Rows) -> Rows:
    """Append a sixth row to the unigram terms: raw word count minus continuation count."""
    occurrences = np.bincount(block.word_ids, block.note(ORIGINALS)[0], len(terms[0]))
    return [*terms, occurrences - np.sum(terms[:4], axis=0, dtype=np.int64)]


def _word_counts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return language-wide counts of a block's distinct words, and a mask of those it owns."""
    sums, is_owned = block.sums(_UNIGRAM_TOPIC)
    return sums[:4].sum(axis=0) + sums[5:].sum(axis=0), is_owned


def _owned_word_counts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the words owned by a block, and their counts."""
    words, (counts, is_owned) = _hash_tokens(*_vocabulary(block)), _word_counts(block)
    return words[first_occurrence_indices(words)[is_owned]], counts[is_owned]


def _find_common_words(
    corpus: Corpus, limit: int
) -> tuple[SortedHashArray, np.ndarray]:
    """Return the pattern model's vocabulary of frequent words, and the ``rare_totals``."""

    def extract_word_counts(block: Block) -> pa.RecordBatch:
        words, n = _owned_word_counts(block)
        group_keys = np.full(len(n), block.language << ITEM_BITS)
        return pa.record_batch(
            {"key": group_keys, "word": words.view(np.int64), "n": n}
        ).filter(n > 0)

    counts = corpus.map(
        extract_word_counts, "key long, word long, n long", [VOCABULARY, _UNIGRAM_TOPIC]
    )
    keys, words, n = collect_as_arrays(
        filter_most_frequent(counts, limit, per_group=True)
    )
    common = SortedHashArray(words, np.ones(len(words), bool), default=False)
    return common, 1 + sum(compute_group_totals(counts)) - np.bincount(
        keys >> ITEM_BITS, n + 1, N_GROUPS
    )


def _with_ngram_counts(
    corpus: Corpus,
    order: int,
    common: SortedHashArray | None,
    waves: tuple[float, float, float],
) -> Corpus:
    topics, (highest_order_waves, lower_order_waves, unigram_waves) = (
        _ngram_topics(order, common),
        waves,
    )

    def emit_occurrences(block: Block) -> tuple[np.ndarray, Rows]:
        keys = _ngram_keys(
            _block_tokens(block, common), _predecessors(block.lengths), order
        )[-1]
        return keys, [np.pad(block.note(ORIGINALS)[0], (0, len(block.lengths)))]

    def emit_continuations(length: int, block: Block) -> tuple[np.ndarray, Rows]:
        """Return each owned higher-order n-gram's contribution to its suffix and its context.

        A suffix counts its distinct preceding words, or its raw occurrences at the start of a text.
        """
        predecessors = _predecessors(block.lengths)
        n_words = len(block.word_ids)
        *_, keys, higher_order_keys = _ngram_keys(
            _block_tokens(block, common), predecessors, length + 1
        )
        counts = narrowed(_owned_counts(block, topics[length]))
        suffix_counts, context_counts = np.zeros((2, len(keys)), counts.dtype)
        suffix_counts[first_occurrence_indices(higher_order_keys)] = counts
        context_counts[predecessors[:n_words]] = suffix_counts[:n_words]
        repeated = np.flatnonzero(suffix_counts > 1)
        starts = np.cumsum(block.lengths) - block.lengths
        positions = repeated - starts[np.searchsorted(starts, repeated, "right") - 1]
        suffix_counts[repeated[positions >= length - 1]] = 1
        rows = _encode_count_terms(suffix_counts, context_counts)
        if length > 1:
            return keys, rows
        vocab_tokens = _hash_tokens(*_vocabulary(block), common)
        terms = sum_by_index(_token_ids(block), rows, len(vocab_tokens))
        return vocab_tokens, (
            _with_word_occurrences(block, terms) if common is None else terms
        )

    required_topics = [*WORD_TOPICS, ORIGINALS]
    corpus = corpus.with_sums(
        topics[-1],
        emit_occurrences,
        required_topics,
        corpus.n_words,
        highest_order_waves,
    )
    for length in range(order - 1, 0, -1):
        emit_fn = partial(emit_continuations, length)
        required_topics = [*WORD_TOPICS, topics[length]]
        if topics[length - 1] == _UNIGRAM_TOPIC:
            required_topics.append(ORIGINALS)
        sizing_args = (
            (corpus.n_words, lower_order_waves)
            if length > 1
            else (corpus.n_entries, unigram_waves)
        )
        corpus = corpus.with_sums(
            topics[length - 1], emit_fn, required_topics, *sizing_args
        )
    return corpus


def _encode_count_terms(suffix_counts: np.ndarray, context_counts: np.ndarray) -> Rows:
    """Encode the ``_COUNT_FIELDS`` as five additive rows, all but the first mostly zero.

    The rows are n1, n2 and n3, followed by the residuals of the count and the total.
    """
    signed_dtype = np.min_scalar_type(~int(suffix_counts.max()))
    residuals = [
        suffix_counts.astype(signed_dtype) - (context_counts > 0),
        context_counts - np.minimum(context_counts, 3),
    ]
    return [context_counts == 1, context_counts == 2, context_counts >= 3, *residuals]


def _values(block: Block, topic: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``_COUNT_FIELDS`` of a block's distinct keys, and a mask of those it owns.

    Highest-order n-grams have only a count.
    """
    sums, is_owned = block.sums(topic)
    if len(sums) > 1:
        n1, n2, n3, n, total = sums[: len(_COUNT_FIELDS)]
        n += n1 + n2 + n3
        total += n1 + 2 * n2 + 3 * n3
        sums = np.stack([n, total, n1, n2, n3])
    return sums, is_owned


def _owned_counts(block: Block, topic: str) -> np.ndarray:
    """Return each key's count (the first row of ``_values``), or zero if another block owns it."""
    sums, is_owned = block.sums(topic)
    return sums[:4].sum(axis=0, dtype=sums.dtype) * is_owned


def _estimate_smoothing(
    corpus: Corpus, order: int, common: SortedHashArray | None
) -> Smoothing:
    histograms, totals = _count_histograms(corpus, _ngram_topics(order, common))
    unigrams = np.stack(
        [
            totals[0],
            histograms[0, :, 0],
            histograms[0, :, 1],
            histograms[0, :, 2:].sum(axis=1),
        ]
    )
    return Smoothing(
        np.stack([_compute_discounts(histogram[:, :4]) for histogram in histograms]),
        unigrams,
        common,
    )


def _owned_entries(
    block: Block, topic: str, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter the keys a block emitted to those it owns, and return them with their values."""
    values, is_owned = _values(block, topic)
    indices = np.flatnonzero(is_owned)
    return keys[first_occurrence_indices(keys)[indices]], values.take(
        indices, axis=1
    ).astype(np.int64)


def _hash_tokens(
    words: HashedWords, languages: np.ndarray, common: SortedHashArray | None = None
) -> np.ndarray:
    """Hash tokens by language. Pattern tokens are rehashed to avoid colliding with word n-grams."""
    start_tokens = _start_tokens(languages)
    tokens = mix(words.hashes ^ start_tokens[words.text_of])
    if common is None:
        return np.append(tokens, start_tokens)
    return mix(
        np.append(
            np.where(common[tokens], tokens, ~start_tokens[words.text_of]), start_tokens
        )
    )


def _vocabulary(block: Block) -> tuple[HashedWords, np.ndarray]:
    """Return a block's distinct words as a single text, and its language."""
    size = len(block.vocabulary)
    words = HashedWords(block.vocabulary, np.zeros(size, np.int64), np.array([size]))
    return words, np.array([block.language])


def _token_ids(block: Block) -> np.ndarray:
    """Return the index of each block token among the tokens of its ``_vocabulary``."""
    return np.append(block.word_ids, np.full(len(block.lengths), len(block.vocabulary)))


def _block_tokens(block: Block, common: SortedHashArray | None) -> np.ndarray:
    return _hash_tokens(*_vocabulary(block), common).take(_token_ids(block))


def _index_ngrams(
    block: Block, common: SortedHashArray | None, order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return where each highest-order n-gram first ends, and each token's n-gram ID per order."""
    vocab_tokens = _hash_tokens(*_vocabulary(block), common)
    token_ids = _token_ids(block)
    *lower_order_keys, highest_order_keys = _ngram_keys(
        vocab_tokens.take(token_ids), _predecessors(block.lengths), order
    )
    ngram_ids = (
        [factorize_keys(vocab_tokens)[1].take(token_ids)] if lower_order_keys else []
    )
    ngram_ids += [factorize_keys(keys)[1] for keys in lower_order_keys[1:]]
    first_indices, highest_order_ids = factorize_keys(highest_order_keys)
    return first_indices, [*ngram_ids, highest_order_ids]


def _start_tokens(languages: np.ndarray) -> np.ndarray:
    """Return the start-of-text token for each language."""
    return mix(languages.astype(np.int64) + 1)


def _word_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each word within its text."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _predecessors(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each token's predecessor. Start tokens point to themselves."""
    n_words = lengths.sum()
    nonempty_texts = np.flatnonzero(lengths)
    predecessors = np.arange(-1, n_words + len(lengths) - 1)
    predecessors[n_words:] += 1
    predecessors[(np.cumsum(lengths) - lengths)[nonempty_texts]] = (
        n_words + nonempty_texts
    )
    return predecessors


def _ngram_keys(
    tokens: np.ndarray, predecessors: np.ndarray, order: int
) -> list[np.ndarray]:
    keys = [tokens]
    for _ in range(1, order):
        next_keys = keys[-1].take(predecessors)
        highest_bit = next_keys.view(np.int64) < 0
        next_keys <<= 1
        next_keys |= highest_bit
        next_keys ^= tokens
        keys.append(next_keys)
    return keys


def _count_histograms(
    corpus: Corpus, topics: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the counts of counts (1, 2, 3, 4 and 5+) and the total count per order and language."""
    stat_columns = [*(f"seen{n}" for n in range(1, 6)), "total"]
    columns = ["back", "language", *stat_columns]

    def compute_block_histograms(block: Block) -> pa.RecordBatch:
        rows = []
        for context_length, topic in enumerate(topics):
            counts = _owned_counts(block, topic)
            histogram = np.bincount(np.minimum(counts, 5), minlength=6)[1:]
            rows.append([context_length, block.language, *histogram, counts.sum()])
        return pa.record_batch([*np.array(rows, np.int64).T], columns)

    histograms_df = corpus.map(
        compute_block_histograms, ", ".join(f"{name} long" for name in columns), topics
    )
    sums = np.zeros((len(topics), N_GROUPS, len(stat_columns)), np.int64)
    for row in (
        histograms_df.groupBy("back", "language")
        .agg(*map(F.sum, stat_columns))
        .collect()
    ):
        sums[row.back, row.language] = row[2:]
    return sums[..., :-1], sums[..., -1]


def _compute_discounts(histogram: np.ndarray) -> np.ndarray:
    """Return each language's discounts for counts of 0, 1, 2 and 3+."""
    counts = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        base = histogram[:, :1] / (histogram[:, :1] + 2 * histogram[:, 1:2])
        discounts = counts - (counts + 1) * base * histogram[:, 1:] / histogram[:, :-1]
    is_valid = ((discounts > 0) & (discounts < counts)).all(axis=1, keepdims=True)
    return np.insert(np.where(is_valid, discounts, FALLBACK_DISCOUNTS), 0, 0, axis=1)
