"""Passage-level deduplication: flag copied words so that a model counts each passage only once.

A model that counted every copy of a text or footer would memorise it, and the resulting low
perplexity would be mistaken for a sign of low quality. Every n-gram of ``ANCHOR_WORDS`` words is
an *anchor*. An anchor shared by several documents is assigned to one owner, and its words count as
duplicates in the others. This covers exact duplicates, near duplicates and shared passages.
Ownership is resolved in Spark; see ``pooling``.

An anchor that occurs once needs no owner, so blocks first aggregate only a short prefix of each
key. Only anchors with a repeated prefix become *candidates* and are shuffled in full. Prefix
collisions add some shuffle bytes but do not affect the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from trialworks.llm.counting import ITEM_BITS, compute_group_totals
from trialworks.llm.pooling import (
    WORD_TOPICS,
    Block,
    Corpus,
    factorize_keys,
    argmin_by_key,
)
from trialworks.llm.words import mix, to_utf8_bytes

ANCHOR_WORDS = 8
ORIGINALS = "originals"

_REPEATS, _OWNERS = "repeats", "owners"
# Reached if all anchors are candidates: nearly one per word, each doubled in size by its mark.
_MAX_WAVES = 4
# Added to the bit length of a language's word count, so at most 1 in 64 prefixes collides.
_SPARE_PREFIX_BITS = 6


def with_original_flags(corpus: Corpus) -> Corpus:
    """Add an ``ORIGINALS`` note to each block that flags its non-duplicate words."""
    n_words = corpus.n_words
    topics = [*WORD_TOPICS, _REPEATS]

    def emit_prefix_counts(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
        prefixes = _key_prefixes(_extract_anchors(block)[1], n_words[block.language])
        return prefixes, [np.ones(len(prefixes), np.uint8)]

    def emit_candidates(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
        _, keys, doc_hashes = _find_candidate_anchors(block, n_words[block.language])
        return keys, [doc_hashes]

    def flag_originals(block: Block) -> list[np.ndarray]:
        return [_flag_original_words(block, n_words[block.language])]

    screened_corpus = corpus.with_repeats(_REPEATS, emit_prefix_counts, WORD_TOPICS)
    n_candidates = _count_candidate_keys(screened_corpus)
    n_waves = max(1, _MAX_WAVES * n_candidates.sum() / max(1, n_words.sum()))
    with_owners = screened_corpus.with_winners(
        _OWNERS, emit_candidates, topics, n_candidates, n_waves
    )
    return with_owners.with_note(ORIGINALS, flag_originals, [*topics, _OWNERS])


def build_corpus_input(
    documents: DataFrame, language: Column, *extra_cols: Column
) -> DataFrame:
    """Select the ``Corpus`` input columns: text, language id and document hash (``mark``)."""
    doc_hash = (
        shiftrightunsigned(xxhash64("doc_id", "text"), 1).bitwiseOR(1).alias("mark")
    )
    return documents.select(
        to_utf8_bytes("text").alias("text"),
        language.alias("language"),
        doc_hash,
        *extra_cols,
    )


def _extract_anchors(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's start word index, key and document hash.

    The key and hash arrays end with one extra entry per document. Duplicate rows share a hash,
    so each would appear to own its anchors; the extra entries break the tie.
    """
    starts, hashes = block.words.windows(ANCHOR_WORDS)
    keys = np.append(hashes, mix(block.marks)) ^ mix(
        np.array([block.language], np.int64)
    )
    n_anchors = np.maximum(block.words.counts - ANCHOR_WORDS + 1, 0)
    return starts, keys, np.append(np.repeat(block.marks, n_anchors), block.marks)


def _key_prefixes(keys: np.ndarray, n_words: int) -> np.ndarray:
    """Zero the low bits of each key, keeping a prefix sized for a language with ``n_words``."""
    n_low_bits = max(0, 64 - int(n_words).bit_length() - _SPARE_PREFIX_BITS)
    return keys >> n_low_bits << n_low_bits


def _find_candidate_anchors(
    block: Block, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchors whose prefix repeats in the language, plus all per-document entries."""
    starts, keys, doc_hashes = _extract_anchors(block)
    _, inverse = factorize_keys(_key_prefixes(keys, n_words))
    is_candidate = block.note(_REPEATS)[0][inverse] > 0
    is_candidate[len(starts) :] = True
    return (
        starts[is_candidate[: len(starts)]],
        keys[is_candidate],
        doc_hashes[is_candidate],
    )


def _count_candidate_keys(corpus: Corpus) -> np.ndarray:
    """Count repeated prefixes plus documents, summed over the blocks of each language."""

    def count_candidates(block: Block) -> pa.RecordBatch:
        n = np.count_nonzero(block.note(_REPEATS)[0]) + len(block.lengths)
        return pa.record_batch({"key": [block.language << ITEM_BITS], "n": [n]})

    return compute_group_totals(
        corpus.map(count_candidates, "key long, n long", ["texts", _REPEATS])
    )[1]


def _flag_original_words(block: Block, n_words: int) -> np.ndarray:
    starts, keys, doc_hashes = _find_candidate_anchors(block, n_words)
    min_idx, inverse = argmin_by_key(keys, doc_hashes)
    block_owns_key = block.note(_OWNERS)[0][inverse] > 0
    owner_idx = min_idx[inverse]
    n = len(starts)
    is_canonical = block_owns_key[n:] & (owner_idx[n:] == np.arange(n, len(keys)))
    is_original = np.repeat(is_canonical, block.words.counts)
    duplicate_starts = starts[
        ~block_owns_key[:n] | (doc_hashes[owner_idx[:n]] != doc_hashes[:n])
    ]
    for offset in range(ANCHOR_WORDS):
        is_original[duplicate_starts + offset] = False
    return is_original
