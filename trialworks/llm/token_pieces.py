"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from trialworks.llm.words import Words, iter_text_chunks, to_utf8_bytes

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# A worker clears its word cache once it exceeds this many token ids, about 60 MB with the index.
MAX_CACHED_IDS = 1 << 23

_SPACING_PROBE = "Two  words,\tit's 42\n\n(déjà vu) .\r\n"
_WORDS_PER_CALL = 64
_WORD_SEPARATOR = b" \x01 "


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize ``text`` into one row per piece, with ``ids`` packed as little-endian uint32.

    ``eos_id`` is appended to every document, so a null or empty text yields only that id. Documents
    longer than ``max_length`` are split into full pieces and a remainder. Duplicate rows yield
    duplicate pieces, and a null ``doc_id`` stays null. Only the driver reads the tokenizer file.
    """
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"tokenizer": Tokenizer.from_file(tokenizer_path)}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["tokenizer"]
            )
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                ids, counts = broadcast_state.value["encoder"].encode(texts)
                ids_with_eos = np.insert(ids, np.cumsum(counts), eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][rows], ids_with_eos, counts + 1, max_length
                )

    doc_id = col("doc_id").cast("long").alias("doc_id")
    return documents.select(doc_id, to_utf8_bytes("text").alias("text")).mapInArrow(
        tokenize_partition, PIECES_SCHEMA
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer is whitespace-insensitive.

    The cache is keyed by 64-bit word hash. Other tokenizers bypass it and receive whole texts.
    """

    def __init__(
        self, tokenizer: Tokenizer, max_remembered: int = MAX_CACHED_IDS
    ) -> None:
        self._tokenizer = tokenizer
        self._max_remembered = max_remembered
        tokenizer.no_truncation()
        tokenizer.no_padding()
        probe = _SPACING_PROBE.encode()
        self._by_word = np.array_equal(
            self._tokenize([probe])[0], self._tokenize(probe.split())[0]
        )
        self._divider_ids, _ = self._tokenize([_WORD_SEPARATOR])
        self._forget()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._by_word:
            return self._tokenize(texts)
        if max(self._n_ids, len(self._hashes)) > self._max_remembered:
            self._forget()
        words = Words.of(texts)
        hashes, inverse = np.unique(words.hashes, return_inverse=True)
        word_idx = np.empty(len(hashes), np.intp)
        word_idx[inverse] = np.arange(len(inverse))
        offsets, counts = self._look_up(hashes, words, word_idx)
        offsets = offsets[inverse]
        counts = counts[inverse]
        ids = self._ids[np.repeat(offsets, counts) + _positions_within_runs(counts)]
        return ids, words.sum_per_text(counts).astype(np.int64)

    def _look_up(
        self, hashes: np.ndarray, words: Words, word_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache offset and token count, tokenizing and caching any misses."""
        idx = np.searchsorted(self._hashes, hashes)
        spans = self._spans[idx]
        misses = np.flatnonzero(self._hashes[idx] != hashes)
        starts = words.starts[word_idx[misses]].tolist()
        ends = words.ends[word_idx[misses]].tolist()
        ids, counts = self._tokenize_words(
            [words.joined[span] for span in map(slice, starts, ends)]
        )
        offset, self._n_ids = self._n_ids, self._n_ids + len(ids)
        if self._n_ids > len(self._ids):
            self._ids = np.append(
                self._ids[:offset], np.empty(len(ids) + offset // 4, np.uint32)
            )
        self._ids[offset : self._n_ids] = ids
        spans[misses] = offset + np.cumsum(counts) - counts << 32 | counts
        self._hashes = np.insert(self._hashes, idx[misses], hashes[misses])
        self._spans = np.insert(self._spans, idx[misses], spans[misses])
        return np.divmod(spans, 1 << 32)

    def _forget(self) -> None:
        # Reset the cache to a maximum-value sentinel, which keeps binary searches in bounds.
        self._hashes, self._spans = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int64
        )
        self._ids, self._n_ids = np.empty(0, np.uint32), 0

    def _tokenize_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words in batches to amortise call overhead, unless one contains the separator."""
        batches = itertools.batched(words, _WORDS_PER_CALL)
        ids, _ = self._tokenize(
            [_WORD_SEPARATOR.join([*batch, b""]) for batch in batches]
        )
        ends = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(self._divider_ids) != 1 or len(ends) != len(words):
            return self._tokenize(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _tokenize(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per batch so the library uses only the core allocated to this task.
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        ids_per_text = [
            encode([text.decode(errors="replace")])[0].ids for text in texts
        ]
        ids = np.fromiter(itertools.chain.from_iterable(ids_per_text), np.uint32)
        return ids, np.fromiter(map(len, ids_per_text), np.int64)


def _positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(n)`` for each ``n`` in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-counts // max_length)
    doc_idx = np.repeat(np.arange(len(counts)), n_pieces)
    piece_idx = _positions_within_runs(n_pieces)
    lengths = np.minimum(counts[doc_idx] - piece_idx * max_length, max_length)
    offsets = np.append(0, np.cumsum(lengths * ids.itemsize)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4", copy=False))]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
