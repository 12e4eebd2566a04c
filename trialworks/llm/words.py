"""Vectorised tokenisation on ASCII whitespace and word hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Maximum bytes of text a task processes at once. A longer text forms its own chunk.
CHUNK_BYTES = 1 << 20

# Words up to this length use a vectorised hash, eight bytes per step; longer ones use a loop.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# N-grams per batch, small enough for the hashing intermediates to fit in the CPU cache.
_RUNS_PER_BATCH = 1 << 14


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def word_count(column: str) -> Column:
    """Count words (0 for null) without allocating a string per word as ``regexp_count`` does."""

    @arrow_udf("long")
    def word_counts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [word_spans(chunk)[-1] for _, chunk in iter_text_chunks(texts)]
            )
        )

    return word_counts(to_utf8_bytes(column))


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) for consecutive chunks of about ``CHUNK_BYTES``."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_offset = CHUNK_BYTES + (end_offsets[start - 1] if start else 0)
        end = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, end), texts[start:end].to_pylist()
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def word_spans(
    texts: Sequence[bytes],
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the space-joined, padded texts, word start and end offsets, and words per text."""
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 32) | (data - 9 < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return joined, starts, ends, np.diff(np.searchsorted(starts, text_ends), prepend=0)


@dataclass(frozen=True)
class HashedWords:
    """Word hashes for a batch of texts. ``counts`` is per text; the other arrays are per word."""

    hashes: np.ndarray
    text_of: np.ndarray
    counts: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first-word index and hash of each ``size``-word n-gram within a text."""
        n_ngrams = max(0, len(self.hashes) - size + 1)
        hashes = self.hashes[:n_ngrams].copy()
        for batch_start in range(0, n_ngrams, _RUNS_PER_BATCH):
            batch = hashes[batch_start : batch_start + _RUNS_PER_BATCH]
            for start in range(batch_start + 1, batch_start + size):
                batch *= 0x9E3779B97F4A7C15
                batch += self.hashes[start : start + len(batch)]
            batch[:] = mix(batch)
        ngram_starts = np.flatnonzero(
            self.text_of[:n_ngrams] == self.text_of[size - 1 :]
        )
        return ngram_starts, hashes.take(ngram_starts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text_of, values, len(self.counts)).astype(np.float64)


@dataclass(frozen=True)
class Words(HashedWords):
    """Hashed words together with their byte offsets in ``joined``."""

    joined: bytes
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Words:
        joined, starts, ends, counts = word_spans(texts)
        hashes = _hash_spans(joined, starts, ends - starts)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        return cls(hashes, text_indices, counts, joined, starts, ends)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        bytes_left = lengths[pending] - offset
        lane = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        hashes[pending] = mix(hashes[pending] ^ lane)
        pending = pending[bytes_left > 8]
    for i in pending:
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes + lengths.view(np.uint64)
