"""Dictionary encoding for common word hashes, which every block would otherwise store in full.

The dictionary is a sorted array of hashes used only for compression. Hashes missing from it are
stored in full, so the choice of dictionary affects a vocabulary's encoded size but not its content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from trialworks.llm.byte_planes import (
    bundled,
    packed,
    delta_encode,
    unbundled,
    unpacked,
)
from trialworks.llm.counting import collect_as_arrays
from trialworks.llm.words import Words, iter_text_chunks
from trialworks.session import default_settings
from trialworks.sources.tables import SHUFFLE_CLEANUP_SETTINGS

# Approximate sample size for the dictionary, which is only built for corpora over twice this size.
LEARNING_BYTES = 64 << 20
MAX_WORDS = 1 << 20


def build_hash_dictionary(texts: DataFrame, n_bytes: int) -> Broadcast:
    """Build and broadcast a hash dictionary for a binary ``text`` column totalling ``n_bytes``."""

    def extract_word_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"]):
                hashes = pa.array(Words.of(chunk).hashes.view(np.int64))
                yield pa.record_batch({"word": hashes.unique()})

    word_hashes = np.empty(0, np.int64)
    if n_bytes > 2 * LEARNING_BYTES:
        sample_df = texts.select("text").sample(LEARNING_BYTES / n_bytes, seed=0)
        with default_settings(texts.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            (word_hashes,) = collect_as_arrays(
                sample_df.mapInArrow(extract_word_hashes, "word long")
                .distinct()
                .limit(MAX_WORDS)
            )
    # Append a maximum-value sentinel so that binary searches always return a valid index.
    dictionary = np.append(np.sort(word_hashes.view(np.uint64)), np.uint64(2**64 - 1))
    return texts.sparkSession.sparkContext.broadcast(dictionary)


def encode_hashes(hashes: np.ndarray, dictionary: np.ndarray) -> bytes:
    """Dictionary- and delta-encode hashes. Long ascending runs compress best."""
    indices = np.searchsorted(dictionary, hashes)
    in_dictionary = dictionary[indices] == hashes
    arrays = (
        in_dictionary,
        delta_encode(indices[in_dictionary]),
        delta_encode(hashes[~in_dictionary]),
    )
    return bundled(*(packed([array]) for array in arrays))


def decode_hashes(data: bytes, dictionary: np.ndarray) -> np.ndarray:
    (in_dictionary,), (index_deltas,), (hash_deltas,) = map(unpacked, unbundled(data))
    hashes = np.empty(len(in_dictionary), np.uint64)
    hashes[np.flatnonzero(in_dictionary == 1)] = dictionary.take(
        np.cumsum(index_deltas, dtype=np.int64)
    )
    hashes[np.flatnonzero(in_dictionary == 0)] = np.cumsum(hash_deltas, dtype=np.uint64)
    return hashes
