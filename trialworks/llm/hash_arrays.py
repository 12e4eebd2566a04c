"""A compact read-only map for model parameters."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from trialworks.llm.words import mix


class SortedHashArray:
    """A lookup table that stores values sorted by key hash.

    The hash is injective, so keys never collide. Hashes are uniformly distributed, so their high
    bits give an approximate position, and a linear probe from there takes one or two steps.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float) -> None:
        hashes = mix(keys)
        order = np.argsort(hashes)
        # A sentinel with the maximum hash terminates every probe and stores the default value.
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._values = np.append(values[order], values.dtype.type(default))
        self._shift = 63 - len(keys).bit_length()

    def __len__(self) -> int:
        return len(self._hashes) - 1

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        hashes = mix(keys)
        positions = self._first_with_prefix[
            (hashes >> self._shift).view(np.int64)
        ].astype(np.int64)
        pending = np.flatnonzero(self._hashes[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < hashes[pending]]
        return np.where(
            self._hashes[positions] == hashes, self._values[positions], self._values[-1]
        )

    @cached_property
    def _first_with_prefix(self) -> np.ndarray:
        """Start offset of each hash prefix, built lazily to avoid serializing it with a task."""
        prefixes = (self._hashes >> self._shift).view(np.int64)
        return np.repeat(
            np.arange(len(prefixes), dtype=np.int32), np.diff(prefixes, prepend=-1)
        )
