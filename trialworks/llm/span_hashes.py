"""Vectorised XXH64 over spans of a single buffer, avoiding a Python call per short span."""

from __future__ import annotations

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5

# XXH64 processes inputs of at least this length in stripes; those are delegated to xxhash.
_STRIPE_BYTES = 32


def xxh64_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Hash each span. Short spans of equal length follow the same steps, so they are batched."""
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    split_points = np.cumsum(np.bincount(lengths, minlength=_STRIPE_BYTES))[
        :_STRIPE_BYTES
    ]
    *short_groups, long_idx = np.split(np.argsort(lengths, kind="stable"), split_points)
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    for length, idx in enumerate(short_groups):
        hashes[idx] = _hash_equal_length_spans(uint64_view, starts[idx], length, seed)
    spans = map(slice, starts[long_idx].tolist(), ends[long_idx].tolist())
    hashes[long_idx] = np.fromiter(
        (xxhash.xxh64_intdigest(data[span], seed) for span in spans), np.uint64
    )
    return hashes


def _hash_equal_length_spans(
    uint64_view: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    state = np.full(len(starts), (seed + _PRIME_5 + length) % 2**64, np.uint64)
    for offset in range(0, length - 7, 8):
        lane = _rotate_left(uint64_view[starts + offset] * _PRIME_2, 31) * _PRIME_1
        state = _rotate_left(state ^ lane, 27) * _PRIME_1 + _PRIME_4
    if n_remaining := length % 8:
        tail = uint64_view[starts + (length - n_remaining)]
        if n_remaining >= 4:
            state = (
                _rotate_left(state ^ (tail & 0xFFFFFFFF) * _PRIME_1, 23) * _PRIME_2
                + _PRIME_3
            )
            tail >>= 32
        for _ in range(n_remaining % 4):
            state = _rotate_left(state ^ (tail & 0xFF) * _PRIME_5, 11) * _PRIME_1
            tail >>= 8
    state = (state ^ (state >> 33)) * _PRIME_2
    state = (state ^ (state >> 29)) * _PRIME_3
    return state ^ (state >> 32)


def _rotate_left(values: np.ndarray, n_bits: int) -> np.ndarray:
    return (values << n_bits) | (values >> (64 - n_bits))
