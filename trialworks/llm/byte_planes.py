"""Lossless byte-plane compression for rows of integers.

Bytes of equal significance are grouped into a *plane*, since high-order bytes are mostly zero. Each
row stores only the planes it needs. Rows with negative values are zigzag-encoded, which puts the
sign in the lowest bit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Rows = Sequence[np.ndarray]

_LENGTH_BYTES = 4
# Added to a row's plane count to mark the row as signed.
_SIGNED_FLAG = 16
# Each column of flagged rows has a header byte: the flag in the lowest bit, and either the first
# value or ``_OVERFLOW_MARKER`` in the remaining bits.
_OVERFLOW_MARKER = 127


def narrowed(row: np.ndarray) -> np.ndarray:
    """Downcast to the smallest integer dtype that fits the values, unsigned if possible."""
    low = 0 if row.dtype.kind in "bu" else int(row.min(initial=0))
    high = int(row.max(initial=0))
    return row.astype(
        np.min_scalar_type(min(low, ~high) if low else high), "C", copy=False
    )


def delta_encode(values: np.ndarray) -> np.ndarray:
    """Encode values as consecutive differences, which take fewer bytes for increasing sequences."""
    deltas = values.copy()
    deltas[1:] -= values[:-1]
    return deltas


def packed(rows: Rows) -> bytes:
    return next(pack_parts(rows, [(0, len(rows[0]))]))


def pack_parts(rows: Rows, spans: Iterable[tuple[int, int]]) -> Iterator[bytes]:
    """Compress each span of columns into an independent part."""
    layout, byte_views = [len(rows)], []
    for row in map(narrowed, rows):
        if is_signed := row.dtype.kind == "i":
            row = (row << 1 ^ row >> 8 * row.itemsize - 1).view(f"u{row.itemsize}")
        width = -(-int(row.max(initial=0)).bit_length() // 8)
        layout.append(width + _SIGNED_FLAG * is_signed)
        byte_views += [
            row.view(np.uint8)[offset :: row.itemsize] for offset in range(width)
        ]
    planes = np.empty((len(byte_views), len(rows[0])), np.uint8)
    codec = pa.Codec("zstd")
    for plane, byte_view in zip(planes, byte_views, strict=True):
        plane[:] = byte_view
    for start, end in spans:
        body = codec.compress(planes[:, start:end].ravel(), asbytes=True)
        yield (end - start).to_bytes(_LENGTH_BYTES) + bytes(layout) + body


def n_columns(part: bytes) -> int:
    return int.from_bytes(part[:_LENGTH_BYTES])


def unpacked(*parts: bytes) -> list[np.ndarray]:
    """Decode the rows of one or more parts, concatenating the parts column-wise."""
    codec, pieces = pa.Codec("zstd"), []
    for layout, group in itertools.groupby(parts, _read_layout):
        n_planes = sum(type_code % _SIGNED_FLAG for type_code in layout)
        spans = []
        for part in group:
            body = memoryview(part)[_LENGTH_BYTES + 1 + len(layout) :]
            size = n_columns(part)
            data = codec.decompress(body, n_planes * size, asbytes=True)
            spans.append(np.frombuffer(data, np.uint8).reshape(n_planes, size))
        pieces.append(
            [*_decode_rows(np.hstack(spans) if spans[1:] else spans[0], layout)]
        )
    return (
        [*map(_concat_integers, zip(*pieces, strict=True))] if pieces[1:] else pieces[0]
    )


def packed_flagged(rows: Rows) -> bytes:
    """Pack rows where the last row holds boolean flags.

    A column takes one byte if its first value is small and non-negative and its other values are 0.
    """
    first_row, *other_rows, flags = rows
    is_overflow = (first_row < 0) | (first_row >= _OVERFLOW_MARKER)
    for row in other_rows:
        is_overflow |= row != 0
    overflow = np.flatnonzero(is_overflow)
    headers = first_row.astype(np.uint8)
    headers[overflow] = _OVERFLOW_MARKER
    return bundled(
        packed([headers << 1 | flags]), packed([row[overflow] for row in rows[:-1]])
    )


def unpack_with_flags(*parts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode values and flags. Values use a signed dtype with headroom to sum sixteen of them."""
    (headers,), overflow_rows = itertools.starmap(
        unpacked, zip(*map(unbundled, parts), strict=True)
    )
    max_abs = max(
        max(int(row.max(initial=0)), -int(row.min(initial=0))) for row in overflow_rows
    )
    decoded = np.zeros(
        (len(overflow_rows), len(headers)), np.int32 if max_abs < 1 << 27 else np.int64
    )
    decoded[0], overflow = headers >> 1, np.flatnonzero(headers >= 2 * _OVERFLOW_MARKER)
    for row, values in zip(decoded, overflow_rows, strict=True):
        row[overflow] = values
    return decoded, (headers & 1).view(bool)


def bundled(*pieces: bytes) -> bytes:
    return b"".join(
        data for piece in pieces for data in (len(piece).to_bytes(_LENGTH_BYTES), piece)
    )


def unbundled(bundle: bytes) -> Iterator[memoryview]:
    remaining = memoryview(bundle)
    while remaining:
        end = _LENGTH_BYTES + int.from_bytes(remaining[:_LENGTH_BYTES])
        yield remaining[_LENGTH_BYTES:end]
        remaining = remaining[end:]


def _read_layout(part: bytes) -> bytes:
    return bytes(part[_LENGTH_BYTES + 1 : _LENGTH_BYTES + 1 + part[_LENGTH_BYTES]])


def _decode_rows(planes: np.ndarray, layout: bytes) -> Iterator[np.ndarray]:
    plane_iter = iter(planes)
    for type_code in layout:
        is_signed, width = divmod(type_code, _SIGNED_FLAG)
        low_bytes = next(plane_iter) if width else np.zeros(planes.shape[1], np.uint8)
        row = low_bytes.astype(np.min_scalar_type((1 << 8 * width) - 1))
        for offset in range(1, width):
            row.view(np.uint8)[offset :: row.itemsize] = next(plane_iter)
        yield (row >> 1 ^ -(row & 1)).view(f"i{row.itemsize}") if is_signed else row


def _concat_integers(pieces: Rows) -> np.ndarray:
    """Concatenate integer arrays, avoiding NumPy's promotion of mixed signed and uint64 to float."""
    common_dtype = np.result_type(*{piece.dtype for piece in pieces})
    dtype = np.int64 if common_dtype.kind == "f" else common_dtype
    return np.concatenate(pieces, dtype=dtype, casting="unsafe")
