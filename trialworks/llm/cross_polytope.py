"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al., 2015).

A unit vector is pseudo-randomly rotated by three rounds of random sign flips and a fast Hadamard
transform, then hashed to the nearest signed axis. Several such hashes combine into a bucket ID in
one table. A query probes its own bucket and the buckets of the next-nearest axes.
"""

from __future__ import annotations

import math

import numpy as np

ROTATION_STEPS = 3


class CrossPolytopeHash:
    """LSH tables with at least ``min_buckets`` buckets each, for vectors of norm up to ``radius``.

    Maximum inner product search is reduced to angular search: each indexed vector gets an extra
    coordinate that brings its norm to ``radius``, and queries are zero-padded (Neyshabur and
    Srebro, 2015).
    """

    def __init__(
        self, dimension: int, radius: float, n_tables: int, min_buckets: int, seed: int
    ):
        self.dimension = dimension
        self.radius = radius
        self.n_tables = n_tables
        self._width = 1 << dimension.bit_length()
        # The last polytope uses only as many axes as are needed to reach min_buckets.
        self._n_axes, self.n_buckets = [self._width], 2 * self._width
        while self.n_buckets < min_buckets:
            self._n_axes.append(
                min(self._width, math.ceil(min_buckets / self.n_buckets / 2))
            )
            self.n_buckets *= 2 * self._n_axes[-1]
        shape = (n_tables, len(self._n_axes), ROTATION_STEPS, self._width, 1)
        signs = np.random.default_rng(seed).choice([-1, 1], shape)
        self._signs = (signs / math.sqrt(self._width)).astype(np.float32)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each indexed vector's bucket ID in each table. IDs are unique across tables."""
        scaled = vectors / self.radius
        extra_coordinate = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
        return self._best_buckets(np.column_stack([scaled, extra_coordinate]), 1)[
            :, :, 0
        ]

    def probes(self, queries: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the buckets most likely to contain neighbours, per query and table, best first."""
        unit_vectors = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        return self._best_buckets(unit_vectors, n_probes)

    def _best_buckets(self, unit_vectors: np.ndarray, n_best: int) -> np.ndarray:
        columns = np.zeros((self._width, len(unit_vectors)), np.float32)
        columns[: unit_vectors.shape[1]] = unit_vectors.T
        buckets_by_table = []
        for table_id, rotations in enumerate(self._signs):
            buckets = np.full((len(unit_vectors), 1), table_id)
            costs = np.zeros((len(unit_vectors), 1), np.float32)
            for signs, n_axes in zip(rotations, self._n_axes, strict=True):
                projections = rotate(columns, signs)[:n_axes].T
                projections = np.hstack([projections, -projections])
                axes, axis_costs = _select_lowest_costs(
                    np.square(projections.max(axis=1, keepdims=True) - projections),
                    n_best,
                )
                candidates = buckets[:, :, None] * 2 * n_axes + axes[:, None]
                total_costs = costs[:, :, None] + axis_costs[:, None]
                best_indices, costs = _select_lowest_costs(
                    total_costs.reshape(len(unit_vectors), -1), n_best
                )
                buckets = np.take_along_axis(
                    candidates.reshape(len(unit_vectors), -1), best_indices, axis=1
                )
            buckets_by_table.append(buckets)
        return np.stack(buckets_by_table, axis=1)


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate each column. Each row of ``signs`` must be scaled so the transform preserves norms."""
    for step_signs in signs:
        columns = hadamard_transform(columns * step_signs)
    return columns


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform in place. Column length must be a power of two."""
    for level in range(len(columns).bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return columns


def _select_lowest_costs(costs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    if n == 1:
        indices = costs.argmin(axis=1, keepdims=True)
    else:
        indices = np.argsort(costs, axis=1, kind="stable")[:, :n]
    return indices, np.take_along_axis(costs, indices, axis=1)
