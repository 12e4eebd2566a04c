"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a whole bin. A *packing* is an array holding the bin index of each item, with items
sorted by decreasing length.
"""

from __future__ import annotations

import bisect
from collections.abc import Sequence

import numpy as np

UNASSIGNED = -1

# Per-child limits on bins injected from the donor and least-filled bins removed from the receiver.
MAX_INJECTED_BINS = 8
MAX_REMOVED_BINS = 6


class Island:
    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]) -> None:
        self._lengths, self._capacity = lengths, capacity
        self._random = np.random.default_rng(seed)
        volume_bound = -(-int(lengths.sum()) // capacity)
        self.fewest_possible = max(1, volume_bound, int((2 * lengths > capacity).sum()))

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus a fraction that rewards a mix of full and near-empty bins."""
        fill_ratios = self._loads(packing) / self._capacity
        return len(fill_ratios) - float(np.square(fill_ratios).mean()) / 2

    def is_optimal(self, packing: np.ndarray) -> bool:
        return packing.max() + 1 <= self.fewest_possible

    def evolve(
        self, packings: Sequence[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Return the population, best first, after ``n_children`` crossovers or once optimal."""
        initial = packings or [self._founder(noise=0)]
        ranked = sorted(
            ((self.cost(packing), packing) for packing in initial), key=_get_cost
        )[:size]
        for _ in range(size - len(ranked) + n_children):
            if self.is_optimal(ranked[0][1]):
                break
            if len(ranked) < size:
                child = self._founder(noise=self._random.uniform(0.05, 1))
            else:
                receiver, opponent, donor = self._random.integers(len(ranked), size=3)
                child = self.cross(ranked[min(receiver, opponent)][1], ranked[donor][1])
            if (cost := self.cost(child)) not in map(_get_cost, ranked):
                bisect.insort(ranked, (cost, child), key=_get_cost)
                del ranked[size:]
        return [packing for _, packing in ranked]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's fullest bins and reinsert displaced items using best fit.

        Receiver bins containing an injected item are removed, so no item is packed twice.
        A few of the receiver's least-filled bins are also removed as a mutation.
        """
        injected = np.isin(
            donor, self._draw(np.argsort(-self._loads(donor)), MAX_INJECTED_BINS)
        )
        least_filled = self._draw(np.argsort(self._loads(receiver)), MAX_REMOVED_BINS)
        displaced = np.isin(receiver, np.append(receiver[injected], least_filled))
        child = np.where(displaced, UNASSIGNED, receiver)
        child[injected] = receiver.max() + 1 + donor[injected]
        return self._best_fit(child, noise=self._random.choice([0, 0.3]))

    def _founder(self, noise: float) -> np.ndarray:
        return self._best_fit(np.full(len(self._lengths), UNASSIGNED, np.int32), noise)

    def _best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Place unassigned items using best-fit decreasing, with ``noise`` perturbing the order."""
        assigned = packing != UNASSIGNED
        unassigned = np.flatnonzero(packing == UNASSIGNED)
        packing[assigned] = np.unique(packing[assigned], return_inverse=True)[1]
        priority = self._lengths[unassigned] * self._random.lognormal(
            0, noise, len(unassigned)
        )
        unassigned = unassigned[np.argsort(-priority, kind="stable")]
        residuals = self._capacity - np.bincount(
            packing[assigned], self._lengths[assigned]
        ).astype(int)
        min_length = self._lengths[unassigned].min(initial=self._capacity)
        n_bins = len(residuals)
        usable = np.flatnonzero(residuals >= min_length)
        open_bins = sorted(
            zip(residuals[usable].tolist(), usable.tolist(), strict=True)
        )
        for item, length in zip(
            unassigned.tolist(), self._lengths[unassigned].tolist(), strict=True
        ):
            if (index := bisect.bisect_left(open_bins, (length, 0))) < len(open_bins):
                residual, bin_id = open_bins.pop(index)
            else:
                residual = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            packing[item] = bin_id
            if residual - length >= min_length:
                bisect.insort(open_bins, (residual - length, bin_id))
        return packing

    def _draw(self, bins: np.ndarray, max_samples: int) -> np.ndarray:
        """Sample up to ``max_samples`` bins with replacement, biased towards earlier entries."""
        quantiles = self._random.random(self._random.integers(1, max_samples + 1)) ** 3
        return bins[(quantiles * len(bins)).astype(int)]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._lengths)


def _get_cost(entry: tuple[float, np.ndarray]) -> float:
    return entry[0]
