"""A single island of a grouping genetic algorithm for bin packing (Falkenauer 1996).

A packing maps each item to a bin index. Genes are whole bins: crossover takes well-filled bins from
one parent, drops the other parent's bins that would duplicate an item, and reinserts the displaced
items with best-fit. Fitness favours fewer bins, then uneven loads, because a nearly empty bin is
the easiest to eliminate.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

UNPLACED = -1
MAX_INJECTED_BINS = 24
MUTATED_BINS = 4


class Island:
    """Evolves a population of packings for one list of item sizes, given in descending order."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: Sequence[int]) -> None:
        self.sizes, self.capacity = sizes, capacity
        self._random = np.random.default_rng(seed)

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Return whether the packing reaches a lower bound on the number of bins.

        The bounds come from the total item size and the number of items larger than half a bin.
        """
        volume_bound = -(-self.sizes.sum() // self.capacity)
        return packing.max() < max(
            volume_bound, np.count_nonzero(2 * self.sizes > self.capacity)
        )

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return the number of bins and the negated sum of squared loads; lower is better."""
        loads = self._loads(packing)
        return len(loads), -float(np.square(loads).sum())

    def founder(self) -> np.ndarray:
        """Build the initial packing with best-fit decreasing, so no result is worse than that."""
        return self.best_fit(
            np.full(len(self.sizes), UNPLACED), np.arange(len(self.sizes))
        )

    def evolve(
        self, packings: Sequence[np.ndarray], size: int, children: int
    ) -> list[np.ndarray]:
        """Breed up to ``children`` offspring and return the ``size`` fittest packings, best first.

        Stops early once a packing is provably optimal. An undersized population is filled with
        heavily mutated copies of its best packing.
        """
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(children):
            ranked = [population[cost] for cost in sorted(population)]
            if self.is_optimal(ranked[0]):
                break
            if len(ranked) < size:
                child = self.mutate(ranked[0], 4 * MAX_INJECTED_BINS)
            else:
                receiver, donor = self._random.integers(len(ranked), size=(2, 2)).min(
                    axis=1
                )
                child = self.mutate(
                    self.cross(ranked[receiver], ranked[donor]), MUTATED_BINS
                )
            population[self.cost(child)] = child
            if len(population) > size:
                del population[max(population)]
        return [population[cost] for cost in sorted(population)[:size]]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the donor's fuller bins into the receiver."""
        loads = self._loads(donor)
        well_filled = self._random.permutation(
            np.flatnonzero(loads >= np.median(loads))
        )
        num_injected = (
            self._random.integers(min(len(well_filled), MAX_INJECTED_BINS)) + 1
        )
        is_injected = np.isin(donor, well_filled[:num_injected])
        child = np.where(np.isin(receiver, receiver[is_injected]), UNPLACED, receiver)
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self.best_fit(child, np.flatnonzero(child == UNPLACED))

    def mutate(self, packing: np.ndarray, num_bins: int) -> np.ndarray:
        """Empty random bins, weighted by free space, and repack their items in perturbed order."""
        weights = self.capacity + 1 - self._loads(packing)
        emptied_bins = np.argsort(self._random.exponential(1 / weights))[:num_bins]
        displaced = np.flatnonzero(np.isin(packing, emptied_bins))
        child = packing.copy()
        child[displaced] = UNPLACED
        noisy_sizes = self.sizes[displaced] * self._random.uniform(
            0.5, 1.5, len(displaced)
        )
        return self.best_fit(child, displaced[np.argsort(-noisy_sizes)])

    def best_fit(self, partial: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Place each item, in order, into the fullest bin it fits in, or open a new bin."""
        is_placed = partial != UNPLACED
        packing = np.zeros(len(partial), np.int32)
        packing[is_placed] = (np.cumsum(np.bincount(partial[is_placed]) > 0) - 1)[
            partial[is_placed]
        ]
        free_space = self.capacity - np.bincount(
            packing[is_placed], self.sizes[is_placed]
        ).astype(np.int64)
        # Encode each bin's free space and index in one integer key, so keys sort by free space.
        num_bins, radix = len(free_space), len(partial)
        bin_keys = np.sort(
            (free_space * radix + np.arange(num_bins))[free_space > 0]
        ).tolist()
        for item, size in zip(items.tolist(), self.sizes[items].tolist()):
            best_index = bisect_left(bin_keys, size * radix)
            if best_index < len(bin_keys):
                bin_key = bin_keys.pop(best_index)
            else:
                bin_key = self.capacity * radix + num_bins
                num_bins = num_bins + 1
            packing[item] = bin_key % radix
            insort(bin_keys, bin_key - size * radix)
        return packing

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.sizes)
