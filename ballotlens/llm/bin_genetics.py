"""Grouping genetic algorithm for bin packing (Falkenauer, 1996), run on a single island of an island model.

A packing is an array that maps each item to its bin index. Bin indices are contiguous and start at 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np

UNASSIGNED = -1
INJECTED_BINS = 6
DISSOLVED_BINS = 2
INITIAL_POPULATION_NOISE = 0.02
MAX_SWAPS = 24


class Island:
    """A population of candidate packings for the same set of items."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, size: int, rng: np.random.Generator
    ) -> None:
        self.lengths = lengths
        self.capacity = capacity
        self.size = size
        self.random = rng
        self.population: list[np.ndarray] = []
        self._costs: list[tuple[int, float]] = []
        self._fewest_bins = bin_count_lower_bound(lengths, capacity)

    @property
    def is_solved(self) -> bool:
        """Whether the best packing reaches the lower bound on the bin count and is therefore optimal."""
        return bool(self._costs) and self._costs[0][0] <= self._fewest_bins

    def admit(self, packings: Iterable[np.ndarray]) -> None:
        """Add packings to the population and keep the ``size`` fittest, sorted best first.

        Packings are ranked by fewest bins, then by most uneven loads. On a tie, only the existing one is kept.
        """
        for packing in packings:
            loads = self._loads(packing)
            cost = len(loads), -float(loads @ loads)
            if cost not in self._costs:
                rank = bisect_left(self._costs, cost)
                self._costs.insert(rank, cost)
                self.population.insert(rank, packing)
                del self._costs[self.size :], self.population[self.size :]

    def found(self) -> None:
        """Initialize the population with best-fit decreasing, using exact and slightly perturbed item orders."""
        empty_packing = np.full(len(self.lengths), UNASSIGNED)
        for noise in np.linspace(0, INITIAL_POPULATION_NOISE, self.size):
            order = np.argsort(
                -self.lengths * self.random.normal(1, noise, len(empty_packing)),
                kind="stable",
            )
            self.admit([self._best_fit(empty_packing, order)])

    def evolve(self, generations: int) -> None:
        """Run one crossover and one mutation per generation, choosing parents by binary tournament selection."""
        for _ in range(generations):
            if self.is_solved:
                return
            ranks = self.random.integers(len(self.population), size=(2, 2)).min(axis=1)
            receiver, donor = (self.population[rank] for rank in ranks)
            self.admit([self.cross(receiver, donor), self.mutate(receiver)])

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting whole donor bins that are fuller than the receiver's bins for the same items.

        Receiver bins that contain an injected item are removed, and their remaining items are repacked.
        """
        gain = self._loads(donor)[donor] - self._loads(receiver)[receiver]
        candidate_items = np.argsort(
            -gain * self.random.random(len(gain)), kind="stable"
        )[:INJECTED_BINS]
        is_injected = np.isin(donor, donor[candidate_items[gain[candidate_items] > 0]])
        child = np.where(np.isin(receiver, receiver[is_injected]), UNASSIGNED, receiver)
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self._repair(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, favoring the emptiest, and repack their items."""
        free_space = self.capacity - self._loads(packing)
        removed_bins = np.argsort(
            -free_space * self.random.random(len(free_space)), kind="stable"
        )[:DISSOLVED_BINS]
        return self._repair(
            np.where(np.isin(packing, removed_bins), UNASSIGNED, packing)
        )

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:]

    def _repair(self, packing: np.ndarray) -> np.ndarray:
        """Swap unassigned items with smaller packed ones where they fit, then place the rest using best fit."""
        is_used = np.append(self._loads(packing) > 0, False)
        packing = np.where(
            is_used[packing], np.cumsum(is_used)[packing] - 1, UNASSIGNED
        )
        free_space = np.append(self.capacity - self._loads(packing), 0)
        for item in np.flatnonzero(packing == UNASSIGNED):
            swap_candidates = np.flatnonzero(free_space[packing] > 0)
            for _ in range(MAX_SWAPS):
                gain = self.lengths[item] - self.lengths[swap_candidates]
                gain[gain > free_space[packing[swap_candidates]]] = 0
                if gain.max(initial=0) <= 0:
                    break
                swap_item = swap_candidates[gain.argmax()]
                free_space[packing[swap_item]] -= gain.max()
                packing[item], packing[swap_item], item = (
                    packing[swap_item],
                    UNASSIGNED,
                    swap_item,
                )
        unassigned_items = np.flatnonzero(packing == UNASSIGNED)
        return self._best_fit(
            packing,
            unassigned_items[
                np.argsort(-self.lengths[unassigned_items], kind="stable")
            ],
        )

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item, in order, to the fullest bin with enough space, opening a new bin if there is none."""
        free_space = (self.capacity - self._loads(packing)).astype(np.int64)
        open_bins = sorted(
            zip(
                free_space[free_space > 0].tolist(),
                np.flatnonzero(free_space > 0).tolist(),
            )
        )
        n_bins, assignments = len(free_space), []
        for length in self.lengths[items].tolist():
            position = bisect_left(open_bins, (length, 0))
            available, bin_idx = (
                open_bins.pop(position)
                if position < len(open_bins)
                else (self.capacity, n_bins)
            )
            n_bins = max(n_bins, bin_idx + 1)
            assignments.append(bin_idx)
            if available > length:
                insort(open_bins, (available - length, bin_idx))
        packing = packing.copy()
        packing[items] = assignments
        return packing


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute the Martello-Toth L2 lower bound on the number of bins.

    For each threshold up to half the capacity, items shorter than the threshold are ignored, so an item that
    leaves less free space than the threshold counts as a full bin.
    """
    sorted_lengths = np.sort(lengths)
    prefix_sums = np.concatenate(([0], np.cumsum(sorted_lengths)))
    cutoffs = np.unique(np.append(sorted_lengths[2 * sorted_lengths <= capacity], 0))
    start = np.searchsorted(sorted_lengths, cutoffs)
    end = np.searchsorted(sorted_lengths, capacity - cutoffs, "right")
    volume_bounds = (
        len(sorted_lengths)
        - end
        + -((prefix_sums[start] - prefix_sums[end]) // capacity)
    )
    return int(
        max(volume_bounds.max(), np.count_nonzero(2 * sorted_lengths > capacity))
    )
