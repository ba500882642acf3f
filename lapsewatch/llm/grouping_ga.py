"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to its bin, with bins numbered consecutively from 0. Genes are
whole bins, so offspring inherit well-filled bins rather than list positions.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1

# Maximum fraction of the donor's bins injected per crossover, and number of bins emptied per mutation.
_MAX_INJECTED_SHARE = 0.05
_MUTATED_BINS = 4

# Maximum unassigned items considered per swap, and maximum swaps per repair.
_OFFERED_ITEMS, _EXCHANGES = 24, 8


@dataclass
class Island:
    """Genetic operators and random state for one population. Item ``lengths`` are in descending order."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def found(self, size: int) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing, then increasingly perturbed item orders."""
        empty_packing = np.full(len(self.lengths), _UNASSIGNED)
        population = [self.best_fit(empty_packing, np.arange(len(self.lengths)))]
        while len(population) < size and not self.is_optimal(population[0]):
            perturbed = self.lengths * self.random.lognormal(
                sigma=0.01 * len(population), size=len(self.lengths)
            )
            population.append(self.best_fit(empty_packing, np.argsort(-perturbed)))
        return population

    def evolve(
        self, population: list[np.ndarray], num_children: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the population sorted by descending fitness.

        A child replaces the least fit packing if its score is higher and not already in the population.
        """
        population, scores = list(population), [
            self.fitness(packing) for packing in population
        ]
        for _ in range(num_children if len(population) > 1 else 0):
            if -max(scores)[0] == self.fewest_bins:
                break
            candidates = self.random.permutation(len(population))
            recipient = max(candidates[:-1][:2], key=scores.__getitem__)
            donor = candidates[-1]
            child = self.mutate(self.cross(population[recipient], population[donor]))
            score = self.fitness(child)
            worst = scores.index(min(scores))
            if score > scores[worst] and score not in scores:
                population[worst], scores[worst] = child, score
        return sorted(population, key=self.fitness, reverse=True)

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's fullest bins, empty the recipient's conflicting bins, and repair the result."""
        loads = self.fills(donor)
        num_injected = 1 + int(self.random.random() * _MAX_INJECTED_SHARE * len(loads))
        is_injected = np.isin(
            donor, np.argsort(loads + self.random.random(len(loads)))[-num_injected:]
        )
        child = np.where(
            np.isin(recipient, recipient[is_injected]), _UNASSIGNED, recipient
        )
        child[is_injected] = recipient.max() + 1 + donor[is_injected]
        return self.refit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty the least loaded bin and a few random bins, then reinsert their items."""
        loads = self.fills(packing)
        is_removed = np.isin(
            packing,
            [loads.argmin(), *self.random.integers(len(loads), size=_MUTATED_BINS - 1)],
        )
        return self.refit(np.where(is_removed, _UNASSIGNED, packing))

    def refit(self, partial_packing: np.ndarray) -> np.ndarray:
        """Repair a packing: swap in unassigned items where they fill a bin better, then best-fit the rest."""
        packing = partial_packing.copy()
        for _ in range(_EXCHANGES):
            if not self._exchange(packing):
                break
        return self.best_fit(packing, np.flatnonzero(packing == _UNASSIGNED))

    def _exchange(self, packing: np.ndarray) -> bool:
        """Swap one assigned item for one or two unassigned items, choosing the largest fitness gain."""
        free_space = self.capacity - np.bincount(packing + 1, self.lengths)[packing + 1]
        movable = np.flatnonzero((packing != _UNASSIGNED) & (free_space > 0))
        candidates = self.random.permutation(np.flatnonzero(packing == _UNASSIGNED))[
            :_OFFERED_ITEMS
        ]
        if not len(movable) or not len(candidates):
            return False
        first, second = (
            candidates[indices] for indices in np.triu_indices(len(candidates))
        )
        sizes, pair_idx = np.unique(
            self.lengths[first] + self.lengths[second] * (first != second),
            return_index=True,
        )
        largest_fit = (
            np.searchsorted(sizes, free_space[movable] + self.lengths[movable], "right")
            - 1
        )
        load_gain = np.maximum(sizes[largest_fit] - self.lengths[movable], 0) * (
            largest_fit >= 0
        )
        best = np.argmax(
            load_gain * (load_gain + 2 * (self.capacity - free_space[movable]))
        )
        if load_gain[best]:
            best_pair = pair_idx[largest_fit[best]]
            packing[[first[best_pair], second[best_pair]]] = packing[movable[best]]
            packing[movable[best]] = _UNASSIGNED
        return bool(load_gain[best])

    def best_fit(self, partial_packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of the unassigned ``items``, in order, to the bin where it leaves the least free space."""
        packing = partial_packing.copy()
        is_assigned = partial_packing != _UNASSIGNED
        is_used = np.bincount(partial_packing[is_assigned]) > 0
        packing[is_assigned] = (np.cumsum(is_used) - 1)[partial_packing[is_assigned]]
        free_space = self.capacity - np.bincount(
            packing[is_assigned], self.lengths[is_assigned]
        ).astype(np.int64)
        # Encode each open bin as free space * stride + bin index, so a binary search finds the tightest fit.
        stride = len(packing)
        num_bins = len(free_space)
        assignments = []
        open_bins = np.sort(
            (free_space * stride + np.arange(num_bins))[free_space > 0]
        ).tolist()
        for scaled_length in (self.lengths[items] * stride).tolist():
            position = bisect_left(open_bins, scaled_length)
            if position < len(open_bins):
                encoded_bin = open_bins.pop(position) - scaled_length
            else:
                encoded_bin = self.capacity * stride + num_bins - scaled_length
                num_bins = num_bins + 1
            assignments.append(encoded_bin % stride)
            if encoded_bin >= stride:
                insort(open_bins, encoded_bin)
        packing[items] = assignments
        return packing

    def fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths)

    def fitness(self, packing: np.ndarray) -> tuple[int, float]:
        """Score by fewest bins, then most uneven loads, since a nearly empty bin is easier to eliminate."""
        loads = self.fills(packing)
        return -len(loads), float(np.square(loads).sum())

    @property
    def fewest_bins(self) -> int:
        """Lower bound on the bin count, from the total length and the number of items over half the capacity."""
        return max(
            -(-int(self.lengths.sum()) // self.capacity),
            np.count_nonzero(2 * self.lengths > self.capacity),
        )

    def is_optimal(self, packing: np.ndarray) -> bool:
        return packing.max() + 1 == self.fewest_bins
