"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), for a single island population.

A packing is an array mapping each item to its bin, with bins numbered consecutively from 0. Genes
are whole bins, so offspring inherit good item groupings rather than item order.
"""

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
# Maximum number of bins injected per crossover, and number of bins emptied per mutation.
_INJECTED_BINS = 12
_DISSOLVED_BINS = 6


class Island:
    """Evolves packings for items of the given `sizes`, each between 1 and `capacity`."""

    def __init__(
        self, sizes: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._sizes = sizes
        self._capacity = capacity
        self._random = rng
        self._fewest_bins = lower_bound(sizes, capacity)

    def first_generation(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: one best-fit decreasing packing, the rest seeded with full bins."""
        unassigned = np.full(len(self._sizes), _UNASSIGNED)
        population = [self._best_fit(unassigned)]
        while len(population) < population_size and not self.is_optimal(population[-1]):
            population.append(self._best_fit(self._fill_exactly(unassigned)))
        return population

    def evolve(
        self, population: list[np.ndarray], max_size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the `max_size` fittest packings, best first."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population), key=_first
        )[:max_size]
        for _ in range(n_offspring):
            if self.is_optimal(ranked[0][1]):
                break
            # Select each parent by binary tournament.
            host, donor = (
                ranked[min(pair)][1]
                for pair in self._random.integers(len(ranked), size=(2, 2))
            )
            child = self.mutate(self.cross(host, donor))
            cost = self.cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                insort(ranked, (cost, child), key=_first)
                del ranked[max_size:]
        return [packing for _, packing in ranked]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost to minimize: fewer bins, then more uneven loads (closer to freeing a bin)."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Return whether the packing reaches the lower bound on the number of bins."""
        return packing.max() + 1 <= self._fewest_bins

    def cross(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting well-filled bins from `donor` into `host`.

        Host bins that would duplicate an injected item are removed, and their remaining items are
        reinserted by best fit. Donor bins are preferred if their items are in less full host bins.
        """
        donor_loads = self._fills(donor)
        gains = np.bincount(donor, donor_loads[donor] - self._fills(host)[host])
        weights = np.where(
            donor_loads >= np.median(donor_loads), np.maximum(gains, 0) + 1, 0
        )
        count = self._random.integers(1, _INJECTED_BINS + 1)
        injected = np.isin(donor, self._draw(weights, count))
        child = np.where(np.isin(host, host[injected]), _UNASSIGNED, host)
        child[injected] = donor[injected] + host.max() + 1
        return self._best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few random bins, biased toward underfilled ones, and reinsert their items."""
        emptied = self._draw(self._capacity - self._fills(packing) + 1, _DISSOLVED_BINS)
        return self._best_fit(
            self._fill_exactly(
                np.where(np.isin(packing, emptied), _UNASSIGNED, packing)
            )
        )

    def _draw(self, weights: np.ndarray, count: int) -> np.ndarray:
        count = min(count, np.count_nonzero(weights))
        return self._random.choice(
            len(weights), count, replace=False, p=weights / weights.sum()
        )

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._sizes)[1:].astype(np.int64)

    def _homeless(self, packing: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(packing == _UNASSIGNED)
        return items[np.argsort(-self._sizes[items], kind="stable")]

    def _best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Put each unassigned item, largest first, into the fullest bin it fits (best-fit decreasing)."""
        packing, loads, items = (
            packing.copy(),
            self._fills(packing),
            self._homeless(packing),
        )
        sizes = self._sizes[items].tolist()
        usable = np.flatnonzero(
            (loads > 0) & (loads <= self._capacity - min(sizes, default=self._capacity))
        )
        open_bins = sorted(
            zip((self._capacity - loads[usable]).tolist(), usable.tolist())
        )
        n_bins = len(loads)
        for item, size in zip(items.tolist(), sizes):
            index = bisect_left(open_bins, (size, 0))
            free_space, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self._capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            packing[item] = bin_id
            if free_space - size >= sizes[-1]:
                insort(open_bins, (free_space - size, bin_id))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _fill_exactly(self, packing: np.ndarray) -> np.ndarray:
        """Open a bin for each unassigned item, largest first, if one or two others fill it exactly."""
        packing, items, n_bins = (
            packing.copy(),
            self._homeless(packing),
            packing.max() + 1,
        )
        items_by_size: dict[int, list[int]] = {}
        for item, size in zip(items.tolist(), self._sizes[items].tolist()):
            items_by_size.setdefault(size, []).append(item)
        size_counts = np.bincount(self._sizes[items], minlength=self._capacity + 1)
        for size in items_by_size:
            while size_counts[size]:
                size_counts[size] -= 1
                seed_item = items_by_size[size].pop()
                complement_sizes = self._complement(size_counts, self._capacity - size)
                for complement_size in complement_sizes:
                    size_counts[complement_size] -= 1
                    packing[seed_item] = packing[
                        items_by_size[complement_size].pop()
                    ] = n_bins
                n_bins += bool(complement_sizes)
        return packing

    def _complement(self, size_counts: np.ndarray, free_space: int) -> tuple[int, ...]:
        """Return one or two available sizes that sum to `free_space`, or an empty tuple if none do."""
        if size_counts[free_space]:
            return (free_space,)
        half = free_space // 2
        pairs = (
            size_counts[: half + 1]
            * size_counts[free_space - half : free_space + 1][::-1]
        )
        if 2 * half == free_space and size_counts[half] < 2:
            pairs[half] = 0
        choices = pairs.nonzero()[0]
        if not len(choices):
            return ()
        # Prefer two medium-sized items, since small ones are needed to fill the last gaps.
        smaller = int(choices[int(len(choices) * self._random.random() ** 0.25)])
        return smaller, free_space - smaller


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
    counts = np.bincount(sizes, minlength=capacity + 2)
    suffix_counts = np.cumsum(counts[::-1])[::-1]
    suffix_volumes = np.cumsum((counts * np.arange(len(counts)))[::-1])[::-1]
    # Items that leave less than `min_size` free can't share a bin with any item of that size or larger.
    min_size = np.arange(1, (capacity + 1) // 2 + 1)
    large_size = capacity - min_size + 1
    shared_volume = suffix_volumes[min_size] - suffix_volumes[large_size]
    return int((suffix_counts[large_size] - (-shared_volume // capacity)).max())


def _first(pair: tuple) -> tuple:
    return pair[0]
