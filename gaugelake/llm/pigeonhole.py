"""Partition-based signatures for set similarity joins (Deng et al., 2015).

Two sets with Jaccard similarity t differ in at most d = (|X| + |Y|)(1 - t) / (1 + t) elements.
Partition the hash space into segments and allocate a budget of d + 1 across them, at most 2 each.
By the pigeonhole principle, the sets differ in some segment by less than its allocation. A segment
allocated 1 therefore only probes for an identical subset, and a segment allocated 2 also probes for
subsets one deletion away. The budget is allocated to minimize the number of candidates.

Sets with a size in [2^b, 2^(b+1)) belong to size band b, which determines the number of segments.
A set that could match one in the next lower band is also included in that band.
"""

from dataclasses import dataclass

import numpy as np

from gaugelake.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    segment_sums,
)
from gaugelake.llm.blocks import KeyCounts
from gaugelake.llm.exchange import assign_shards

# A bucket holds either the sets with a given full subset, or those that match it after one deletion.
_WHOLE = np.uint64(0)
_AFTER_DELETION = np.uint64(1)


@dataclass(frozen=True)
class Postings:
    """Inverted index entries: sets and the buckets they are indexed in or probe."""

    sets: np.ndarray
    buckets: np.ndarray
    is_probe: np.ndarray


class Segments:
    """A batch of sorted hash sets, each partitioned into segments for one or two size bands.

    Each (set, band) pair is a view. `subsets` holds one signature per segment of each view.
    """

    def __init__(
        self, hashes: np.ndarray, offsets: np.ndarray, threshold_percent: int
    ) -> None:
        self._percent = threshold_percent
        sizes = np.diff(offsets)
        self._n_sets = len(sizes)
        non_empty = np.flatnonzero(sizes)
        primary_band = _size_band(sizes[non_empty])
        min_band = _size_band(-(-sizes[non_empty] * threshold_percent // 100))
        needs_lower_band = min_band < primary_band
        self._sets = np.append(non_empty, non_empty[needs_lower_band])
        self._bands, self._sizes = (
            np.append(primary_band, min_band[needs_lower_band]),
            sizes[self._sets],
        )

        n_segments = self._segments_in(self._bands)
        self._first_segment = lengths_to_offsets(n_segments)
        self._view_of = offsets_to_segment_ids(self._first_segment)
        self._elements = hashes[ranges(offsets[self._sets], self._sizes)]
        self._segment_of = assign_shards(
            self._elements, np.repeat(n_segments, self._sizes)
        )
        self._segment_of += np.repeat(self._first_segment[:-1], self._sizes)
        self._first_element = lengths_to_offsets(
            np.bincount(self._segment_of, minlength=len(self._view_of))
        )

        # A subset's signature is the salted sum of its elements, so a deletion is a subtraction.
        salts = mix64(
            (self._bands[self._view_of] + 1) << 40
            | ranges(np.zeros_like(n_segments), n_segments)
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(self._elements))
        self.subsets = salts + np.diff(prefix_sums[self._first_element])

    def count_subsets(self) -> KeyCounts:
        """Count the occurrences of each subset signature."""
        return np.unique(self.subsets, return_counts=True)

    def count_neighbourhoods(self) -> KeyCounts:
        """Count each signature's occurrences as a full subset and as a subset after one deletion."""
        keys, *index_arrays = self._neighbourhoods()
        return keys, np.stack(
            [np.bincount(indices, minlength=len(keys)) for indices in index_arrays]
        )

    def may_have_partners(self, subset_counts: np.ndarray) -> np.ndarray:
        """Return a mask that is false for sets whose whole budget could go to segments no other set shares."""
        is_unique = (subset_counts == 1)[
            np.unique(self.subsets, return_inverse=True)[1]
        ]
        is_primary_band = self._bands == _size_band(self._sizes)
        max_match_size = np.where(
            is_primary_band, self._sizes * 100 // self._percent, (2 << self._bands) - 1
        )
        may_match = segment_sums(is_unique, self._first_segment) <= self._differences(
            self._sizes, max_match_size
        )
        return np.bincount(self._sets[may_match], minlength=self._n_sets) > 0

    def allocate(self, counts: np.ndarray) -> tuple[Postings, np.ndarray]:
        """Build the index entries and probes that pair each set with all similar sets of equal or smaller size.

        `counts` holds the corpus-wide totals from `count_neighbourhoods`. Entries that no probe can match
        are pruned. Also returns the fraction of each set's segments that are unique to it.
        """
        keys, subset_indices, deletion_indices = self._neighbourhoods()
        n_exact = counts[0][subset_indices] - 1
        n_supersets = counts[1][subset_indices]
        n_subsets = counts[0][deletion_indices]
        allocation = self._cheapest_points(
            n_exact, n_supersets + segment_sums(n_subsets, self._first_element)
        )

        sets = self._sets[self._view_of]
        deletions = keys[deletion_indices]
        deletion_sets = sets[self._segment_of]
        is_fuzzy = allocation == 2
        # Each tuple is (sets, buckets, keep mask, probe mask). They cover the full subsets, their
        # deletions, and the two directions in which a segment allocated 2 probes one deletion away.
        posting_lists = (
            (
                sets,
                self.subsets + _WHOLE,
                (n_exact > 0) | (n_supersets > 0),
                (n_exact > 0) & (allocation > 0),
            ),
            (
                deletion_sets,
                deletions + _AFTER_DELETION,
                n_subsets > 0,
                np.zeros(len(deletions), bool),
            ),
            (
                sets,
                self.subsets + _AFTER_DELETION,
                is_fuzzy & (n_supersets > 0),
                is_fuzzy,
            ),
            (
                deletion_sets,
                deletions + _WHOLE,
                is_fuzzy[self._segment_of] & (n_subsets > 0),
                n_subsets > 0,
            ),
        )
        columns = zip(
            *(
                (ids[mask], buckets[mask], is_probe[mask])
                for ids, buckets, mask, is_probe in posting_lists
            )
        )
        n_unique, n_segments = (
            np.bincount(sets, weights, self._n_sets) for weights in (n_exact == 0, None)
        )
        return Postings(*map(np.concatenate, columns)), n_unique / np.maximum(
            n_segments, 1
        )

    def _cheapest_points(
        self, exact_costs: np.ndarray, fuzzy_costs: np.ndarray
    ) -> np.ndarray:
        """Allocate each view's budget greedily by cost. A segment's exact probe precedes its one-deletion probe."""
        budgets = (
            self._differences(
                self._sizes, np.minimum(self._sizes, (2 << self._bands) - 1)
            )
            + 1
        )
        costs = np.append(2 * exact_costs, 2 * np.maximum(exact_costs, fuzzy_costs) + 1)
        by_view_and_cost = np.argsort(
            np.tile(self._view_of, 2) << 40 | costs, kind="stable"
        )
        selected = by_view_and_cost[ranges(2 * self._first_segment[:-1], budgets)]
        return np.bincount(
            selected % max(1, len(self.subsets)), minlength=len(self.subsets)
        )

    def _neighbourhoods(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct signatures and the indices into them of the subsets and of the deletions."""
        deletions = self.subsets[self._segment_of] - self._elements
        keys, inverse = np.unique(
            np.append(self.subsets, deletions), return_inverse=True
        )
        return keys, inverse[: len(self.subsets)], inverse[len(self.subsets) :]

    def _differences(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        return (sizes + other_sizes) * (100 - self._percent) // (100 + self._percent)

    def _segments_in(self, bands: np.ndarray) -> np.ndarray:
        """Return each band's segment count: 25% above its maximum budget, so costly segments can be skipped."""
        max_size = 2 << bands
        return self._differences(max_size, max_size * 100 // self._percent) * 5 // 4 + 2


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1
