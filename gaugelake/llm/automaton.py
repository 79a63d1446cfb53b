"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each observed history is a state, and the empty history is the root. Each observed n-gram is an
arc from its history, labelled with its last token and weighted with its smoothed
log-probability. If a state has no arc for a token, its failure arc leads to the next shorter
history at the cost of the backoff weight.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from gaugelake.llm.arrays import GOLDEN_RATIO_64

ROOT_STATE = 0

_LANE_TOKENS = 32
_NO_LABEL = 2**31 - 1


@dataclass(frozen=True)
class Smoothing:
    """Interpolation with a Dirichlet prior (MacKay and Peto, 1995), down to add-one unigrams.

    For a history with count `c`, the lower-order distribution gets `prior * c ** growth`
    pseudo-counts. `growth` models the continued appearance of new successors, as in Heaps' law.
    """

    prior: float = 4.0
    growth: float = 0.8

    def backoff(self, counts: np.ndarray) -> np.ndarray:
        """Return the probability mass that histories with these counts reserve for lower orders."""
        return self.prior / (self.prior + counts ** (1 - self.growth))


@dataclass(frozen=True)
class NgramLevel:
    """Distinct n-grams of one order. `prefix` and `suffix` are indices into the (n-1)-gram level.

    Unigrams are their own labels, and have the single empty n-gram as both prefix and suffix.
    """

    counts: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    label: np.ndarray


class KeyIndex:
    """A hash table of distinct 64-bit keys with vectorized construction and lookup.

    On a collision, one key keeps the slot and the rest overflow to a smaller table with a different
    hash function. The slot is flagged, so most lookups of a missing key need only one probe.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._keys, self._tables = keys, []
        indices = np.arange(len(keys), dtype=np.int32)
        while len(keys):
            bits = len(keys).bit_length() + 1
            slots = _hash_to_slots(keys, bits, len(self._tables))
            table = np.zeros(1 << bits, np.int32)
            has_overflow = np.zeros(1 << bits, bool)
            table[slots] = indices
            displaced = np.flatnonzero(table.take(slots) != indices)
            has_overflow[slots[displaced]] = True
            self._tables.append((bits, table, has_overflow))
            keys = keys[displaced]
            indices = indices[displaced]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the indexed array, or -1 if it is missing."""
        result = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for depth, (bits, table, has_overflow) in enumerate(self._tables):
            slots = _hash_to_slots(keys, bits, depth)
            indices = table.take(slots)
            is_miss = self._keys.take(indices) != keys
            result[pending] = np.where(is_miss, -1, indices)
            to_probe = np.flatnonzero(is_miss & has_overflow.take(slots))
            if not len(to_probe):
                break
            keys, pending = keys[to_probe], pending[to_probe]
        return result


class BackoffAutomaton:
    """The part of a model covered by the given n-grams. The `end` token marks document boundaries."""

    def __init__(
        self,
        levels: list[NgramLevel],
        end: int,
        n_tokens: int,
        vocab_size: int,
        smoothing: Smoothing,
    ) -> None:
        self._history = len(levels) - 1
        self._unknown = -np.log10(n_tokens + vocab_size + 1)
        # States are numbered by n-gram order, lowest order first.
        self._first_state = np.cumsum(
            [ROOT_STATE, 1, *(len(level.counts) for level in levels)]
        )

        probs = (levels[0].counts + 1) / (n_tokens + vocab_size + 1)
        arcs = [self._arcs(1, levels[0], probs, end)]
        failures = [(np.array([ROOT_STATE]), np.zeros(1))]
        for order, (histories, level) in enumerate(pairwise(levels), 2):
            backoff = smoothing.backoff(histories.counts)
            mass_per_count = (1 - backoff) / np.maximum(histories.counts, 1)
            backoff_probs = backoff[level.prefix] * probs[level.suffix]
            probs = level.counts * mass_per_count[level.prefix] + backoff_probs
            arcs.append(self._arcs(order, level, probs, end))
            failures.append(
                (self._first_state[order - 2] + histories.suffix, np.log10(backoff))
            )
        keys, self._weights, self._targets = map(np.concatenate, zip(*arcs))
        self._index = KeyIndex(keys)
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failures)
        )

    def log10_probabilities(self, labels: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability given the preceding tokens, starting at the root.

        To vectorize the transitions, tokens are split into lanes that advance in lockstep. A state depends
        only on the last few tokens, so each lane finds its initial state by starting that many tokens early.
        """
        lane_starts = np.arange(0, len(labels), _LANE_TOKENS)
        # The padding label has no arc, so it leaves the first lane at the root.
        padded = np.pad(
            labels, (self._history, _LANE_TOKENS), constant_values=_NO_LABEL
        )
        states = np.full(len(lane_starts), ROOT_STATE)
        weights = []
        for step in range(self._history + _LANE_TOKENS):
            weights.append(self._advance(states, padded[lane_starts + step]))
        return np.column_stack(weights[self._history :]).ravel()[: len(labels)]

    def _arcs(
        self, order: int, level: NgramLevel, probs: np.ndarray, end: int
    ) -> tuple[np.ndarray, ...]:
        """Return the arc keys, weights and target states for a level's observed n-grams."""
        observed = np.flatnonzero(level.counts)
        if order <= self._history:
            targets = self._first_state[order] + observed
        else:
            targets = self._first_state[order - 1] + level.suffix[observed]
        if self._history:
            targets[level.label[observed] == end] = self._first_state[1] + end
        keys = _arc_keys(
            self._first_state[order - 1] + level.prefix[observed], level.label[observed]
        )
        return keys, np.log10(probs[observed]), targets.astype(np.int32)

    def _advance(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance each state in place on its label, following failure arcs as needed; return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._index.find(_arc_keys(states[pending], labels[pending]))
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            pending = pending[arcs < 0]
            weights[matched] += self._weights[matched_arcs]
            states[matched] = self._targets[matched_arcs]

            at_root = states[pending] == ROOT_STATE
            weights[pending[at_root]] += self._unknown
            pending = pending[~at_root]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return weights


def _hash_to_slots(keys: np.ndarray, bits: int, depth: int) -> np.ndarray:
    hashes = keys.view(np.uint64) * np.uint64(
        pow(int(GOLDEN_RATIO_64), depth + 1, 2**64)
    )
    hashes >>= np.uint64(64 - bits)
    return hashes.view(np.int64)


def _arc_keys(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | labels
