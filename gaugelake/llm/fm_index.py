"""An FM-index (Ferragina and Manzini, 2000) with vectorized batch search."""

import numpy as np

from gaugelake.llm.suffix_array import build_suffix_array

SAMPLE_RATE = 16


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
            != 0
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree in the matrix layout (Claude and Navarro, 2012): one bit vector per level.

    Levels run from the least to the most significant bit, so the leaves are sorted and a traversal
    ends at the count of smaller symbols plus the rank among equal symbols.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the total count of smaller symbols plus the count of equal symbols before each position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for bit, level in enumerate(self._levels):
            is_set = level.at(positions) if symbols is None else symbols >> bit & 1
            ones = level.rank(positions)
            positions = np.where(is_set, level.zeros + ones, positions - ones)
        return positions


class FmIndex:
    """An FM-index over a sequence of positive integers. Stores every `sample_rate`-th suffix position."""

    def __init__(self, text: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        text = np.append(text, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_rate == 0
        self._rows, self._largest = len(text), text.max()
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for the patterns in `symbols` given by `starts` and `lengths`.

        Returns a (2, n) array with the start and exclusive end of each pattern's suffix array range.
        """
        bounds = np.repeat([[0], [self._rows]], len(starts), axis=1)
        active = np.arange(len(starts))
        for suffix_length in range(1, lengths.max(initial=0) + 1):
            next_symbols = symbols[starts[active] + lengths[active] - suffix_length]
            new_bounds = self._preceding.sorted_rank(bounds[:, active], next_symbols)
            bounds[:, active] = new_bounds = new_bounds * (
                (next_symbols > 0) & (next_symbols <= self._largest)
            )
            active = active[
                (new_bounds[0] < new_bounds[1]) & (lengths[active] > suffix_length)
            ]
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self._sampled.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
