"""Suffix array construction by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading q symbols, and each gets a pointer to its bucket.
A bucket whose suffixes share their first `offset` symbols is refined by sorting it on the pointers
of the suffixes that start `offset` symbols later. Pointers are updated immediately, so buckets
refined later in the same pass benefit from the earlier refinements.
"""

import numpy as np

from gaugelake.llm.arrays import change_mask

# Whole buckets are refined in chunks of roughly this many suffixes, for cache locality.
_SUFFIXES_PER_CHUNK = 32 * 1024


def build_suffix_array(
    symbols: np.ndarray, depth: int | None = None, step: int = _SUFFIXES_PER_CHUNK
) -> np.ndarray:
    """Return the suffix start positions of an array of small, non-negative integers, in lexicographic order.

    If `depth` is given, suffixes that share a prefix of that length may appear in any relative order.
    """
    n_symbols = len(symbols)
    if not n_symbols:
        return np.zeros(0, np.int32)
    order, is_bucket_start, offset = _initial_buckets(symbols)
    # A bucket is identified by its first slot in `order`. The empty suffix sorts before all others.
    pointers = np.full(n_symbols + 1, -1, np.int32)
    unsorted_slots = _update_bucket_pointers(
        pointers, order, np.arange(n_symbols, dtype=np.int32), is_bucket_start
    )
    while len(unsorted_slots) and offset < (depth or n_symbols):
        bucket_starts = np.flatnonzero(
            pointers[order[unsorted_slots]] == unsorted_slots
        )
        split_points = bucket_starts[change_mask(bucket_starts // step)][1:]
        unsorted_slots = np.concatenate(
            [
                _refine_buckets(order, pointers, slots, offset)
                for slots in np.split(unsorted_slots, split_points)
            ]
        )
        offset *= 2
    return order


def _initial_buckets(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the suffixes sorted by q-symbol prefix, a bucket start mask, and the largest q that fits a key."""
    n_symbols = len(symbols)
    ranks = np.cumsum(np.bincount(symbols) > 0).astype(np.uint32)
    position_bits = n_symbols.bit_length()
    symbol_bits = int(ranks[-1]).bit_length()
    q = (63 - position_bits) // symbol_bits
    padded = np.pad(ranks[symbols], (0, q))
    keys = np.zeros(n_symbols, np.int64)
    for offset in range(q):
        keys <<= symbol_bits
        keys |= padded[offset : offset + n_symbols]
    keys <<= position_bits
    keys |= np.arange(n_symbols, dtype=np.int32)
    keys.sort()
    order = (keys & ((1 << position_bits) - 1)).astype(np.int32)
    keys >>= position_bits
    return order, change_mask(keys), q


def _refine_buckets(
    order: np.ndarray, pointers: np.ndarray, slots: np.ndarray, offset: int
) -> np.ndarray:
    """Sort the buckets at `slots` by the pointers `offset` symbols ahead; return the slots still tied."""
    suffixes = order[slots]
    shifted_suffixes = np.minimum(suffixes.astype(np.int64) + offset, len(order))
    keys = (pointers[suffixes].astype(np.int64) << 32) + pointers[shifted_suffixes]
    key_order = np.argsort(keys)
    order[slots] = suffixes = suffixes[key_order]
    return _update_bucket_pointers(
        pointers, suffixes, slots, change_mask(keys[key_order])
    )


def _update_bucket_pointers(
    pointers: np.ndarray,
    suffixes: np.ndarray,
    slots: np.ndarray,
    is_bucket_start: np.ndarray,
) -> np.ndarray:
    """Point the `suffixes` at `slots` to their buckets; return the slots of non-singleton buckets."""
    pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start)
    return slots[~(is_bucket_start & np.append(is_bucket_start[1:], True))]
