"""Word shingle sets: hashed for candidate filtering, and exact for verification.

Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the
shingle width yields a single shingle of all its words. A text without words yields no shingles.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from gaugelake.llm.arrays import (
    binary_array,
    change_mask,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    segment_sums,
)
from gaugelake.llm.words import Words, compute_shingle_hashes

_MATRIX_CELLS = 4 * 1024 * 1024


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the offsets of each set."""
    words = Words(texts, lower=True)
    padded, starts, offsets = _windows(words, words.hashes(), width)
    hashes = compute_shingle_hashes(padded, width)[starts]
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = change_mask(hashes)
    is_first[offsets[offsets < len(hashes)]] = True
    return hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def compute_overlap_matrix(texts: pa.Array, width: int) -> np.ndarray:
    """Return the exact number of shingles shared by each pair of texts. The diagonal holds the set sizes."""
    words = Words(texts, lower=True)
    padded, starts, offsets = _windows(words, words.numbered()[0] + 1, width)
    shingle_bytes = sliding_window_view(padded, width)[starts].view(np.uint8)
    encoded = binary_array(
        shingle_bytes.ravel(), np.arange(len(starts) + 1) * shingle_bytes.shape[1]
    ).dictionary_encode()
    pairs = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * len(texts)
        + offsets_to_segment_ids(offsets)
    )
    shingle_ids, text_ids = np.divmod(pairs[change_mask(pairs)], len(texts))

    # Multiply the text-by-shared-shingle incidence matrix by its transpose, one chunk of columns at a time.
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    columns = np.cumsum(change_mask(shingle_ids[is_shared])) - 1
    rows = text_ids[is_shared]
    overlap = np.zeros((len(texts), len(texts)), np.int64)
    chunk_size = _MATRIX_CELLS // len(texts)
    for first_column in range(0, columns.max(initial=-1) + 1, chunk_size):
        chunk = slice(
            *np.searchsorted(columns, [first_column, first_column + chunk_size])
        )
        matrix = np.zeros(
            (len(texts), columns[chunk][-1] - first_column + 1), np.float32
        )
        matrix[rows[chunk], columns[chunk] - first_column] = 1
        overlap += (matrix @ matrix.T).astype(np.int64)
    np.fill_diagonal(overlap, np.bincount(text_ids, minlength=len(texts)))
    return overlap


def _windows(
    words: Words, values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-word `values` zero-padded after each text, the shingle starts in it, and per-text offsets."""
    padded = np.insert(values, np.repeat(words.offsets[1:], width - 1), 0)
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_starts = words.offsets[:-1] + (width - 1) * np.arange(len(shingle_counts))
    return (
        padded,
        ranges(text_starts, shingle_counts),
        lengths_to_offsets(shingle_counts),
    )
