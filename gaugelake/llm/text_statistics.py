"""Count-based statistics for detecting short, repetitive or symbol-heavy texts."""

import numpy as np

from gaugelake.llm.arrays import change_mask, find, mix64, segment_sums
from gaugelake.llm.frames import Columns
from gaugelake.llm.words import Words, slice_bytes, compute_shingle_hashes

STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_TABLE_BITS = 20


def compute_text_statistics(words: Words, hashes: np.ndarray) -> Columns:
    """Compute the `STATISTICS_SCHEMA` columns for each text from its words and their hashes.

    `word_chars` counts the code points in words, and `n_symbols` counts occurrences of `SYMBOLS`.
    `n_dup_lines` counts the non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    the words covered by a three-word window that occurs more than once in the text.
    """
    n_continuation_bytes = _count_by_text(words, words.data & 0xC0 == 0x80)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.ends - words.starts, words.offsets)
        - n_continuation_bytes,
        "n_symbols": _count_by_text(words, words.are_among(SYMBOLS)),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words, hashes),
    }


def _count_by_text(words: Words, byte_mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.byte_offsets))


def _count_duplicate_lines(words: Words) -> np.ndarray:
    line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    starts = line_offsets[:-1][has_word]
    ends = line_offsets[1:][has_word]
    text_ids = np.searchsorted(words.byte_offsets, starts, "right") - 1
    line_keys = np.sort(
        text_ids << 32
        | slice_bytes(words.data, starts, ends).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(
        line_keys[~change_mask(line_keys)] >> 32, minlength=len(words.counts)
    )


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(words.left_in_text() >= REPEAT_WINDOW)
    text_salts = np.repeat(mix64(np.arange(len(words.counts))), words.counts)
    window_hashes = (compute_shingle_hashes(hashes, REPEAT_WINDOW) ^ text_salts)[starts]
    sorted_hashes = np.sort(window_hashes)
    repeated_hashes = sorted_hashes[~change_mask(sorted_hashes)]
    # Few windows repeat, so prefiltering on a table of hash prefixes skips the search for most windows.
    may_repeat = np.zeros(1 << _TABLE_BITS, bool)
    may_repeat[repeated_hashes >> 64 - _TABLE_BITS] = True
    candidates = np.flatnonzero(
        may_repeat[(window_hashes >> 64 - _TABLE_BITS).view(np.int64)]
    )
    repeated_starts = starts[
        candidates[
            find(
                repeated_hashes[change_mask(repeated_hashes)], window_hashes[candidates]
            )
            >= 0
        ]
    ]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return segment_sums(is_covered, words.offsets)
