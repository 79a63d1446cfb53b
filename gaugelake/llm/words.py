"""Vectorised word tokenisation and hashing for batches of texts."""

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gaugelake.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    mix64,
    sliding_uint64_view,
)

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def to_utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of newline-terminated texts and their offsets. Nulls are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, newline
    )
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract sorted, non-overlapping byte ranges into an Arrow array."""
    bounds = np.append(np.column_stack([starts, ends]).ravel(), len(data))
    return binary_array(data, bounds).take(np.arange(0, 2 * len(starts), 2))


def compute_shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the shingle of `width` words starting at each word, ignoring text boundaries."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined[:-offset] += hashes[offset:]
    return mix64(combined)


class Words:
    """A batch of texts tokenised into words, the maximal runs of bytes not in `separators`.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` spans word indices `offsets[t]` to
    `offsets[t + 1]` (exclusive) and starts at byte `byte_offsets[t]`.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> None:
        self.data, self.byte_offsets = to_utf8_buffer(
            pc.ascii_lower(texts) if lower else texts
        )
        boundaries = np.flatnonzero(np.diff(self.are_among(separators), prepend=True))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def are_among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in `data` that occur in `byte_values`."""
        table = bytes(code in byte_values for code in range(256))
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        return slice_bytes(self.data, self.starts, self.ends).view(pa.large_string())

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across batches and machines."""
        chunks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        first_chunk = chunks[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_chunk + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            next_chunk = (
                chunks[self.starts[pending] + offset]
                & _PREFIX_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_chunk)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def left_in_text(self) -> np.ndarray:
        """Return the number of words remaining in each word's text, including the word itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def code_points_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in `data` to code point offsets."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        return positions - np.searchsorted(continuations, positions)


def replace_spans(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """Apply (start, end, replacement) spans to `text`. Overlapping spans merge and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
