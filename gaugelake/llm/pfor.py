"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128. Each block stores its minimum and each value's delta from that
minimum, bit-packed at the width needed for a chosen percentile of the deltas. The high bits of the
few larger deltas are stored in an exception list. An index of block offsets provides random access.

All numbers are little-endian. The encoded layout is:

    header      number of values, bit planes and exceptions
    index       per block: minimum, first plane, first exception, width, number of exceptions
    planes      per block, `width` planes of 16 bytes: bit 0 of each delta, then bit 1, ...
    exceptions  per exception: position within the block and the bits above the width
"""

import math
import struct

import numpy as np

from gaugelake.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 128

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_FORMAT = "<QQQ"
_INDEX_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("plane", "<u4"),
        ("exception", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
    ]
)
_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high", "<u2")])
_HIGH_BITS = 16
# Number of blocks processed at a time, chosen so the working arrays fit in the CPU cache.
_STRIDE = 2048


def encode(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode `values` so that at least `percentile` percent of each block fits without exceptions."""
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must lie above 0 and not above 100")
    index = np.zeros(math.ceil(len(values) / BLOCK_SIZE), _INDEX_DTYPE)
    planes, exceptions = [], []
    for i in range(0, len(index), _STRIDE):
        chunk = values[i * BLOCK_SIZE : (i + _STRIDE) * BLOCK_SIZE].astype(np.uint32)
        blocks = np.pad(chunk, (0, -len(chunk) % BLOCK_SIZE), "edge").reshape(
            -1, BLOCK_SIZE
        )
        plane_bytes, exception_bytes = _encode_blocks(
            blocks, index[i : i + _STRIDE], percentile
        )
        planes.append(plane_bytes)
        exceptions.append(exception_bytes)
    plane_starts = lengths_to_offsets(index["width"])
    exception_starts = lengths_to_offsets(index["exceptions"])
    index["plane"], index["exception"] = plane_starts[:-1], exception_starts[:-1]
    header = struct.pack(
        _HEADER_FORMAT, len(values), plane_starts[-1], exception_starts[-1]
    )
    return b"".join([header, index.tobytes(), *planes, *exceptions])


class Reader:
    """Random-access reader for PFOR-encoded values in any buffer, such as a memory-mapped file."""

    def __init__(self, buffer: bytes | memoryview) -> None:
        self._count, n_planes, n_exceptions = struct.unpack_from(_HEADER_FORMAT, buffer)
        offset = struct.calcsize(_HEADER_FORMAT)
        self.index = np.frombuffer(
            buffer, _INDEX_DTYPE, math.ceil(self._count / BLOCK_SIZE), offset
        )
        offset += self.index.nbytes
        self._planes = np.frombuffer(
            buffer, np.uint8, n_planes * _PLANE_BYTES, offset
        ).reshape(-1, _PLANE_BYTES)
        self._exceptions = np.frombuffer(
            buffer, _EXCEPTION_DTYPE, n_exceptions, offset + self._planes.nbytes
        )

    def __len__(self) -> int:
        return self._count

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the values in `[start, end)`, decoding only the blocks that contain them."""
        if not 0 <= start <= end <= self._count:
            raise IndexError(f"{start}:{end} is not within the {self._count} values")
        index = self.index[start // BLOCK_SIZE : math.ceil(end / BLOCK_SIZE)]
        blocks = np.zeros((len(index), BLOCK_SIZE), "<u4")
        for i in range(0, len(index), _STRIDE):
            self._decode_blocks(index[i : i + _STRIDE], blocks[i : i + _STRIDE])
        return blocks.ravel()[start % BLOCK_SIZE :][: end - start]

    def _decode_blocks(self, index: np.ndarray, blocks: np.ndarray) -> None:
        widths = index["width"].astype(np.uint32)
        for bit in range(widths.max()):
            plane = np.zeros((len(index), _PLANE_BYTES), np.uint8)
            plane[widths > bit] = self._planes[index["plane"][widths > bit] + bit]
            blocks |= (
                np.unpackbits(plane).reshape(-1, BLOCK_SIZE).astype(np.uint32) << bit
            )
        block_idx = np.repeat(np.arange(len(index)), index["exceptions"])
        exceptions = self._exceptions[index["exception"][0] :][: len(block_idx)]
        blocks[block_idx, exceptions["place"]] |= (
            exceptions["high"].astype(np.uint32) << widths[block_idx]
        )
        blocks += index["minimum"][:, None]


def _encode_blocks(
    blocks: np.ndarray, index: np.ndarray, percentile: float
) -> tuple[bytes, bytes]:
    """Encode blocks as bit planes and exceptions, updating their `index` entries in place."""
    sorted_values = np.sort(blocks, axis=1)
    minimum = sorted_values[:, 0]
    cutoff, max_delta = (
        sorted_values[:, rank] - minimum
        for rank in (math.ceil(BLOCK_SIZE * percentile / 100) - 1, -1)
    )
    widths = np.maximum(
        _bit_length(cutoff), _bit_length(max_delta) - _HIGH_BITS
    ).astype(np.uint32)
    deltas = blocks - minimum[:, None]

    plane_starts = lengths_to_offsets(widths)
    planes = np.empty((plane_starts[-1], _PLANE_BYTES), np.uint8)
    for bit in range(widths.max()):
        plane = np.packbits(deltas & np.uint32(1 << bit) != 0).reshape(-1, _PLANE_BYTES)
        planes[plane_starts[:-1][widths > bit] + bit] = plane[widths > bit]

    high_bits = (deltas >> widths[:, None]).ravel()
    outliers = np.flatnonzero(high_bits != 0)
    exceptions = np.empty(len(outliers), _EXCEPTION_DTYPE)
    exceptions["place"], exceptions["high"] = outliers % BLOCK_SIZE, high_bits[outliers]
    index["minimum"], index["width"] = minimum, widths
    index["exceptions"] = np.bincount(outliers // BLOCK_SIZE, minlength=len(blocks))
    return planes.tobytes(), exceptions.tobytes()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
