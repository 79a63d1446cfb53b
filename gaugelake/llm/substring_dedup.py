"""Exact substring deduplication: keep a passage only in its first document (after Lee et al., 2022).

A suffix array of the whole corpus does not fit on one machine, so the suffixes are partitioned into
shards that are sorted independently. Each byte window is routed by its anchor (a minimizer): the
minimum hash of its half-length substrings. Equal windows have equal anchors, and adjacent windows
usually share one, so they are shuffled together as an excerpt.

1. Count all anchors. Windows with a unique anchor cannot have a duplicate and are not shuffled.
2. Deduplicate the excerpts within each block. Excerpts with a hot anchor, too frequent for one shard,
   are split into single windows, which are routed by a hash of their full content.
3. Each shard sorts the suffixes of its excerpts by bucket-pointer refinement. Equal windows are then
   adjacent, and a window is flagged if it also occurs under a smaller `doc_id`.
4. Return one flag per window to the source block, which removes the flagged bytes.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from gaugelake.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    change_mask,
    list_array,
    merge_spans,
    mix64,
    sliding_uint64_view,
    lengths_to_offsets,
    pack,
    ranges,
    unpack,
)
from gaugelake.llm.blocks import Blocks, KeyCounts, decode_global_counts
from gaugelake.llm.exchange import Routing, query_shards, assign_shards, shard_slices
from gaugelake.llm.frames import Columns
from gaugelake.llm.suffix_array import build_suffix_array
from gaugelake.llm.words import to_utf8_buffer

MIN_BYTES = 50
# Anchors with more excerpts than this are spread across shards to avoid skew.
HOT_EXCERPT_THRESHOLD = 10_000

# Approximate upper bound on the number of excerpts per shard.
_EXCERPTS_PER_SHARD = 50_000
_HASH_BATCH_SIZE = 32 * 1024
_MAX_DOC_ID = np.iinfo(np.int64).max
_EXCERPTS_SCHEMA = "block long, shard long, content binary, windows binary, owners binary, shards binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    hot_excerpts: int = HOT_EXCERPT_THRESHOLD,
) -> DataFrame:
    """Remove from each `text` every window of `min_bytes` bytes that also occurs under a smaller `doc_id`.

    Texts are compared exactly as UTF-8 bytes, without normalization. Returns `doc_id`, `n_bytes`, the
    maximal removed `spans` (`start`, `end`, in bytes), and the remaining bytes as `kept`. A span
    boundary may split a character; use `make_valid_utf8` to convert the bytes back to text.

    A null text is treated as empty, and texts are never truncated. Repeats within a document are kept,
    and rows that share an id are not deduplicated against each other. A null id counts as the largest.
    Other columns are ignored, and empty input gives an empty result.
    """
    if min_bytes < 16:
        raise ValueError("passages must have at least 16 bytes")
    blocks = Blocks.of(docs.select(docs["doc_id"].cast("long"), "text"))
    anchor_counts = blocks.count(
        partial(_count_anchors, min_bytes), blocks.n_bytes * 4 / min_bytes
    )
    routing = Routing.over(
        docs.sparkSession, anchor_counts.total("n_shared") / _EXCERPTS_PER_SHARD
    )
    build_request = partial(_BlockRequest, min_bytes, hot_excerpts, routing)

    requests = blocks.with_answers(
        [anchor_counts],
        lambda block, *args: build_request(*args).outgoing.packets(block),
        _EXCERPTS_SCHEMA,
    )
    duplicate_flags = query_shards(
        requests,
        routing,
        partial(_mark_duplicates, min_bytes),
        lambda group, _: _ReceivedExcerpts(min_bytes, group),
    )
    return blocks.with_answers(
        [anchor_counts, duplicate_flags],
        lambda _, batch, counts, flags: build_request(batch, counts).cut(flags),
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class _Excerpts:
    """Slices of `data`, each covering consecutive `windows` of `width` bytes from one document in `owners`."""

    data: np.ndarray
    width: int
    starts: np.ndarray
    windows: np.ndarray
    owners: np.ndarray

    def take(self, indices: np.ndarray) -> "_Excerpts":
        """Return the excerpts at the given indices."""
        return replace(
            self,
            starts=self.starts[indices],
            windows=self.windows[indices],
            owners=self.owners[indices],
        )

    def split(self, mask: np.ndarray) -> tuple["_Excerpts", np.ndarray]:
        """Split excerpts in `mask` into single windows, preserving order; also return each one's parent index."""
        piece_counts = np.where(mask, self.windows, 1)
        parent_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        starts = ranges(self.starts, piece_counts)
        windows = (self.windows // piece_counts)[parent_indices]
        return (
            replace(
                self, starts=starts, windows=windows, owners=self.owners[parent_indices]
            ),
            parent_indices,
        )

    def contents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of all excerpts and their offsets."""
        lengths = self.windows + self.width - 1
        max_length = lengths.max(initial=1)
        rows = sliding_window_view(np.pad(self.data, (0, max_length)), max_length)[
            self.starts
        ]
        return rows[
            np.tri(max_length + 1, max_length, -1, bool)[lengths]
        ], lengths_to_offsets(lengths)

    def fold(
        self,
    ) -> tuple["_Excerpts", np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        """Deduplicate excerpts by content, keeping the smallest `doc_id` for each.

        Returns the distinct excerpts, their original indices, and a function that expands duplicate
        flags for their windows into flags for all the original windows.
        """
        encoded = binary_array(*self.contents()).dictionary_encode()
        content_ids = encoded.indices.to_numpy()
        distinct_indices = np.zeros(len(encoded.dictionary), np.int64)
        min_doc_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
        distinct_indices[content_ids] = np.arange(len(content_ids))
        np.minimum.at(min_doc_ids, content_ids, self.owners)
        distinct = replace(self.take(distinct_indices), owners=min_doc_ids)

        def expand_flags(flags: np.ndarray) -> np.ndarray:
            inherited_flags = _select_runs(flags, distinct.windows, content_ids)
            return inherited_flags | np.repeat(
                self.owners > min_doc_ids[content_ids], self.windows
            )

        return distinct, distinct_indices, expand_flags


class _OutgoingExcerpts:
    """Excerpts to send to their `shards`, grouped into one packet per range of `span` shards."""

    def __init__(self, excerpts: _Excerpts, shards: np.ndarray, span: int = 1) -> None:
        self._order = np.argsort(shards, kind="stable")
        self._excerpts, self._shards = excerpts.take(self._order), shards[self._order]
        self._addresses, self._places = shard_slices(self._shards // span)

    def packets(self, sender: int) -> Columns:
        """Serialize the excerpts into one row per destination."""
        content, offsets = self._excerpts.contents()
        payloads = (
            content[offsets[part.start] : offsets[part.stop]] for part in self._places
        )
        numeric_columns = {
            "windows": self._excerpts.windows,
            "owners": self._excerpts.owners.view(np.uint64),
            "shards": self._shards,
        }
        return {
            "block": [sender] * len(self._addresses),
            "shard": self._addresses,
            "content": [zstandard.compress(payload, 1) for payload in payloads],
            **{
                name: [pack(values[part]) for part in self._places]
                for name, values in numeric_columns.items()
            },
        }

    def marks(self, responses: list[bytes]) -> np.ndarray:
        """Decode the packet responses into one duplicate flag per window, in the original excerpt order."""
        flags = np.frombuffer(b"".join(map(zstandard.decompress, responses)), bool)
        return _select_runs(flags, self._excerpts.windows, np.argsort(self._order))


class _ReceivedExcerpts:
    """The `excerpts` decoded from the packets received by a shard or relay."""

    def __init__(self, width: int, packets: pa.Table) -> None:
        self._packets = packets
        window_counts = self._unpacked("windows")
        self._cuts = lengths_to_offsets([part.sum() for part in window_counts])[1:-1]
        windows = np.concatenate(window_counts)
        doc_ids = np.concatenate(self._unpacked("owners"))
        data = np.frombuffer(
            b"".join(map(zstandard.decompress, packets["content"].to_pylist())),
            np.uint8,
        )
        self.excerpts = _Excerpts(
            data, width, lengths_to_offsets(windows + width - 1)[:-1], windows, doc_ids
        )

    def packets(self, sender: int) -> Columns:
        return self._onward().packets(sender)

    def hand_back(self, responses: list[bytes]) -> Columns:
        return self.answer_with(self._onward().marks(responses))

    def answer_with(self, flags: np.ndarray) -> Columns:
        """Build one response per packet, containing the duplicate `flags` for its windows."""
        responses = [
            zstandard.compress(packet_flags, 1)
            for packet_flags in np.split(flags, self._cuts)
        ]
        return {
            "block": self._packets["block"],
            "shard": self._packets["shard"],
            "answer": responses,
        }

    def _onward(self) -> _OutgoingExcerpts:
        return _OutgoingExcerpts(
            self.excerpts, np.concatenate(self._unpacked("shards"))
        )

    def _unpacked(self, column: str) -> list[np.ndarray]:
        return list(map(unpack, self._packets[column].to_pylist()))


class _BlockRequest:
    """One block's request to the shards. It is recomputed deterministically when the responses arrive."""

    def __init__(
        self,
        width: int,
        hot: int,
        routing: Routing,
        batch: pa.RecordBatch,
        counts: list[bytes],
    ) -> None:
        self._batch, self._width = batch, width
        self._data, self._offsets = to_utf8_buffer(batch["text"])
        starts, windows, anchors = _anchored_runs(self._data, self._offsets, width)
        counts = decode_global_counts(counts)[0][
            np.unique(anchors, return_inverse=True)[1]
        ]
        row_indices = np.searchsorted(self._offsets, starts, "right") - 1
        doc_ids = batch["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[row_indices]
        shared_indices = np.flatnonzero(counts > 1)
        self._runs = _Excerpts(self._data, width, starts, windows, doc_ids).take(
            shared_indices
        )
        runs, distinct_indices, self._unfold_runs = self._runs.fold()
        anchors = anchors[shared_indices[distinct_indices]]
        is_hot = counts[shared_indices[distinct_indices]] > hot

        pieces, parent_indices = runs.split(is_hot)
        excerpts, distinct_indices, self._unfold_pieces = pieces.fold()
        anchors = anchors[parent_indices[distinct_indices]]
        is_hot = is_hot[parent_indices[distinct_indices]]
        content_hashes = mix64(
            _hash_windows(sliding_uint64_view(self._data), excerpts.starts, width)
        )
        shards = assign_shards(
            np.where(is_hot, content_hashes, anchors), routing.shards
        )
        self.outgoing = _OutgoingExcerpts(excerpts, shards, routing.span)

    def cut(self, responses: list[bytes]) -> Columns:
        """Return the block's rows after removing the windows that the shards flagged as duplicates."""
        flags = self._unfold_runs(self._unfold_pieces(self.outgoing.marks(responses)))
        duplicate_starts = ranges(self._runs.starts, self._runs.windows)[flags]
        starts, ends = merge_spans(duplicate_starts, duplicate_starts + self._width)

        span_offsets = np.searchsorted(starts, self._offsets)
        text_starts = np.repeat(self._offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self._data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        keep_mask[self._offsets[1:] - 1] = False
        n_bytes = np.diff(self._offsets) - 1
        kept_offsets = (
            lengths_to_offsets(n_bytes)
            - lengths_to_offsets(ends - starts)[span_offsets]
        )
        return {
            "doc_id": self._batch["doc_id"],
            "n_bytes": n_bytes,
            "spans": list_array(spans, span_offsets),
            "kept": binary_array(self._data[keep_mask], kept_offsets),
        }


def _count_anchors(width: int, batch: pa.RecordBatch) -> KeyCounts:
    return np.unique(
        _anchored_runs(*to_utf8_buffer(batch["text"]), width)[2], return_counts=True
    )


def _anchored_runs(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Group each text's windows into runs that share an anchor; return their starts, lengths and anchors."""
    anchor_bytes = width // 2
    n_candidates = width - anchor_bytes + 1
    uint64_view = sliding_uint64_view(np.pad(data, (0, width)))
    min_hashes = np.empty(len(data), np.uint64)
    for batch_start in range(0, len(data), _HASH_BATCH_SIZE):
        batch_end = min(batch_start + _HASH_BATCH_SIZE, len(data))
        hashes = _hash_windows(
            uint64_view, slice(batch_start, batch_end + n_candidates - 1), anchor_bytes
        )
        covered = 1
        while step := min(covered, n_candidates - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        min_hashes[batch_start:batch_end] = hashes

    # A window cannot start in the last `width - 1` bytes of a text or at the newline that follows it.
    tail_starts = np.maximum(offsets[:-1], offsets[1:] - width)
    is_run_start = change_mask(min_hashes)
    is_run_start[offsets[:-1]] = is_run_start[tail_starts] = True
    starts = np.flatnonzero(is_run_start)
    has_windows = starts < tail_starts[np.searchsorted(offsets, starts, "right") - 1]
    lengths = np.diff(starts, append=len(data)) * has_windows
    # Periodic text keeps the same anchor indefinitely, so split long runs into chunks.
    chunk_counts = -(-lengths // n_candidates)
    run_ids = np.repeat(np.arange(len(starts)), chunk_counts)
    chunk_offsets = ranges(np.zeros_like(chunk_counts), chunk_counts) * n_candidates
    return (
        starts[run_ids] + chunk_offsets,
        np.minimum(lengths[run_ids] - chunk_offsets, n_candidates),
        mix64(min_hashes[starts[run_ids]]),
    )


def _hash_windows(
    uint64_view: np.ndarray, positions: slice | np.ndarray, length: int
) -> np.ndarray:
    """Hash the `length` bytes starting at each of the given positions."""
    hashes = uint64_view[positions] * GOLDEN_RATIO_64
    for offset in _uint64_offsets(length)[1:]:
        hashes ^= hashes >> np.uint64(29)
        hashes += uint64_view[offset:][positions]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _uint64_offsets(length: int) -> list[int]:
    return [*range(0, length - 8, 8), length - 8]


def _select_runs(
    flags: np.ndarray, lengths: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Split `flags` into runs of the given `lengths` and concatenate the runs at `indices`."""
    return (
        list_array(flags.view(np.uint8), lengths_to_offsets(lengths))
        .take(indices)
        .flatten()
        .to_numpy()
        .view(bool)
    )


def _mark_duplicates(width: int, packets: pa.Table) -> Columns:
    """Respond to each of a shard's packets, flagging windows that also occur under a smaller `doc_id`."""
    received = _ReceivedExcerpts(width, packets)
    distinct, _, expand_flags = received.excerpts.fold()
    return received.answer_with(expand_flags(_has_earlier_duplicate(distinct)))


def _has_earlier_duplicate(excerpts: _Excerpts) -> np.ndarray:
    """Flag each window whose run of equal windows in the suffix array contains a smaller `doc_id`."""
    text, offsets = excerpts.contents()
    window_ids = np.full(len(text), -1, np.int32)
    window_ids[ranges(offsets[:-1], excerpts.windows)] = np.arange(
        excerpts.windows.sum()
    )
    suffixes = build_suffix_array(text, excerpts.width)
    suffixes = suffixes[(window_ids >= 0)[suffixes]]

    uint64_view = sliding_uint64_view(text)
    is_run_start = np.zeros(len(suffixes), bool)
    for offset in _uint64_offsets(excerpts.width):
        is_run_start |= change_mask(uint64_view[suffixes + offset])
    window_order = window_ids[suffixes]
    doc_ids = np.repeat(excerpts.owners, excerpts.windows)[window_order]
    flags = np.empty(len(suffixes), bool)
    flags[window_order] = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    )
    return flags
