"""Score each document with an n-gram language model trained on the corpus itself.

The model is unpruned and grows with the corpus, so it is never loaded onto a single machine. Spark
counts the n-grams of each length, and each block of documents receives global counts for only the
n-grams it contains. The block then builds the reachable automaton states and arcs and scores its texts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.arrays import GOLDEN_RATIO_64, change_mask, mix64, segment_sums
from gaugelake.llm.automaton import BackoffAutomaton, NgramLevel, Smoothing
from gaugelake.llm.blocks import Blocks, KeyCounts, decode_global_counts
from gaugelake.llm.frames import Columns
from gaugelake.llm.words import Words

_END_TOKEN_HASH = GOLDEN_RATIO_64
# Rough estimate; only affects the number of shards.
_BYTES_PER_DISTINCT_WORD = 10
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Score the `text` of every row, training on the rows where `held_out` is false or null.

    Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token. Tokens
    are identified by 64-bit hashes. Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen
    in training), `train_tokens`, and two log10 probabilities: `base_score` from a unigram model with
    add-one smoothing, and `score` from the n-gram model of the given `order`.

    A null or empty text consists of only the end token, and texts are never truncated. Rows are not
    deduplicated or filtered by id. If there is no training data, all scores are 0.
    Other columns are ignored, and empty input produces empty output.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    blocks = Blocks.of(docs.select(F.col("doc_id").cast("long"), is_held_out, "text"))
    ngram_counts = [
        blocks.count(
            partial(_count_ngrams, 1), blocks.n_bytes / _BYTES_PER_DISTINCT_WORD
        )
    ]
    train_tokens = ngram_counts[0].total("n_counted")
    vocab_size = ngram_counts[0].total("n_distinct")
    n_keys = max(train_tokens, blocks.n_bytes / _BYTES_PER_DISTINCT_WORD)
    ngram_counts += [
        blocks.count(partial(_count_ngrams, length), n_keys)
        for length in range(2, order + 1)
    ]

    def score_block(_: int, batch: pa.RecordBatch, *packets: list[bytes]) -> Columns:
        stream = _TokenStream(batch)
        labels, levels = stream.levels(
            [decode_global_counts(level_packets)[0] for level_packets in packets]
        )
        automaton = BackoffAutomaton(
            levels, labels[0], train_tokens, vocab_size, smoothing
        )
        counts = levels[0].counts
        return {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": np.diff(stream.offsets),
            "n_known": stream.by_text((counts > 0)[labels]),
            "train_tokens": np.full(batch.num_rows, train_tokens),
            "base_score": stream.by_text(
                np.log10((counts + 1) / (train_tokens + vocab_size + 1))[labels]
            ),
            "score": stream.by_text(automaton.log10_probabilities(labels)),
        }

    return blocks.with_answers(ngram_counts, score_block, _SCORES_SCHEMA)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted values of an array of 64-bit hashes.

    Sorting values is much faster than `argsort`, so each hash's index is packed into its low bits. A
    second sort is needed only if distinct hashes collide on all remaining bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        return order[fixup_order], sorted_hashes[fixup_order]
    return order, sorted_hashes


class _TokenStream:
    """A block's tokens as one flat array.

    Each end token doubles as the next text's start token, and an extra one precedes the first text.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        words = Words(batch["text"], lower=True)
        self.tokens = np.insert(words.hashes(), words.offsets, _END_TOKEN_HASH)
        self.offsets = words.offsets + np.arange(len(words.offsets))

    def by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, excluding its start token."""
        return segment_sums(values[1:], self.offsets)

    def ngrams(self, max_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram end positions and hashes for each length. N-grams never cross text boundaries."""
        positions = np.arange(len(self.tokens), dtype=np.int32)
        hashes = self.tokens
        yield positions, hashes
        for length in range(2, max_length + 1):
            extendable = (
                self.tokens[positions] != _END_TOKEN_HASH if length > 2 else slice(-1)
            )
            positions = positions[extendable] + 1
            hashes = mix64(
                hashes[extendable] * GOLDEN_RATIO_64 + self.tokens[positions]
            )
            yield positions, hashes

    def levels(self, counts: list[np.ndarray]) -> tuple[np.ndarray, list[NgramLevel]]:
        """Build the token labels and one `NgramLevel` per length. `counts` must be ordered by hash."""
        levels = []
        prev_ids = np.zeros(len(self.tokens), np.int32)
        for level_counts, (positions, hashes) in zip(counts, self.ngrams(len(counts))):
            order, hashes = sort_hashes(hashes)
            positions = positions.take(order)
            is_first = change_mask(hashes)
            ngram_ids = np.zeros(len(self.tokens), np.int32)
            ngram_ids[positions] = np.cumsum(is_first, dtype=np.int32) - 1
            if not levels:
                labels = ngram_ids
            first_pos = positions.compress(is_first).astype(np.intp)
            levels.append(
                NgramLevel(
                    level_counts,
                    prev_ids[first_pos - 1],
                    prev_ids[first_pos],
                    labels[first_pos],
                )
            )
            prev_ids = ngram_ids
        return labels, levels


def _count_ngrams(length: int, batch: pa.RecordBatch) -> KeyCounts:
    """Return every distinct n-gram hash in a block, counting only occurrences in training texts."""
    stream = _TokenStream(batch)
    *_, (positions, hashes) = stream.ngrams(length)
    held_out = np.repeat(
        batch["held_out"].to_numpy(zero_copy_only=False), np.diff(stream.offsets)
    )
    keys, counts = np.unique(hashes, return_counts=True)
    excluded_keys, excluded_counts = np.unique(
        hashes[np.append(True, held_out)[positions]], return_counts=True
    )
    counts[np.searchsorted(keys, excluded_keys)] -= excluded_counts
    return keys, counts
