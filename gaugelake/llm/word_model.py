"""Distributed, unpruned word trigram models with modified Kneser-Ney smoothing.

Trigrams are bucketed by their middle word, which co-locates all counts for both the trigram context and
the backoff bigram context. Buckets of frequent words are further sharded by the first word. The first pass
computes bigram counts, unigram counts and discounts. In the second pass, each shard recounts its trigrams,
scores each half of the corpus with the other half's counts, and returns per-text sums. For large corpora,
buckets are processed in rounds so that only a subset of the trigrams is on disk at a time.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.arrays import (
    change_mask,
    unique_with_inverse,
    mix64,
    lengths_to_offsets,
    pack,
    sort_with_indices,
    unpack,
)
from gaugelake.llm.exchange import shard_slices
from gaugelake.llm.frames import Columns, map_batches, map_cogroups, map_groups, store
from gaugelake.llm.kneser_ney import (
    BOUNDARY,
    discounts_by_frequency,
    interpolate,
    small_counts,
)
from gaugelake.llm.word_shapes import FIRST_WORD_ID

# Target number of trigrams per shard.
_SHARD_WORDS = 512 * 1024
# Target number of words per round. Rounds grow larger once their number reaches _MAX_TURNS.
_TURN_WORDS = 16 * 1024 * 1024
_MAX_TURNS = 4
# Number of unigrams aggregated per task.
_RANGE_WORDS = 32 * 1024
# Costs are summed as fixed-point integers so the result is independent of summation order.
_STEPS_PER_BIT = 1 << 16

_PACKET = "language string, bucket long, shard long, half int, block long, trigrams array<binary>, texts binary"
_BIGRAMS = "language string, bucket long, shards array<long>, bigrams array<binary>, often array<long>"
_TEXT = ["language", "half", "block", "place"]

# Sorted, distinct n-grams and their counts, with one row of counts per corpus half.
NgramCounts = tuple[np.ndarray, np.ndarray]


def compute_word_costs(blocks: DataFrame, vocabularies: Broadcast) -> DataFrame:
    """Compute each text's `word_cost` in bits, including its end token, under the other half's model.

    `blocks` is a stored DataFrame with `language`, `half`, `block` and the packed token `ids` of its texts,
    each ending in a boundary token. Texts are keyed by the first three columns and their index, `place`.
    """
    sizes = {
        language: len(vocab.counts) for language, vocab in vocabularies.value.items()
    }
    total_words = sum(vocab.counts.sum() for vocab in vocabularies.value.values())
    num_rounds = min(_MAX_TURNS, max(1, math.ceil(total_words / _TURN_WORDS)))
    blocks = blocks.select("language", "half", "block", "ids")

    def build_packets(round_index: int, with_texts: bool) -> DataFrame:
        return _packets(blocks, vocabularies, round_index, num_rounds, with_texts)

    bigrams = [
        store(_count_bigrams(build_packets(i, False), sizes)) for i in range(num_rounds)
    ]
    smoothing_stats = blocks.sparkSession.sparkContext.broadcast(
        _compute_smoothing_statistics(reduce(DataFrame.union, bigrams), sizes)
    )
    costs = [
        store(_score_trigrams(build_packets(i, True), bigrams[i], smoothing_stats))
        for i in range(num_rounds)
    ]
    total_cost = (F.sum("cost") / _STEPS_PER_BIT).alias("word_cost")
    return reduce(DataFrame.union, costs).groupBy(*_TEXT).agg(total_cost)


def _packets(
    blocks: DataFrame,
    vocabularies: Broadcast,
    round_index: int,
    num_rounds: int,
    with_texts: bool,
) -> DataFrame:
    """Build a round's packets: distinct trigrams, counts and optional text indices per block and shard."""

    def partition_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        routes = {}
        for block in _rows(batches):
            if (language := block["language"]) not in routes:
                counts = vocabularies.value[language].counts
                buckets = lengths_to_offsets(counts)[:-1] // shard_words
                routes[language] = (
                    buckets,
                    np.maximum(1, counts // shard_words),
                    buckets % num_rounds == round_index,
                )
            if packets := list(
                _shard_block(unpack(block.pop("ids")), *routes[language], with_texts)
            ):
                columns = dict(
                    zip(("bucket", "shard", "trigrams", "texts"), zip(*packets))
                )
                yield columns | {
                    name: [value] * len(packets) for name, value in block.items()
                }

    shard_words = _SHARD_WORDS
    return map_batches(blocks, partition_blocks, _PACKET)


def _shard_block(
    ids: np.ndarray,
    buckets: np.ndarray,
    shard_counts: np.ndarray,
    in_round: np.ndarray,
    with_texts: bool,
) -> Iterator[tuple]:
    """Yield a block's packets. Each word has `shard_counts` consecutive shards, starting at its bucket ID."""
    size = len(buckets)
    padded = np.pad(ids, (2, 0), constant_values=BOUNDARY)
    positions = np.flatnonzero(in_round[padded[1:-1]])
    middle_ids = padded[positions + 1]
    first_ids = np.where(middle_ids == BOUNDARY, BOUNDARY, padded[positions])
    contexts, inverse = unique_with_inverse(middle_ids * size + first_ids)
    middle_ids = contexts // size
    shards = (
        buckets[middle_ids] + mix64(contexts).view(np.int64) % shard_counts[middle_ids]
    )
    shards, shard_order = sort_with_indices(shards)
    ranks = np.empty_like(shard_order)
    ranks[shard_order] = np.arange(len(shard_order))

    trigrams, order = sort_with_indices(ranks[inverse] * size + ids[positions])
    bounds = np.append(np.flatnonzero(change_mask(trigrams)), len(order))
    ranks, last_ids = np.divmod(trigrams[bounds[:-1]], size)
    contexts = contexts[shard_order][ranks]
    counts = np.diff(bounds)
    text_indices = (
        np.searchsorted(np.flatnonzero(ids == BOUNDARY), positions)[order]
        if with_texts
        else None
    )
    for shard, span in zip(*shard_slices(shards[ranks])):
        packed = [
            pack(np.diff(contexts[span], prepend=0)),
            pack(last_ids[span]),
            pack(counts[span]),
        ]
        packed_texts = (
            pack(text_indices[bounds[span.start] : bounds[span.stop]])
            if with_texts
            else None
        )
        yield buckets[contexts[span.start] // size], shard, packed, packed_texts


class _TrigramShard:
    """Deduplicated trigrams from a set of packets. `places` holds each packet's indices into them."""

    def __init__(self, packets: pa.Table, size: int) -> None:
        deltas, last_ids, self.repeats = zip(
            *(map(unpack, packed) for packed in packets["trigrams"].to_pylist())
        )
        lengths = list(map(len, last_ids))
        contexts, ranks = unique_with_inverse(
            np.concatenate(list(map(np.cumsum, deltas)))
        )
        trigrams, inverse = unique_with_inverse(ranks * size + np.concatenate(last_ids))
        self.contexts, self.lasts = np.divmod(trigrams, size)
        self.bigrams = (contexts // size * size)[self.contexts] + self.lasts
        flat_indices = (
            np.repeat(packets["half"].to_numpy(), lengths) * len(trigrams) + inverse
        )
        counts = np.bincount(
            flat_indices, np.concatenate(self.repeats), 2 * len(trigrams)
        )
        self.counts = counts.astype(np.int64).reshape(2, -1)
        self.places = np.split(inverse, np.cumsum(lengths)[:-1])


def _count_bigrams(packets: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Compute bigram continuation counts per bucket. `often` holds count-of-counts from `small_counts`."""

    def count_shard(group: pa.Table) -> Columns:
        shard = _TrigramShard(group, sizes[group["language"][0].as_py()])
        return _first(group, "language", "bucket") | {
            "shards": [group["shard"][:1].to_pylist()],
            "bigrams": [_encode_counts(*_sum_counts(shard.bigrams, shard.counts > 0))],
            "often": [np.concatenate(list(map(small_counts, shard.counts)))],
        }

    def merge_shards(group: pa.Table) -> Columns:
        bigrams, counts = _merge_encoded_counts(group["bigrams"])
        count_of_counts = [
            np.sum(group["often"].to_pylist(), axis=0),
            *map(small_counts, counts),
        ]
        return _first(group, "language", "bucket") | {
            "shards": [np.concatenate(group["shards"].to_pylist())],
            "bigrams": [_encode_counts(bigrams, counts)],
            "often": [np.concatenate(count_of_counts)],
        }

    partial_counts = map_groups(packets, ["language", "shard"], count_shard, _BIGRAMS)
    return map_groups(partial_counts, ["language", "bucket"], merge_shards, _BIGRAMS)


def _compute_smoothing_statistics(
    bigrams: DataFrame, sizes: dict[str, int]
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return unigram probabilities and trigram and bigram count-of-counts for each language and half."""

    def count_unigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bucket in _rows(batches):
            bigram_ids, counts = _decode_counts(bucket["bigrams"])
            word_ids, counts = _sum_counts(
                bigram_ids % sizes[bucket["language"]], counts > 0
            )
            ranges, slices = shard_slices(word_ids // _RANGE_WORDS)
            unigrams = [
                _encode_counts(word_ids[span], counts[:, span]) for span in slices
            ]
            yield {
                "language": [bucket["language"]] * len(ranges),
                "range": ranges,
                "unigrams": unigrams,
            }

    def merge_unigrams(group: pa.Table) -> Columns:
        return _first(group, "language", "range") | {
            "unigrams": [_encode_counts(*_merge_encoded_counts(group["unigrams"]))]
        }

    def smooth(counts: np.ndarray) -> np.ndarray:
        discounts = discounts_by_frequency(small_counts(counts))
        return interpolate(
            counts, np.zeros_like(counts), discounts, 1 / len(counts)
        ).astype(np.float32)

    schema = "language string, range long, unigrams array<binary>"
    partial_counts = map_batches(
        bigrams.select("language", "bigrams"), count_unigrams, schema
    )
    unigrams = {
        language: np.zeros((2, size), np.int64) for language, size in sizes.items()
    }
    for language, _, encoded in store(
        map_groups(partial_counts, ["language", "range"], merge_unigrams, schema)
    ).collect():
        word_ids, counts = _decode_counts(encoded)
        unigrams[language][:, word_ids] = counts
    count_of_counts = dict.fromkeys(sizes, 0)
    for language, bucket_counts in bigrams.select("language", "often").collect():
        count_of_counts[language] += np.reshape(bucket_counts, (2, 2, -1))
    return {
        lang: (np.array(list(map(smooth, half_counts))), count_of_counts[lang])
        for lang, half_counts in unigrams.items()
    }


def _score_trigrams(
    packets: DataFrame, bigrams: DataFrame, smoothing_stats: Broadcast
) -> DataFrame:
    """Compute each text's partial `cost` from the trigrams in `packets`."""

    def score_shard(group: pa.Table, bucket: pa.Table) -> Columns:
        unigrams, count_of_counts = smoothing_stats.value[group["language"][0].as_py()]
        size = unigrams.shape[1]
        shard, (bigram_ids, bigram_counts) = _TrigramShard(
            group, size
        ), _merge_encoded_counts(bucket["bigrams"])
        (middle_ids, last_ids), suffix_indices = np.divmod(
            bigram_ids, size
        ), np.searchsorted(bigram_ids, shard.bigrams)
        # A shape token represents many out-of-vocabulary words; assume as many as the vocabulary size.
        words_per_token = np.where(
            (shard.lasts != BOUNDARY) & (shard.lasts < FIRST_WORD_ID), size, 1
        )
        costs, packed_costs = [], []
        for half in (0, 1):
            trigram_discounts, bigram_discounts = map(
                discounts_by_frequency, count_of_counts[:, half]
            )
            backoff = interpolate(
                bigram_counts[half],
                middle_ids,
                bigram_discounts,
                unigrams[half][last_ids],
            )[suffix_indices]
            probabilities = interpolate(
                shard.counts[half], shard.contexts, trigram_discounts, backoff
            )
            costs.append(
                np.rint(-np.log2(probabilities / words_per_token) * _STEPS_PER_BIT)
            )
        packet_rows = zip(
            group["half"].to_pylist(),
            group["texts"].to_pylist(),
            shard.places,
            shard.repeats,
        )
        for half, packed_texts, indices, counts in packet_rows:
            text_costs = np.bincount(
                unpack(packed_texts), np.repeat(costs[1 - half][indices], counts)
            )
            packed_costs.append(pack(text_costs.astype(np.int64)))
        return {name: group[name] for name in _TEXT[:-1]} | {"costs": packed_costs}

    def sum_costs(group: pa.Table) -> Columns:
        total = np.zeros(0, np.int64)
        for costs in map(unpack, group["costs"].to_pylist()):
            total = np.pad(total, (0, max(0, len(costs) - len(total))))
            total[: len(costs)] += costs
        block = {name: pa.repeat(group[name][0], len(total)) for name in _TEXT[:-1]}
        return block | {"place": np.arange(len(total)), "cost": total}

    key_schema = "language string, half int, block long"
    shard_bigrams = bigrams.select(
        "language", F.explode("shards").alias("shard"), "bigrams"
    )
    partial_costs = map_cogroups(
        packets,
        shard_bigrams,
        ["language", "shard"],
        score_shard,
        f"{key_schema}, costs binary",
    )
    return map_groups(
        partial_costs, _TEXT[:-1], sum_costs, f"{key_schema}, place long, cost long"
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(batch.num_rows)
    )


def _first(group: pa.Table, *names: str) -> Columns:
    return {name: group[name][:1] for name in names}


def _sum_counts(ngrams: np.ndarray, counts: np.ndarray) -> NgramCounts:
    distinct, inverse = unique_with_inverse(ngrams)
    return distinct, np.array(
        [np.bincount(inverse, half_counts) for half_counts in counts], np.int64
    )


def _merge_encoded_counts(parts: pa.ChunkedArray) -> NgramCounts:
    """Sum encoded n-gram counts, decoding only one part at a time."""
    decoded = (_decode_counts(part.as_py()) for part in parts)
    return reduce(
        lambda acc, part: _sum_counts(*map(np.hstack, zip(acc, part))), decoded
    )


def _encode_counts(ngrams: np.ndarray, counts: np.ndarray) -> list[bytes]:
    return [pack(np.diff(ngrams, prepend=0)), *map(pack, counts)]


def _decode_counts(encoded: list[bytes]) -> NgramCounts:
    deltas, *counts = map(unpack, encoded)
    return np.cumsum(deltas), np.array(counts)
