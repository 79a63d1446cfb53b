"""Per-language vocabularies of unbounded size, with word ids assigned by frequency.

The corpus is split into two folds, each scored by a model trained on the other. A word is therefore in
the vocabulary only if it occurs in both folds. Out-of-vocabulary words fall back to their word shape.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.arrays import change_mask, find
from gaugelake.llm.frames import Columns, map_batches, limit_batch_bytes, store
from gaugelake.llm.kneser_ney import VOCAB_SIZE, BOUNDARY
from gaugelake.llm.word_shapes import FIRST_WORD_ID, compute_shape_ids
from gaugelake.llm.words import Words, compute_shingle_hashes

_SHAPE_BITS = FIRST_WORD_ID.bit_length()
_SHAPE_MASK = (1 << _SHAPE_BITS) - 1
_SHINGLE_WORDS = 5
# A task merges and flushes its per-batch word counts once it has buffered this many.
_HELD_COUNTS = 1024 * 1024


@dataclass(frozen=True)
class Vocabulary:
    """The sorted `keys` of in-vocabulary words and their `ids`. The boundary and shapes take the lowest ids.

    `counts` holds the frequency of each id. `style_tokens` maps each id to a one-byte token: the most
    frequent words have their own token, and all other words map to their shape.
    """

    keys: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    style_tokens: np.ndarray

    def ids_of(self, keys: np.ndarray) -> np.ndarray:
        """Look up each word's id, falling back to its shape id if it is out of vocabulary."""
        encoded = pa.array(keys).dictionary_encode()
        distinct_keys = encoded.dictionary.to_numpy()
        # Lookups in a large vocabulary are much faster in sorted key order.
        order = np.argsort(distinct_keys)
        ids = distinct_keys & _SHAPE_MASK
        positions = find(self.keys, distinct_keys[order])
        ids[order[positions >= 0]] = self.ids[positions[positions >= 0]]
        return ids[encoded.indices.to_numpy()]


def compute_word_keys(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return each word's hash with its shape id packed into the low bits."""
    return hashes.view(np.int64) << _SHAPE_BITS | compute_shape_ids(words)


def assign_folds(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Assign each text a fold by the low bit of its minimum shingle hash, which near duplicates tend to share."""
    shingle_hashes = compute_shingle_hashes(hashes, _SHINGLE_WORDS)
    shingle_hashes[words.left_in_text() < _SHINGLE_WORDS] = np.iinfo(np.uint64).max
    folds = np.zeros(len(words.counts), np.int32)
    has_words = words.counts > 0
    folds[has_words] = (
        np.minimum.reduceat(shingle_hashes, words.offsets[:-1][has_words]) % 2
    )
    return folds


def group_by_language(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[str, pa.RecordBatch | pa.Table]]:
    """Yield each distinct `language` with its rows."""
    for language in rows["language"].unique():
        yield language.as_py(), rows.filter(pc.equal(rows["language"], language))


def build_vocabularies(
    texts: DataFrame, min_style_share: float
) -> dict[str, Vocabulary]:
    """Build a vocabulary for each `language` from exact word counts over the `text` column."""
    schema = "language string, key long, in_first long, in_second long"
    sum_exprs = [F.sum(name).alias(name) for name in ("in_first", "in_second")]
    partial_counts = map_batches(texts.select("language", "text"), _count_words, schema)
    word_counts = partial_counts.groupBy("language", "key").agg(*sum_exprs)
    shape = F.col("key").bitwiseAND(_SHAPE_MASK)
    key = (
        F.when(F.least("in_first", "in_second") > 0, F.col("key"))
        .otherwise(shape)
        .alias("key")
    )
    vocab_counts = store(word_counts.groupBy("language", key).agg(*sum_exprs)).toArrow()
    return {
        language: _build_vocabulary(rows, min_style_share)
        for language, rows in group_by_language(vocab_counts)
    }


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count each word per fold. Batches share most words, so counts are pre-aggregated before the shuffle."""
    buffered_counts, n_buffered = defaultdict(list), 0
    for batch in limit_batch_bytes(batches):
        for language, rows in group_by_language(batch):
            words = Words(rows["text"])
            hashes = words.hashes()
            folds = assign_folds(words, hashes)
            keys = np.append(
                compute_word_keys(words, hashes), np.full(len(folds), BOUNDARY)
            )
            folds = np.append(np.repeat(folds, words.counts), folds)
            for fold in (0, 1):
                distinct_keys, counts = np.unique(
                    keys[folds == fold], return_counts=True
                )
                buffered_counts[language].append(
                    (distinct_keys, counts * (1 - fold), counts * fold)
                )
                n_buffered += len(distinct_keys)
        if n_buffered >= _HELD_COUNTS:
            yield from starmap(_merge_word_counts, buffered_counts.items())
            buffered_counts, n_buffered = defaultdict(list), 0
    yield from starmap(_merge_word_counts, buffered_counts.items())


def _merge_word_counts(language: str, parts: list[tuple[np.ndarray, ...]]) -> Columns:
    keys, *counts_by_fold = map(np.concatenate, zip(*parts))
    # Each part is already sorted, which the stable sort takes advantage of.
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(change_mask(keys[order]))
    in_first, in_second = (
        np.add.reduceat(counts[order], starts) for counts in counts_by_fold
    )
    return {
        "language": pa.repeat(language, len(starts)),
        "key": keys[order[starts]],
        "in_first": in_first,
        "in_second": in_second,
    }


def _build_vocabulary(rows: pa.Table, min_style_share: float) -> Vocabulary:
    """Rank words by their smaller fold count, so duplicates of one text do not inflate their rank."""
    keys, *counts_by_fold = (
        rows[name].to_numpy() for name in ("key", "in_first", "in_second")
    )
    min_counts = np.minimum(*counts_by_fold)
    totals = np.add(*counts_by_fold)
    is_word = keys >> _SHAPE_BITS != 0
    ranked = np.flatnonzero(is_word)[np.lexsort((keys[is_word], -min_counts[is_word]))]
    counts = np.append(np.zeros(FIRST_WORD_ID, np.int64), totals[ranked])
    counts[keys[~is_word]] = totals[~is_word]

    min_fold_size = min(
        fold_counts[keys != BOUNDARY].sum() for fold_counts in counts_by_fold
    )
    n_style_tokens = min(
        VOCAB_SIZE,
        FIRST_WORD_ID
        + (min_counts[ranked] >= max(2, min_style_share * min_fold_size)).sum(),
    )
    style_tokens = np.append(
        np.arange(n_style_tokens),
        keys[ranked[n_style_tokens - FIRST_WORD_ID :]] & _SHAPE_MASK,
    )
    order = np.argsort(keys[ranked]).astype(np.int32)
    return Vocabulary(
        keys[ranked[order]],
        FIRST_WORD_ID + order,
        counts,
        style_tokens.astype(np.uint8),
    )
