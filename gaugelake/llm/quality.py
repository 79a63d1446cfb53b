"""Document quality filtering using heuristic rules and per-language perplexity.

The word and style models are both unpruned trigram models with modified Kneser-Ney smoothing, built
from Spark counts over all texts. Because a model assigns high probability to its own training data,
texts are split into two folds, with near duplicates mostly in the same fold, and each fold is scored
by the models trained on the other.

The word model has a token for every word seen in training. Perplexity far above the language's median
indicates gibberish, garbled words or another language. Low perplexity is not informative, since any
text with a near duplicate in the other fold scores low.

Text that is too regular to be prose, such as lists, tables and all-caps text, is instead detected by
perplexity bounds under the style model, which maps all but the most frequent words to word shapes. This
model deduplicates passages within each group of a few million words, so that it does not memorize
boilerplate or large clusters of near duplicates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.llm.arrays import change_mask, mix64, pack, segment_sums, unpack
from gaugelake.llm.frames import (
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    with_passthrough_columns,
    limit_batch_bytes,
    store,
)
from gaugelake.llm.kneser_ney import (
    BOUNDARY,
    UNIFORM_MODEL,
    Model,
    estimate_model,
    trigrams,
)
from gaugelake.llm.text_statistics import STATISTICS_SCHEMA, compute_text_statistics
from gaugelake.llm.vocabulary import (
    Vocabulary,
    group_by_language,
    build_vocabularies,
    assign_folds,
    compute_word_keys,
)
from gaugelake.llm.word_model import compute_word_costs
from gaugelake.llm.word_shapes import FIRST_WORD_ID
from gaugelake.llm.words import Words, compute_shingle_hashes
from gaugelake.operators.skew import (
    broadcast_if_small,
    process_by_group_size,
    find_skewed_keys,
    look_up,
)

# Model key shared by rows with a missing or rare language.
OTHER_LANGUAGES = ""

# Approximate words per group when counting and scoring a language's texts for the style model.
_GROUP_WORDS = 8 * 1024 * 1024
# Processing takes dozens of bytes of memory per word, so each group is stored in smaller blocks.
_BLOCK_WORDS = 1024 * 1024
# Texts with more copies than this are deduplicated before being shuffled to their group.
_GROUP_COPIES = 32
# A trigram is a duplicate if it already ended an identical passage of this many words in its group.
_PASSAGE_WORDS = 4
# Bits of the 64-bit key not used by the trigram. They hold a hash that distinguishes its passages.
_PASSAGE_BITS = 40
# Per-row overhead, expressed in words.
_ROW_WORDS = 100
_STEPS_PER_BIT = 128
_MODEL_SCHEMA = "ngram_hashes binary, log_probabilities binary, context_hashes binary, log_backoffs binary"
_BLOCK_SCHEMA = "language string, half int, group long, block long"
_STATISTIC_COLUMNS = [field.split()[0] for field in STATISTICS_SCHEMA.split(", ")]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet.

    The perplexity bounds are the language's median divided by `ratio_below` and the median times
    `ratio_above`. For high-variance languages they are widened to `spreads` times the distance from
    the median to the upper quartile, on a log scale, if that is wider. A language needs at least
    `min_language_share` of the rows to get its own model, which also limits the number of models.
    A word needs at least `min_word_share` of its language's words to get its own token in the style
    model. The word model has no frequency cutoff, and only its upper bound applies.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    ratio_below: float = 2.0
    ratio_above: float = 3.0
    spreads: float = 5.0
    min_language_share: float = 0.001
    min_word_share: float = 0.0015


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics and a keep/drop decision for each row of `doc_id`, `text` and `lang`.

    The result has `doc_id`, the counts from `compute_text_statistics`, `base_failed` (too short or too
    repetitive), `kept` (passes those rules and all perplexity bounds), `language`, the style `perplexity`
    with `min_perplexity` and `max_perplexity`, `word_perplexity` with `max_word_perplexity`, and a
    `fingerprint` of the input row.

    Null text is treated as empty and fails as too short. Texts are never truncated. Every row is assessed
    regardless of its id, but duplicate texts count once towards models and bounds. The bounds are null if
    no text in the language passes the heuristic rules. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        _fingerprint().alias("fingerprint"),
        _model_language(docs, rules.min_language_share).alias("language"),
        "text",
    )
    doc_keys = store(texts.select("doc_id", "fingerprint"))
    vocabularies = docs.sparkSession.sparkContext.broadcast(
        build_vocabularies(texts, rules.min_word_share)
    )
    skewed_keys = find_skewed_keys(doc_keys, ["fingerprint"], _GROUP_COPIES)
    texts = process_by_group_size(
        texts.drop("doc_id"),
        skewed_keys,
        lambda df: df,
        lambda skewed: skewed.distinct(),
    )
    blocks = store(_build_blocks(texts, vocabularies))
    style_scores = store(
        _compute_entropies(
            blocks, store(fit_models(blocks, vocabularies)), vocabularies
        )
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    scored = store(
        style_scores.join(
            compute_word_costs(blocks, vocabularies),
            ["language", "half", "block", "place"],
        )
        .withColumn("word_bits", F.col("word_cost") / (F.col("n_words") + 1))
        .withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
        )
        .drop("half", "block", "place", "word_cost")
    )
    word_bounds = _bands(scored.withColumn("bits", F.col("word_bits")), rules)
    word_upper_bounds = word_bounds.select("language", F.col("most").alias("word_most"))
    bounds = F.broadcast(_bands(scored, rules).join(word_upper_bounds, "language"))
    is_within_bounds = F.col("bits").between(F.col("least"), F.col("most"))
    is_within_bounds &= F.col("word_bits") <= F.col("word_most")
    return (
        look_up(doc_keys, scored, ["fingerprint"])
        .join(bounds, "language", "left")
        .select(
            "doc_id",
            *_STATISTIC_COLUMNS,
            "base_failed",
            (~F.col("base_failed") & is_within_bounds).alias("kept"),
            "language",
            F.pow(2, "bits").alias("perplexity"),
            F.pow(2, "least").alias("min_perplexity"),
            F.pow(2, "most").alias("max_perplexity"),
            F.pow(2, "word_bits").alias("word_perplexity"),
            F.pow(2, "word_most").alias("max_word_perplexity"),
            "fingerprint",
        )
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged."""

    def drop_rejected(df: DataFrame) -> DataFrame:
        assessments = assess_quality(df, rules).withColumnRenamed(
            "doc_id", "rejected_id"
        )
        rejected = store(
            assessments.filter(~F.col("kept"))
            .select("rejected_id", "fingerprint")
            .distinct()
        )
        join_condition = F.col("doc_id").eqNullSafe(F.col("rejected_id")) & (
            _fingerprint() == F.col("fingerprint")
        )
        return df.join(broadcast_if_small(rejected), join_condition, "anti")

    return with_passthrough_columns(docs, ["doc_id", "text", "lang"], drop_rejected)


def fit_models(blocks: DataFrame, vocabularies: Broadcast) -> DataFrame:
    """Fit a style model per `language` and `half` from the trigrams of each group's distinct passages.

    Texts are assigned to groups by content, so the models do not depend on how rows are partitioned.
    """

    def count_ngrams(group: pa.Table) -> Columns:
        ngrams, counts = _count_distinct_passages(
            group, vocabularies.value[group["language"][0].as_py()]
        )
        keys = {
            name: pa.repeat(group[name][0], len(ngrams))
            for name in ("language", "half")
        }
        return keys | {"ngram": ngrams, "count": counts}

    def fit_from_counts(counts: pa.Table) -> Columns:
        counts = counts.sort_by("ngram")
        row = estimate_model(
            counts["ngram"].to_numpy(), counts["count"].to_numpy()
        ).to_row()
        return {name: counts[name][:1] for name in ("language", "half")} | {
            name: [row[name]] for name in row
        }

    schema = "language string, half int, ngram int, count long"
    partial_counts = map_groups(
        blocks, ["language", "half", "group"], count_ngrams, schema
    )
    totals = partial_counts.groupBy("language", "half", "ngram").agg(
        F.sum("count").alias("count")
    )
    return map_groups(
        totals,
        ["language", "half"],
        fit_from_counts,
        f"language string, half int, {_MODEL_SCHEMA}",
    )


def _count_distinct_passages(
    group: pa.Table, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return a group's trigrams and the number of distinct passages ending in each, using one array in place."""
    passages = np.empty((_flatten_column(group, "n_words") + 1).sum(), np.uint64)
    offset = 0
    for ids, oov_keys in zip(group["ids"], group["unknown"]):
        block_keys = _passage_keys(
            unpack(ids.as_py()), np.frombuffer(oov_keys.as_py(), np.int64), vocabulary
        )
        passages[offset : offset + len(block_keys)] = block_keys
        offset += len(block_keys)
    passages.sort()
    duplicate_indices = np.flatnonzero(~change_mask(passages))
    passages >>= _PASSAGE_BITS
    run_offsets = np.append(np.flatnonzero(change_mask(passages)), len(passages))
    return passages[run_offsets[:-1]].astype(np.int32), np.diff(
        run_offsets - np.searchsorted(duplicate_indices, run_offsets)
    )


def _passage_keys(
    ids: np.ndarray, oov_keys: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return a 64-bit key per trigram that packs the trigram with a hash of the passage ending in it.

    The first trigrams of a text have too few preceding words, so they use the hash of its first passage.
    """
    ngrams, offsets = _extract_trigrams(ids, vocabulary)
    words = ids.astype(np.uint64)
    words[(ids != BOUNDARY) & (ids < FIRST_WORD_ID)] = oov_keys
    hashes = compute_shingle_hashes(mix64(words), _PASSAGE_WORDS)
    lengths = np.diff(offsets)
    for text_index in np.flatnonzero(lengths < _PASSAGE_WORDS):
        text_slice = slice(offsets[text_index], offsets[text_index + 1])
        hashes[text_slice] = compute_shingle_hashes(
            mix64(words[text_slice]), _PASSAGE_WORDS
        )
    starts = np.maximum(
        np.arange(len(ngrams)) + 1 - _PASSAGE_WORDS, np.repeat(offsets[:-1], lengths)
    )
    return (
        ngrams.astype(np.uint64) << _PASSAGE_BITS | hashes[starts] >> 64 - _PASSAGE_BITS
    )


def _fingerprint() -> Column:
    return F.xxhash64(F.isnull("lang"), "lang", "text")


def _model_language(docs: DataFrame, min_share: float) -> Column:
    common_languages = (
        docs.groupBy("lang")
        .count()
        .filter(F.col("count") >= min_share * docs.count())
        .collect()
    )
    has_own_model = F.col("lang").isin(
        [row.lang for row in common_languages if row.lang]
    )
    return F.when(has_own_model, F.col("lang")).otherwise(OTHER_LANGUAGES)


def _build_blocks(texts: DataFrame, vocabularies: Broadcast) -> DataFrame:
    """Deduplicate texts and aggregate their statistics and encoded words into one row per block.

    `ids` has a boundary token after each text. `unknown` holds the keys of the out-of-vocabulary (OOV)
    words, which `ids` encodes only by shape.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in limit_batch_bytes(batches):
            for language, rows in group_by_language(batch):
                yield _profile_texts(rows, vocabularies.value[language])

    def build_block(rows: pa.Table) -> Columns:
        rows = rows.take(
            np.unique(rows["fingerprint"].to_numpy(), return_index=True)[1]
        )
        return {
            **{name: rows[name][:1] for name in ("language", "half", "group", "block")},
            **{name: [rows[name].to_numpy()] for name in array_columns},
            "ids": [pack(np.concatenate(list(map(unpack, rows["ids"].to_pylist()))))],
            "unknown": [b"".join(rows["unknown"].to_pylist())],
        }

    array_columns = ["fingerprint", *_STATISTIC_COLUMNS]
    words_schema = "ids binary, unknown binary"
    profiles = map_batches(
        texts,
        profile_batches,
        f"{_BLOCK_SCHEMA}, fingerprint long, {STATISTICS_SCHEMA}, {words_schema}",
    )
    arrays_schema = ", ".join(f"{name} array<long>" for name in array_columns)
    return map_groups(
        profiles,
        ["language", "half", "block"],
        build_block,
        f"{_BLOCK_SCHEMA}, {arrays_schema}, {words_schema}",
    )


def _profile_texts(rows: pa.RecordBatch, vocabulary: Vocabulary) -> Columns:
    """Compute block assignments, statistics and encoded words for a batch of texts in one language."""
    fold_weight = (
        vocabulary.counts.sum() + (_ROW_WORDS - 1) * vocabulary.counts[BOUNDARY]
    ) / 2
    n_groups = math.ceil(fold_weight / _GROUP_WORDS)
    block_ids = rows["fingerprint"].to_numpy() % (
        n_groups * math.ceil(fold_weight / n_groups / _BLOCK_WORDS)
    )
    words = Words(rows["text"])
    hashes = words.hashes()
    keys = compute_word_keys(words, hashes)
    ids = vocabulary.ids_of(keys)
    text_slices = list(map(slice, words.offsets[:-1], words.offsets[1:]))
    return compute_text_statistics(words, hashes) | {
        "language": rows["language"],
        "half": assign_folds(words, hashes),
        "group": block_ids % n_groups,
        "block": block_ids,
        "fingerprint": rows["fingerprint"],
        "ids": [
            pack(np.append(ids[text_slice], BOUNDARY)) for text_slice in text_slices
        ],
        "unknown": [
            keys[text_slice][ids[text_slice] < FIRST_WORD_ID].tobytes()
            for text_slice in text_slices
        ],
    }


def _flatten_column(blocks: pa.Table, name: str) -> np.ndarray:
    return blocks[name].combine_chunks().flatten().to_numpy()


def _extract_trigrams(
    ids: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    return trigrams(vocabulary.style_tokens[ids]), np.append(
        0, np.flatnonzero(ids == BOUNDARY) + 1
    )


def _compute_entropies(
    blocks: DataFrame, models: DataFrame, vocabularies: Broadcast
) -> DataFrame:
    """Compute each text's style cross-entropy in `bits` per token. Large languages are split across tasks."""

    def score_group(group: pa.Table, model_rows: pa.Table) -> Columns:
        model = (
            Model.from_row(model_rows.to_pylist()[0])
            if model_rows.num_rows
            else UNIFORM_MODEL
        )
        bits = []
        vocabulary = vocabularies.value[group["language"][0].as_py()]
        for ids in group["ids"]:
            ngrams, offsets = _extract_trigrams(unpack(ids.as_py()), vocabulary)
            bits.append(
                -segment_sums(model.log2_probabilities(ngrams), offsets)
                / np.diff(offsets)
            )
        sizes = list(map(len, bits))
        return {
            **{
                name: np.repeat(group[name].to_numpy(), sizes)
                for name in ("language", "half", "block")
            },
            **{
                name: _flatten_column(group, name)
                for name in ("fingerprint", *_STATISTIC_COLUMNS)
            },
            "place": np.concatenate(list(map(np.arange, sizes))),
            "bits": np.concatenate(bits),
        }

    keys = ["language", "half", "group"]
    groups = F.broadcast(blocks.select(*keys).distinct())
    replicated_models = models.withColumn("half", 1 - F.col("half")).join(
        groups, ["language", "half"]
    )
    schema = f"language string, half int, block long, place long, fingerprint long, {STATISTICS_SCHEMA}, bits double"
    return map_cogroups(blocks, replicated_models, keys, score_group, schema)


def _bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute per-language bounds on bits per token (`least`, `most`) from a histogram of the texts' scores."""
    binned_bits = F.round(F.col("bits") * _STEPS_PER_BIT) / _STEPS_PER_BIT
    texts = scored.filter(~F.col("base_failed")).select(
        "language", "fingerprint", binned_bits.alias("bits")
    )
    language_window = Window.partitionBy("language")
    cumulative_share = F.sum("count").over(language_window.orderBy("bits")) / F.sum(
        "count"
    ).over(language_window)
    histogram = (
        texts.distinct()
        .groupBy("language", "bits")
        .count()
        .withColumn("share", cumulative_share)
    )
    median, upper_quartile = (
        F.min(F.when(F.col("share") >= quantile, F.col("bits")))
        for quantile in (0.5, 0.75)
    )
    margin = rules.spreads * (upper_quartile - median)
    return histogram.groupBy("language").agg(
        (median - F.greatest(margin, F.lit(math.log2(rules.ratio_below)))).alias(
            "least"
        ),
        (median + F.greatest(margin, F.lit(math.log2(rules.ratio_above)))).alias(
            "most"
        ),
    )
