"""Tests that quality metrics match their definitions and perplexity thresholds reject low-quality text."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gaugelake.llm import kneser_ney, quality, queries, word_model
from gaugelake.llm.arrays import pack
from gaugelake.llm.quality import assess_quality, filter_by_quality
from gaugelake.llm.vocabulary import Vocabulary, assign_folds
from gaugelake.llm.word_shapes import FIRST_WORD_ID, compute_shape_ids
from gaugelake.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    split,
    stored_rows,
    table,
)
from tests.support import assert_rows_equal, collect_rows


def expected_counts(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    fails_rules = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        fails_rules,
    )


def expected_probability(counts: Counter, ngram: tuple, vocab_size: int = 256) -> float:
    if not ngram:
        return 1 / vocab_size
    backoff_prob = expected_probability(
        Counter(observed[1:] for observed in counts), ngram[1:], vocab_size
    )
    n1, n2, n3, n4 = (
        sum(count == frequency for count in counts.values())
        for frequency in (1, 2, 3, 4)
    )
    discounts = [0, 0.5, 1, 1.5]
    if n1 and n2 and n3 and n4:
        y = n1 / (n1 + 2 * n2)
        estimated = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        discounts = [0, *estimated] if min(estimated) > 0 else discounts
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
    return (
        discounted_count
        + sum(discounts[min(count, 3)] for count in context_counts) * backoff_prob
    ) / sum(context_counts)


@pytest.mark.parametrize("length", [3, 3000])
def test_kneser_ney_probabilities_match_reference(length):
    tokens = np.append(np.random.default_rng(0).zipf(1.5, length) % 60, 0).astype(
        np.uint8
    )
    ngrams, counts = np.unique(kneser_ney.trigrams(tokens), return_counts=True)
    model = kneser_ney.Model.from_row(
        kneser_ney.estimate_model(ngrams, counts).to_row()
    )
    ngram_counts = Counter(
        {tuple(int(ngram).to_bytes(3)): count for ngram, count in zip(ngrams, counts)}
    )
    query_ngrams = np.array([*ngrams[::40], 0x0101FF, 0xFF0102, 0xFFFF01, 0xFFFFFF])
    expected = [
        math.log2(expected_probability(ngram_counts, tuple(int(ngram).to_bytes(3))))
        for ngram in query_ngrams
    ]
    assert model.log2_probabilities(query_ngrams) == pytest.approx(expected, abs=1e-4)
    for context in (0x0000, 0x0101, 0xFF02, 0xFFFF):
        assert np.exp2(
            model.log2_probabilities(context * 256 + np.arange(256))
        ).sum() == pytest.approx(1)


def test_rejects_low_and_high_perplexity_despite_duplicates(spark):
    rng = random.Random(0)
    # Synthetic low-quality text: tag lists and random characters.
    tag_lists = [
        " | ".join(f"t{seed}g{number}x" for number in range(100 + seed))
        for seed in range(12)
    ]
    noise = " ".join(
        "".join(rng.choices("aZ7#,.", k=rng.randint(1, 12))) for _ in range(60)
    )
    rows = [(seed, generate_prose(seed, 300), "en") for seed in range(200)]
    rows += [(1000 + i, generate_prose(0, 300), "en") for i in range(200)]
    rows += [
        (doc_id, text, lang)
        for text in tag_lists
        for doc_id, lang in ((-1, "en"), (2000, "tags"))
    ]
    rows += [(-2, noise, "en"), (-3, generate_prose(0, 300), None)]
    quality_df = assess_quality(
        table(spark, rows, "doc_id long, text string, lang string")
    )
    rejected_df = quality_df.filter("NOT kept").selectExpr(
        "doc_id", "perplexity > max_perplexity"
    )
    assert_rows_equal(rejected_df, [(-1, False)] * len(tag_lists) + [(-2, True)])


def test_prose_with_garbled_rare_words_is_rejected(spark, data_root):
    rows = stored_rows(data_root / "sf0.1", "documents", "doc_id", "text", "lang")
    english_texts = {doc_id: text for doc_id, text, lang in rows if lang == "en"}
    common_words = dict(
        Counter(
            word for text in english_texts.values() for word in split(text)
        ).most_common(200)
    )
    labels = stored_rows(data_root / "sf0.1", "labels", "doc_id", "quality")
    clean_ids = [
        doc_id
        for doc_id, is_good in labels
        if is_good and not expected_counts(english_texts.get(doc_id))[-1]
    ]
    clean_ids, rng = clean_ids[:5], random.Random(0)

    # Simulate corruption by randomizing the lowercase letters in all but the most common words.
    def garble(word: str) -> str:
        if word in common_words:
            return word
        return re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), word)

    garbled_rows = [
        (-1, " ".join(map(garble, split(english_texts[doc_id]))))
        for doc_id in clean_ids
    ]
    quality_df = assess_quality(
        documents(spark, [*english_texts.items(), *garbled_rows])
    )
    actual_df = quality_df.filter(quality_df["doc_id"].isin([-1, *clean_ids])).select(
        "doc_id", "kept"
    )
    assert_rows_equal(
        actual_df, [(-1, False)] * 5 + [(doc_id, True) for doc_id in clean_ids]
    )


def test_word_perplexities_match_reference_across_shards_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(word_model, "_SHARD_WORDS", 200)
    monkeypatch.setattr(word_model, "_TURN_WORDS", 2000)
    rng = np.random.default_rng(0)
    texts = [
        "",
        *(" ".join(f"w{rank % 900}" for rank in rng.zipf(1.2, 80)) for _ in range(60)),
    ]
    words = Words(pa.array(texts))
    folds = assign_folds(words, words.hashes())
    shape_ids = dict(zip(words.strings().to_pylist(), compute_shape_ids(words)))
    words_by_fold = [
        {
            word
            for text, doc_fold in zip(texts, folds)
            if doc_fold == fold
            for word in split(text)
        }
        for fold in (0, 1)
    ]
    vocab = words_by_fold[0] & words_by_fold[1]
    assert len(vocab) > 256

    def extract_trigrams(text: str) -> list[tuple]:
        tokens = [
            0,
            0,
            *(word if word in vocab else shape_ids[word] for word in split(text)),
            0,
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    counts = [Counter(), Counter()]
    vocab_size = FIRST_WORD_ID + len(vocab)
    for text, fold in zip(texts, folds):
        counts[fold].update(extract_trigrams(text))
    quality_df = assess_quality(documents(spark, enumerate(texts + texts[:9])))
    perplexities = dict(collect_rows(quality_df, "doc_id", "word_perplexity"))
    for doc_id in range(0, len(texts), 10):
        text, train_counts = texts[doc_id], counts[1 - folds[doc_id]]
        log_probs = [
            math.log2(expected_probability(train_counts, ngram, vocab_size))
            for ngram in extract_trigrams(text)
        ]
        bits = math.log2(vocab_size) * sum(
            word not in vocab for word in split(text)
        ) - sum(log_probs)
        assert perplexities[doc_id] == pytest.approx(
            2 ** (bits / len(log_probs)), rel=1e-4
        )


def test_trigram_is_counted_once_per_distinct_passage():
    shape_id = 1
    trigram = [FIRST_WORD_ID, FIRST_WORD_ID + 1, FIRST_WORD_ID + 2]
    vocabulary = Vocabulary(
        *[np.zeros(0)] * 3, style_tokens=np.arange(256, dtype=np.uint8)
    )
    ids = np.array([shape_id, *trigram] * 2000 + [kneser_ney.BOUNDARY])
    unknown_words = np.tile(np.arange(1000, 2000), 2)
    group = pa.table(
        {
            "n_words": [[len(ids) - 1]],
            "ids": [pack(ids)],
            "unknown": [unknown_words.tobytes()],
        }
    )
    counts = dict(zip(*quality._count_distinct_passages(group, vocabulary)))
    assert counts[int.from_bytes(trigram)] == 1000


def test_keeps_near_duplicates_and_shared_passages_regardless_of_partitioning(spark):
    rng = random.Random(0)
    original = generate_prose(9000, 60).split()
    passage = generate_prose(9001, 60)

    def make_near_duplicate() -> str:
        words = list(original)
        words[rng.randrange(len(words))] = rng.choice(["", "so", "also", "thus"])
        return " ".join(words)

    texts = [generate_prose(seed, 100) for seed in range(1500)] + [
        make_near_duplicate() for _ in range(750)
    ]
    texts += [f"{generate_prose(seed, 10)} {passage}" for seed in range(5000, 5200)]
    docs = documents(spark, enumerate(texts))
    results = collect_rows(assess_quality(docs), "doc_id", "perplexity", "kept")
    assert [doc_id for doc_id, _, is_kept in results if not is_kept] == []
    assert_rows_equal(
        assess_quality(docs.repartition(7)).select("doc_id", "perplexity", "kept"),
        results,
    )


def test_computes_edge_case_metrics_and_drops_only_rejected_rows(spark):
    valid_rows = [
        *((seed, generate_prose(seed, 200)) for seed in range(40)),
        (None, generate_prose(1, 200)),
        (2, generate_prose(2, 200)),
    ]
    rows = [*valid_rows, *enumerate(EDGE_CASE_TEXTS), (None, None)]
    results = collect_rows(assess_quality(documents(spark, rows)))
    assert_rows_equal(
        [row[:7] for row in results],
        [(doc_id, *expected_counts(text)) for doc_id, text in rows],
    )
    assert_rows_equal(
        filter_by_quality(documents(spark, rows)),
        collect_rows(documents(spark, valid_rows)),
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_corpus_keeps_no_rows(spark, rows):
    assert collect_rows(assess_quality(documents(spark, rows)), "kept") == [
        (False,)
    ] * len(rows)


def test_document_quality_query_agrees_with_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    results = {
        row[0]: row for row in collect_rows(queries.document_quality(spark, data_dir))
    }
    for doc_id, text in stored_rows(data_dir, "documents", "doc_id", "text"):
        assert results[doc_id][1:7] == expected_counts(text)
    labels = stored_rows(data_dir, "labels", "doc_id", "quality")
    predictions = [
        (is_good, results[doc_id][7])
        for doc_id, is_good in labels
        if not results[doc_id][6]
    ]
    assert np.mean([is_kept for is_good, is_kept in predictions if is_good]) > 0.98
    assert np.mean([is_kept for is_good, is_kept in predictions if not is_good]) < 0.1
