"""Tests that the backoff automaton's text probabilities match the smoothing formula."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugelake.llm import queries
from gaugelake.llm.automaton import BackoffAutomaton, KeyIndex, NgramLevel, Smoothing
from gaugelake.llm.language_model import score_texts, sort_hashes
from tests.llm.support import EDGE_CASE_TEXTS, documents, split, stored_rows
from tests.support import assert_rows_equal, collect_rows

START, END = object(), object()


def expected_scores(rows: list[tuple], is_held_out, order: int) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = [START, *split(text, lower=True), END]
        return [
            tuple(tokens[max(0, end - order) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / (total_tokens + vocab_size + 1)
        history_count = history_counts[ngram[:-1]]
        backoff_prob = probability(ngram[1:])
        return (
            (ngram_counts[ngram] + 4 * history_count**0.8 * backoff_prob)
            / (history_count + 4 * history_count**0.8)
            if history_count
            else backoff_prob
        )

    train_ngrams = [
        ngram
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for ngram in extract_ngrams(text)
    ]
    ngram_counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    history_counts = Counter(
        ngram[start:-1] for ngram in train_ngrams for start in range(len(ngram))
    )
    total_tokens = len(train_ngrams)
    vocab_size = len({ngram[-1] for ngram in train_ngrams})
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(doc_ngrams),
            sum(ngram[-1:] in ngram_counts for ngram in doc_ngrams),
            total_tokens,
            math.fsum(math.log10(probability(ngram[-1:])) for ngram in doc_ngrams),
            math.fsum(math.log10(probability(ngram)) for ngram in doc_ngrams),
        )
        for doc_id, doc_ngrams in (
            (doc_id, extract_ngrams(text)) for doc_id, text in rows
        )
    ]


@pytest.mark.parametrize("order, fan_out", [(1, 9), (2, 9), (4, 9), (2, 1)])
def test_edge_case_scores_match_formula(spark, limit_fan_out, order, fan_out):
    limit_fan_out(fan_out)
    rng = random.Random(order)
    texts = [" ".join(rng.choices("aAbbcdé", k=rng.randint(0, 150))) for _ in range(40)]
    rows = [*enumerate(EDGE_CASE_TEXTS + texts), (None, texts[0]), (10, texts[1])]
    scores = score_texts(documents(spark, rows), F.col("doc_id") % 3 == 1, order)
    assert_rows_equal(
        scores,
        expected_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 3 == 1, order
        ),
    )


def test_transition_probabilities_including_backoff_sum_to_one():
    # The text "a a b" between boundary tokens, with labels 0 = boundary, 1 = a and 2 = b.
    zeros = np.zeros(3, int)
    unigrams = NgramLevel(np.array([1, 2, 1]), zeros, zeros, np.arange(3))
    bigrams = NgramLevel(
        np.ones(4, int),
        np.array([0, 1, 1, 2]),
        np.array([1, 1, 2, 0]),
        np.array([1, 1, 2, 0]),
    )
    automaton = BackoffAutomaton([unigrams, bigrams], 0, 4, 3, Smoothing())
    for history in range(4):
        log_probs = [
            automaton.log10_probabilities(np.array([history, token]))[1]
            for token in range(4)
        ]
        assert sum(10**log_prob for log_prob in log_probs) == pytest.approx(1)


def test_ngram_model_outperforms_unigram_baseline_on_held_out_text(spark):
    rng = random.Random(0)
    phrases = [
        "the pump runs hot",
        "a fan stands still",
        "the gearbox hums",
        "pressure falls at night",
    ]
    docs = documents(
        spark, [(doc_id, " ".join(rng.choices(phrases, k=20))) for doc_id in range(50)]
    )
    held_out = score_texts(docs, F.col("doc_id") < 10).filter("held_out")
    assert all(
        score > 0.6 * base_score
        for base_score, score in collect_rows(held_out, "base_score", "score")
    )


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_scores_are_zero_without_training_data(spark, rows):
    assert_rows_equal(
        score_texts(documents(spark, rows), F.lit(True)),
        [(1, True, 3, 0, 0, 0.0, 0.0)] * len(rows),
    )


def test_corpus_scores_match_formula(spark, data_root):
    rows = stored_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    expected = expected_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2, 3
    )
    assert_rows_equal(queries.text_likelihoods(spark, data_root / "sf0.001"), expected)


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_key_index_finds_only_indexed_keys(size):
    states, labels = np.random.default_rng(0).integers(0, 1000, (2, 2 * size + 10))
    keys = np.random.default_rng(1).permutation(np.unique(states << 32 | labels))
    assert KeyIndex(keys[:size]).find(keys).tolist() == [
        *range(size),
        *[-1] * (len(keys) - size),
    ]


@pytest.mark.parametrize("size, largest", [(0, 1), (5000, 100), (5000, 2**64 - 1)])
def test_sorts_hashes_even_when_only_low_bits_differ(size, largest):
    hashes = np.random.default_rng(0).integers(0, largest, size, np.uint64)
    sort_indices, sorted_hashes = sort_hashes(hashes)
    assert sort_indices.tolist() == np.argsort(hashes, kind="stable").tolist()
    assert sorted_hashes.tolist() == sorted(hashes.tolist())
