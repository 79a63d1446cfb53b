"""Tests that FM-index decontamination finds exactly the same passages as a brute-force search."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugelake.llm import queries
from gaugelake.llm.decontamination import drop_contaminated, find_benchmark_spans
from gaugelake.llm.fm_index import FmIndex
from gaugelake.llm.suffix_array import build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    split,
    stored_rows,
    table,
)
from tests.support import assert_rows_equal, collect_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS = "item_id long, text string"


def expected_overlaps(
    rows: list[tuple], items: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        words = split(text, True, WORD_PATTERN)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    result = []
    for doc_id, text in rows:
        words = split(text, True, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return result


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=12),
    st.integers(1, 30),
    st.lists(st.integers(0, 300), max_size=40),
    st.integers(1, 9),
)
def test_suffix_array_is_sorted_for_any_refinement_step(pattern, repeats, middle, step):
    text = pattern * repeats + middle + pattern * repeats
    suffix_array = build_suffix_array(np.array(text, np.int32), step=step).tolist()
    assert suffix_array == sorted(range(len(text)), key=lambda start: text[start:])
    prefixes = [
        text[start : start + 50]
        for start in build_suffix_array(np.array(text, np.int32), 50, step)
    ]
    assert prefixes == sorted(prefixes)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 4), max_size=200),
    st.lists(st.integers(0, 9), min_size=1, max_size=3),
    st.integers(1, 20),
)
def test_fm_index_locates_all_phrase_occurrences(text, phrase, sample_rate):
    index = FmIndex(np.array(text, np.int32), sample_rate)
    (range_start,), (range_end,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(range_start, range_end))) == expected


@pytest.mark.parametrize("block_bytes", [10_000, 10**6])
def test_edge_cases_match_brute_force_with_single_or_multiple_blocks(
    spark, block_bytes
):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "B", "b,", "é", "c-d"], k=rng.randint(0, 30)))
        for _ in range(100)
    ]
    rows = [*enumerate(texts[:80] + EDGE_CASE_TEXTS), (None, texts[0]), (1, texts[1])]
    items = [
        *enumerate(texts[80:] + EDGE_CASE_TEXTS),
        (None, "b é b"),
        (3, "a a a"),
        (3, "a a a"),
    ]
    result = find_benchmark_spans(
        documents(spark, rows), table(spark, items, ITEMS), 6, block_bytes=block_bytes
    )
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected_overlaps(rows, items, 6),
    )


def test_spans_are_merged_and_removed_within_document_boundaries(spark):
    docs = documents(
        spark, [(1, "🙂 é One, two THREE four! rest one"), (2, "two three")]
    )
    benchmark = table(spark, [(7, "one two three"), (8, "two three four")], ITEMS)
    result = find_benchmark_spans(
        docs.coalesce(1).sortWithinPartitions("doc_id"), benchmark
    )
    assert collect_rows(result, "spans", "clean_text") == [
        ([{"start": 4, "end": 23, "first_word": 2, "n_words": 4}], "🙂 é ! rest one"),
        ([], "two three"),
    ]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_prose(1, 13)
    docs = documents(
        spark,
        [
            (1, f"{item} {generate_prose(2, 247)}"),
            (2, f"{item} {generate_prose(2, 248)}"),
            (3, None),
        ],
    )
    assert_rows_equal(
        drop_contaminated(docs, table(spark, [(0, item)], ITEMS)),
        collect_rows(docs.filter("doc_id > 1")),
    )
    assert drop_contaminated(docs, table(spark, [], ITEMS)).count() == 3
    assert drop_contaminated(
        documents(spark, []), table(spark, [(0, item)], ITEMS)
    ).isEmpty()


def test_corpus_overlaps_match_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    overlaps = expected_overlaps(
        stored_rows(data_dir, "documents", "doc_id", "text"),
        stored_rows(data_dir, "benchmark", "item_id", "text"),
    )
    expected = [
        (
            *row[:3],
            len(row[3]),
            hashlib.sha256(",".join(row[3]).encode()).hexdigest(),
            row[4],
        )
        for row in overlaps
    ]
    assert_rows_equal(queries.benchmark_overlap(spark, data_dir), expected)
    assert any(row[4] for row in overlaps)
