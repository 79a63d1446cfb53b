"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from gaugelake.llm import queries
from gaugelake.llm.arrays import mix64, lengths_to_offsets
from gaugelake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from gaugelake.llm.pigeonhole import Segments
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    split,
    stored_rows,
)
from tests.support import assert_rows_equal, collect_rows


def shingle_set(text: str | None) -> set[tuple]:
    words = split(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def are_similar(left: set, right: set, percent: int = 80) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def expected_groups(rows: list[tuple]) -> list[tuple]:
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(doc_shingles, 2):
        if (
            None not in (left_id, right_id)
            and roots[left_id] != roots[right_id]
            and are_similar(left, right)
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [(doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in doc_shingles]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"w{rng.randrange(5)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


@pytest.mark.parametrize("percent", [51, 80, 100])
@pytest.mark.parametrize("size", [2, 5, 9, 17, 70])
def test_similar_sets_share_a_probed_bucket(percent, size):
    rng = random.Random(size)
    sets = [
        set(range(size))
        ^ set(rng.sample(range(2 * size), rng.randint(0, size // 3 + 1)))
        for _ in range(80)
    ]
    hashes = np.concatenate(
        [np.sort(mix64(np.array(list(members), np.int64) + 1)) for members in sets]
    )
    segments = Segments(hashes, lengths_to_offsets(list(map(len, sets))), percent)
    is_candidate = segments.may_have_partners(segments.count_subsets()[1])
    postings, _ = segments.allocate(segments.count_neighbourhoods()[1])
    indexed = [
        set(postings.buckets[postings.sets == set_id]) for set_id in range(len(sets))
    ]
    probed = [
        set(postings.buckets[(postings.sets == set_id) & postings.is_probe])
        for set_id in range(len(sets))
    ]
    for left, right in combinations(range(len(sets)), 2):
        if are_similar(sets[left], sets[right], percent):
            assert is_candidate[left] and is_candidate[right]
            assert probed[left] & indexed[right] or probed[right] & indexed[left]


@pytest.mark.parametrize("tile_shingles, fan_out", [(256 * 1024, 9), (6000, 1)])
def test_clusters_chains_and_edge_cases_match_brute_force(
    spark, limit_fan_out, tile_shingles, fan_out
):
    limit_fan_out(fan_out)
    rng = random.Random(0)
    cluster = [
        apply_random_edits(generate_prose(0, 70), rng.randint(0, 4), rng)
        for _ in range(120)
    ]
    cluster += [apply_random_edits(text, 1, rng) for text in cluster[:40]]
    chain = [
        " ".join(generate_prose(1, 300).split()[start : start + 64])
        for start in range(0, 200, 6)
    ]
    texts = [
        *cluster,
        *chain,
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "a b c",
        "a b c d",
        *(generate_prose(seed, 90) for seed in range(5, 25)),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -3),
        (None, cluster[0]),
        (4, texts[7]),
        (5, chain[0]),
        (999, generate_prose(3, 30_000)),
    ]
    rows.append((998, apply_random_edits(rows[-1][1], 100, rng)))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(tile_shingles=tile_shingles)
    )
    assert_rows_equal(groups_df, expected_groups(rows))


def test_keeps_one_row_per_group_at_inclusive_80_percent_threshold(spark):
    def prose_prefix(num_words: int, seed: int) -> str:
        return " ".join(generate_prose(seed, 104).split()[:num_words])

    expected = [
        (1, prose_prefix(84, 0)),
        (3, prose_prefix(83, 1)),
        (4, prose_prefix(104, 1)),
        (5, None),
        (6, None),
        (None, prose_prefix(84, 0)),
    ]
    rows = [
        *expected,
        (2, prose_prefix(104, 0)),
        expected[1],
        (7, prose_prefix(84, 0).upper()),
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows)),
        collect_rows(documents(spark, expected)),
    )


def test_keeps_longest_text_for_duplicate_ids(spark):
    texts = [None, "short", "the longer a", "the longer b"]
    rows = [
        (doc_id, text)
        for doc_id in range(8)
        for text in random.Random(doc_id).sample(texts, 4)
    ]
    docs = documents(
        spark, [(doc_id, text and f"{text} {doc_id}") for doc_id, text in rows]
    )
    deduplicated_df = drop_near_duplicates(docs).select("doc_id", "text")
    assert_rows_equal(
        deduplicated_df, [(doc_id, f"the longer b {doc_id}") for doc_id in range(8)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_corpus_has_no_duplicates(spark, rows):
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, rows)), expected_groups(rows)
    )


def test_duplicate_groups_query_matches_brute_force(spark, data_root):
    rows = stored_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    assert_rows_equal(
        queries.duplicate_groups(spark, data_root / "sf0.001"), expected_groups(rows)
    )
