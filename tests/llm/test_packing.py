"""Tests that sequence packing preserves all tokens, respects capacity and uses few sequences."""

import math
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugelake.llm import queries
from gaugelake.llm.bin_genetics import Island, lower_bound
from gaugelake.llm.packing import (
    EvolutionConfig,
    pack_documents,
    assign_sequences,
    to_sequences,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, stored_rows, table
from tests.llm.test_token_files import encode_token_bytes
from tests.support import assert_rows_equal, group_rows, collect_rows


def expected_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    return [
        (doc_id, start // capacity, start, len(chunk) // 4, chunk)
        for (doc_id, _), ids in zip(
            rows, encode_token_bytes([text for _, text in rows], 0)
        )
        for start in range(0, len(ids) // 4, capacity)
        for chunk in [ids[4 * start : 4 * (start + capacity)]]
    ]


def count_valid_sequences(assignments, capacity: int) -> int:
    sequences = group_rows(
        sorted(collect_rows(assignments, "sequence_id", "offset", "length")),
        lambda row: row[0],
    )
    for chunks in sequences.values():
        ends = [offset + length for _, offset, length in chunks]
        assert [offset for _, offset, _ in chunks] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return len(sequences)


def min_bin_count(sizes: list[int], capacity: int, loads: tuple[int, ...] = ()) -> int:
    if not sizes:
        return len(loads)
    options = [
        (*loads[:i], load + sizes[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        min_bin_count(sizes[1:], capacity, option)
        for option in options
        if max(option) <= capacity
    )


@settings(deadline=None)
@given(st.integers(1, 21), st.data())
def test_offspring_are_valid_and_lower_bound_never_exceeds_optimum(capacity, data):
    sizes = np.array(
        data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=7))
    )
    island = Island(sizes, capacity, np.random.default_rng(0))
    one_per_bin = np.arange(len(sizes))
    initial = island.first_generation(3)[-1]
    for packing in (
        initial,
        island.cross(one_per_bin, initial),
        island.cross(initial, one_per_bin),
        island.mutate(initial),
    ):
        loads = np.bincount(packing, sizes)
        assert 0 < loads.min() and loads.max() <= capacity
    assert lower_bound(sizes, capacity) <= min_bin_count(sizes.tolist(), capacity)


def test_crossover_improves_inefficient_parent_without_mutation():
    sizes = np.array([60, 40] * 30)
    island = Island(sizes, 100, np.random.default_rng(0))
    assert island.cross(np.arange(60), np.arange(60) // 2).max() < 59


def test_genetic_packing_beats_best_fit_on_triplet_instance(spark):
    rng = np.random.default_rng(1)
    large = rng.integers(380, 490, 100)
    small = rng.integers(250, 255, 100)
    sizes = np.concatenate([large, small, 1000 - large - small])
    best_fit_bins = Island(sizes, 1000, rng).first_generation(1)[0].max() + 1
    chunks_df = table(
        spark, [(int(size), "mine") for size in sizes], "length long, key string"
    )
    assignments = assign_sequences(chunks_df, 1000).toArrow()
    assert 100 <= count_valid_sequences(assignments, 1000) < best_fit_bins - 5
    assert set(assignments["key"].to_pylist()) == {"mine"}


def test_packs_edge_case_rows_losslessly_across_pools(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (None, "no id"),
        (21, "a " * 63),
    ]
    config = EvolutionConfig(pool_pieces=4)
    packed_df = pack_documents(
        documents(spark, rows), queries.tokenizer_file(), 0, 64, config
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), expected_chunks(rows, 64)
    )
    sequences = dict(collect_rows(to_sequences(packed_df), "sequence_id", "ids"))
    assert len(sequences) == count_valid_sequences(packed_df, 64)
    for sequence_id, offset, ids in collect_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_empty_input_produces_no_chunks(spark):
    assert pack_documents(documents(spark, []), queries.tokenizer_file(), 0).isEmpty()


def test_sequence_packing_query_is_near_optimal(spark, data_root):
    chunks = expected_chunks(
        stored_rows(data_root / "sf0.01", "documents", "doc_id", "text"), 2048
    )
    assignments = queries.sequence_packing(spark, data_root / "sf0.01").toArrow()
    assert_rows_equal(
        [row[:5] for row in collect_rows(assignments)],
        [(*row[:4], zlib.crc32(row[4])) for row in chunks],
    )
    assert (
        count_valid_sequences(assignments, 2048)
        <= math.ceil(sum(row[3] for row in chunks) / 2048) + 1
    )
