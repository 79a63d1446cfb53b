"""Tests for per-task word counting and ID assignment. All texts are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gaugelake.llm import vocabulary
from gaugelake.llm.arrays import unique_with_inverse, sort_with_indices


@pytest.mark.parametrize(("held", "rows"), [(1000, 4), (8, 12)])
def test_task_aggregates_batches_up_to_buffer_limit(monkeypatch, held, rows):
    monkeypatch.setattr(vocabulary, "_HELD_COUNTS", held)
    batch = pa.record_batch(
        {"language": ["en"], "text": ["red red red green green blue"]}
    )
    partial_counts = pa.concat_tables(
        map(pa.table, vocabulary._count_words(iter([batch] * 6)))
    ).to_pylist()

    totals = Counter()
    for row in partial_counts:
        totals[row["key"]] += row["in_first"] + row["in_second"]
    assert len(partial_counts) == rows and sorted(totals.values()) == [6, 6, 12, 18]


@pytest.mark.parametrize("size", [0, 1, 1000])
@pytest.mark.parametrize("bits", [3, 54, 55, 63])
def test_sort_and_unique_match_numpy_across_bit_widths(size, bits):
    rng = np.random.default_rng(bits)
    values = rng.choice(rng.integers(0, 1 << bits, 50), size)
    actual = (*sort_with_indices(values), *unique_with_inverse(values))
    expected = (
        np.sort(values),
        np.argsort(values, kind="stable"),
        *np.unique(values, return_inverse=True),
    )
    assert all(map(np.array_equal, actual, expected))
