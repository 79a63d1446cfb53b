"""Tests that substring deduplication removes exactly the passages also found in a lower-ID document."""

import hashlib
import math
import random
import re

import pytest

from gaugelake.llm import queries
from gaugelake.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose, stored_rows
from tests.support import assert_rows_equal, collect_rows


def expected_deduplicated_rows(rows: list[tuple], width: int = 50) -> list[tuple]:
    texts = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank: dict[bytes, float] = {}
    for _, rank, data in sorted(texts, key=lambda row: row[1]):
        for start in range(len(data) - width + 1):
            min_rank.setdefault(data[start : start + width], rank)
    result = []
    for doc_id, rank, data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank[data[start : start + width]] < rank:
                duplicate_mask[start : start + width] = b"\1" * width
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        result.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return result


@pytest.mark.parametrize(
    "width, hot_excerpts, fan_out",
    [(50, 10_000, 9), (50, 3, 9), (17, 20, 9), (50, 3, 1)],
)
def test_edge_cases_match_brute_force_on_all_code_paths(
    spark, limit_fan_out, width, hot_excerpts, fan_out
):
    limit_fan_out(fan_out)
    rng = random.Random(width + hot_excerpts)
    source = generate_prose(0, 100) + "é🙂" * 20 + "ab" * 100

    def make_overlapping_text() -> str:
        starts = [rng.randrange(len(source)) for _ in range(rng.randint(1, 4))]
        return "".join(
            source[start : start + rng.randint(30, 120)]
            + generate_prose(rng.random(), 2)
            for start in starts
        )

    rows = [
        *enumerate(
            EDGE_CASE_TEXTS * 2 + [make_overlapping_text() for _ in range(80)], -20
        )
    ]
    rows += [
        (None, source),
        (None, source),
        (500, generate_prose(5, 5000)),
        (500, generate_prose(5, 5000)),
        (2**62, generate_prose(5, 6000)),
    ]
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows), width, hot_excerpts),
        expected_deduplicated_rows(rows, width),
    )


def test_match_requires_50_bytes_within_one_document(spark):
    text = generate_prose(1, 40)
    rows = [
        (1, text[:50]),
        (2, text[50:99]),
        (3, f"[{text[:49]}]"),
        (4, f"<{text[:99]}>"),
    ]
    docs = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    spans = dict(collect_rows(remove_repeated_passages(docs), "doc_id", "spans"))
    assert spans == {1: [], 2: [], 3: [], 4: [{"start": 1, "end": 51}]}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_removes_nothing_from_empty_or_null_corpus(spark, rows):
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows)),
        expected_deduplicated_rows(rows),
    )


def test_repeated_passages_query_matches_brute_force(spark, data_root):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected_deduplicated_rows(
            stored_rows(data_root / "sf0.001", "documents", "doc_id", "text")
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, data_root / "sf0.001"), expected)
