"""Tests that PII is detected and other numbers are ignored. All addresses, numbers and keys are synthetic."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugelake.llm import pii, queries
from gaugelake.llm.boosting import fit_calibration, fit_forest, sigmoid
from gaugelake.llm.pii_candidates import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_strict_spans,
)
from gaugelake.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    stored_rows,
    table,
)
from tests.support import assert_rows_equal, collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn = sum(
        sum(map(int, str(digit * (1 + pos % 2)))) for pos, digit in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def expected_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return pii.train_on_synthetic_values(
        documents(spark, [(seed, generate_prose(seed, 40)) for seed in range(50)])
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+-( 07é",
                "a@b.c",
                "1.2",
                ".256",
                ".0001",
                "+49 ",
                "4242",
                "42424242",
            ]
        )
    )
)
def test_strict_spans_match_reference_patterns(parts):
    text = "".join(parts)
    assert find_strict_spans(text) == expected_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not find_candidate_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "a.", "a@", "+1(", "a=", "ab:", "A1"])
def test_repetitive_input_avoids_quadratic_runtime(unit):
    text = unit * 100_000 + "@"
    start_time = time.process_time()
    find_strict_spans(text), find_candidate_spans(text)
    assert time.process_time() - start_time < 10


def test_forest_learns_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    true_labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.1)
    margins = fit_forest(
        features[:3000], noisy_labels[:3000], trees=10, depth=3
    ).margins(features[3000:])
    assert np.mean((margins > 0) == true_labels[3000:]) > 0.95
    slope, intercept = fit_calibration(5 * margins, noisy_labels[3000:])
    assert sigmoid(slope * 5 * margins + intercept)[
        true_labels[3000:]
    ].mean() == pytest.approx(0.9, abs=0.05)


def test_recall_and_precision_on_held_out_examples(detector):
    true_positives = num_detected = num_expected = 0
    for text, spans in generate_synthetic_examples(
        [generate_prose(99, 200)], 1500, seed=1
    ):
        detected = {
            (span["kind"], span["start"], span["end"]) for span in detector.detect(text)
        }
        true_positives = true_positives + len(detected & set(spans))
        num_detected = num_detected + len(detected)
        num_expected = num_expected + len(spans)
    assert true_positives / num_expected > 0.95 and true_positives / num_detected > 0.93


@pytest.mark.parametrize(
    "text, values",
    [
        (
            "write to jo.doe [at] example [dot] org today",
            ["jo.doe [at] example [dot] org"],
        ),
        ("ring (202) 555-0143 or 202-555-0178.", ["(202) 555-0143", "202-555-0178"]),
        ("paid with 4000 1234 5678 9011, mistyped", ["4000 1234 5678 9011"]),
        ("seen 192.0.2.17 9000123456789011 there", ["192.0.2.17", "9000123456789011"]),
        (
            'so token = "0123456789abcdef0123456789abcdef01234567" it',
            ["0123456789abcdef0123456789abcdef01234567"],
        ),
        ("from 2001:db8::8a2e:7334 at noon", ["2001:db8::8a2e:7334"]),
        ("your order number 9000123456789011 has left", []),
        ("on 2021-03-14 12:15:22 some 1 250 000 people", []),
        ("see commit 0123456789abcdef0123456789abcdef01234567", []),
        ("Apache License, Version 2.0. Copyright 1999-2021", []),
    ],
)
def test_detection_uses_format_and_context(detector, text, values):
    assert [
        text[span["start"] : span["end"]] for span in detector.detect(text)
    ] == values


def test_redaction_changes_only_pii_in_edge_case_rows(spark, detector):
    def make_rows(email: str, ip: str) -> list[tuple]:
        return [
            *enumerate(EDGE_CASE_TEXTS),
            (None, f"🙂 {email} é"),
            *[(30, f"{generate_prose(1, 20_000)} {ip}")] * 2,
        ]

    redacted_df = pii.redact(
        documents(spark, make_rows("jo@example.org", "192.0.2.1")), detector
    )
    assert_rows_equal(
        redacted_df, collect_rows(documents(spark, make_rows("[EMAIL]", "[IP]")))
    )


def test_trains_detector_on_empty_corpus(spark):
    docs = documents(spark, [])
    assert pii.redact(docs, pii.train_on_synthetic_values(docs, 300)).isEmpty()


def test_learns_custom_rule_from_annotations(spark):
    rows = [
        (
            f"{keyword} {number}",
            [{"kind": "phone", "start": 7, "end": 15}] if keyword == "ticket" else None,
        )
        for number in range(12_345_000, 12_345_100)
        for keyword in ("ticket", "amount")
    ]
    labelled_df = table(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
    )
    detector = pii.train_on_annotations(labelled_df)
    assert detector.detect("ticket 87654321") and not detector.detect("amount 87654321")
    with pytest.raises(ValueError, match="too few"):
        pii.train_on_annotations(labelled_df, max_examples=1)


def test_personal_data_query_detects_strict_spans_keys_and_mistyped_cards(
    spark, data_root
):
    texts = dict(stored_rows(data_root / "sf0.1", "documents", "doc_id", "text"))
    for doc_id, *counts, checksum, spans in collect_rows(
        queries.personal_data(spark, data_root / "sf0.1")
    ):
        text = texts[doc_id]
        has_digit = re.search("[0-9]", text)
        strict_spans = (
            [":".join(map(str, span)) for span in expected_spans(text)]
            if has_digit
            else []
        )
        assert counts == [
            sum(span.startswith(kind) for span in strict_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert checksum == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        assert set(strict_spans) <= set(spans.split(","))
        covered_positions = {
            pos
            for start, end in re.findall(r":(\d+):(\d+)", spans)
            for pos in range(int(start), int(end))
        }
        injected_pii = (
            list(re.finditer(r"(?i)[0-9a-f]{40}|[0-9]{16}|555-[0-9]{4}", text))
            if has_digit
            else []
        )
        assert all(
            covered_positions >= set(range(*match.span())) for match in injected_pii
        )
        assert strict_spans or injected_pii or not spans
