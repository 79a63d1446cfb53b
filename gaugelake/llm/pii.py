"""PII detection and redaction using rules and a gradient-boosted candidate classifier.

Strict rules always flag well-formed email addresses, IP addresses, card numbers and phone numbers.
High-recall generators propose many more, overlapping spans. Boosted trees score each by its format
and context, and a span is accepted if its calibrated probability meets the threshold for its kind.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.boosting import Forest, fit_calibration, fit_forest, sigmoid
from gaugelake.llm.frames import Columns, annotate, with_passthrough_columns
from gaugelake.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    features,
    find_strict_spans,
)
from gaugelake.llm.pii_examples import generate_synthetic_examples
from gaugelake.llm.words import replace_spans

# Maximum number of labelled texts used to train a detector.
MAX_EXAMPLES = 6000
# Cost of a false negative relative to a false positive.
FALSE_NEGATIVE_COST = 3

_CONTEXT_CHARS = 300
_THRESHOLDS = np.linspace(0.05, 0.95, 19)
_FINDINGS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, is_strict: boolean, probability: double>>, "
    "redacted_text string"
)


@dataclass(frozen=True)
class Detector:
    """Boosted trees with their calibration parameters and a redaction threshold for each PII kind."""

    forest: Forest
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def detect(self, text: str) -> list[dict]:
        """Return all strict spans and the selected candidates, sorted by kind and then by start.

        Candidates are selected in descending order of probability. A candidate is skipped if it
        overlaps one already selected, or is fully covered by strict spans.
        """
        findings = [
            span._asdict() | {"is_strict": True, "probability": 1.0}
            for span in find_strict_spans(text)
        ]
        strict_mask, selected_mask = np.zeros((2, len(text)), bool)
        for span in findings:
            strict_mask[span["start"] : span["end"]] = True
        for probability, span in sorted(self._likely(text), reverse=True):
            span_slice = slice(span.start, span.end)
            if (
                not selected_mask[span_slice].any()
                and not strict_mask[span_slice].all()
            ):
                selected_mask[span_slice] = True
                findings.append(
                    span._asdict() | {"is_strict": False, "probability": probability}
                )
        return sorted(
            findings,
            key=lambda span: (
                PII_KINDS.index(span["kind"]),
                span["start"],
                span["end"],
            ),
        )

    def _likely(self, text: str) -> list[tuple[float, Span]]:
        spans = find_candidate_spans(text)
        if not spans:
            return []
        probabilities = sigmoid(
            self.slope * self.forest.margins(_build_feature_matrix(text, spans))
            + self.intercept
        )
        scored = zip(probabilities.tolist(), spans)
        return [
            (probability, span)
            for probability, span in scored
            if probability >= self.thresholds[span.kind]
        ]


def train_on_annotations(
    labelled_docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Detector:
    """Train a detector on up to `max_examples` rows of `text` and ground-truth `spans` (`kind`, `start`, `end`)."""
    rows = _sample_texts(labelled_docs.select("text", "spans"), max_examples)
    return _fit(
        (text, [Span(span.kind, span.start, span.end) for span in spans or []])
        for text, spans in rows
    )


def train_on_synthetic_values(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Detector:
    """Train a detector without labels by inserting synthetic values into excerpts of up to `max_examples` texts."""
    excerpts = _sample_texts(
        docs.select(F.substring("text", 1, _CONTEXT_CHARS).alias("text")), max_examples
    )
    return _fit(
        generate_synthetic_examples([row.text for row in excerpts], max_examples)
    )


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Scan each row's full `text` for PII and add `spans` and `redacted_text` columns.

    A span has `kind`, `start` and `end` in code points, `is_strict` and `probability`. Redaction replaces
    it with a placeholder for its kind, such as "[EMAIL]". Null or empty text has no spans and is unchanged.
    Rows are processed independently, without deduplication or a shuffle. Other columns pass through
    unless an output column has the same name.
    """

    def detect_batch(batch: pa.RecordBatch) -> Columns:
        spans = [[]] * batch.num_rows
        redacted = [None] * batch.num_rows
        may_contain_pii = pc.match_substring_regex(
            batch["text"], PREFILTER_PATTERN
        ).fill_null(False)
        for row in pc.indices_nonzero(may_contain_pii).to_pylist():
            text = batch["text"][row].as_py()
            spans[row] = detector.detect(text)
            replacements = (
                (span["start"], span["end"], f"[{span['kind'].upper()}]")
                for span in spans[row]
            )
            redacted[row] = replace_spans(text, replacements) if spans[row] else None
        return {"spans": spans, "redacted_text": redacted}

    annotated = annotate(docs, lambda: detect_batch, _FINDINGS_SCHEMA)
    return annotated.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Redact PII in `text`, keeping all rows and leaving the other columns unchanged."""

    def redact_text(df: DataFrame) -> DataFrame:
        return detect_pii(df, detector).withColumn("text", F.col("redacted_text"))

    return with_passthrough_columns(docs, ["text"], redact_text)


def _sample_texts(df: DataFrame, sample_size: int) -> list:
    """Sample up to `sample_size` distinct texts by hash, so the sample is independent of partitioning.

    Rows are prefiltered on the executors. Otherwise every task would send its own top `sample_size` rows.
    """
    text_hash = F.xxhash64("text")
    sampled = df.filter(
        F.col("text").isNotNull()
        & (F.pmod(text_hash, F.lit(max(1, df.count()))) < sample_size)
    )
    return sampled.dropDuplicates(["text"]).orderBy(text_hash).take(sample_size)


def _build_feature_matrix(text: str, spans: list[Span]) -> np.ndarray:
    return np.stack([np.array(features(text, span), np.float32) for span in spans])


def _fit(examples: Iterable[tuple[str, list[Span]]]) -> Detector:
    """Train the trees on 75% of the texts and calibrate them on the held-out 25%."""
    feature_rows, metadata = [], []
    for index, (text, true_spans) in enumerate(examples):
        if spans := find_candidate_spans(text):
            feature_rows.append(_build_feature_matrix(text, spans))
            metadata += [
                (span.kind, span in true_spans, index % 4 == 0) for span in spans
            ]
    if len({entry[1:] for entry in metadata}) < 4:
        raise ValueError(
            "too few examples: both fitting and calibration need true and false candidates"
        )
    feature_rows, (kinds, labels, held_out) = np.concatenate(feature_rows), map(
        np.array, zip(*metadata)
    )
    forest = fit_forest(feature_rows[~held_out], labels[~held_out])

    margins, kinds, labels = (
        forest.margins(feature_rows[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    slope, intercept = fit_calibration(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(probabilities[kinds == kind], labels[kinds == kind])
        for kind in PII_KINDS
    }
    return Detector(forest, slope, intercept, thresholds)


def _select_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold with the lowest error cost, breaking ties by distance to the theoretical optimum."""
    predictions = probabilities >= _THRESHOLDS[:, None]
    costs = (predictions & ~labels).sum(axis=1) + FALSE_NEGATIVE_COST * (
        ~predictions & labels
    ).sum(axis=1)
    return float(
        _THRESHOLDS[
            np.lexsort([abs(_THRESHOLDS - 1 / (1 + FALSE_NEGATIVE_COST)), costs])[0]
        ]
    )
