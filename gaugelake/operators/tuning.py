"""Evaluate thresholds and detection rules against anomaly labels. All candidates share one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.rows import explode_cases
from gaugelake.functions.rules import (
    CANDIDATE_THRESHOLDS,
    DEFAULT_THRESHOLD,
    mean_ratio_flag,
)
from gaugelake.functions.stats import any_of, exceeds
from gaugelake.operators.scores import (
    minute_peak_score,
    compute_minute_profiles,
    peak_score,
    find_outliers,
)
from gaugelake.schemas import ALERT_SIGNAL_BY_PREFIX, LIMIT_COLUMN_BY_SIGNAL
from gaugelake.sources.workspace import materialize


def normalise_thresholds(thresholds: Sequence[float]) -> list[float]:
    """Return the thresholds as distinct floats in ascending order."""
    if not thresholds:
        raise ValueError("at least one threshold is needed")
    return sorted(set(map(float, thresholds)))


def confusion_columns(
    predicted: Column, label_col: str = "injected_anomaly"
) -> dict[str, Column]:
    """Return confusion matrix aggregates for a prediction. Rows with a null label are excluded."""
    actual = F.col(label_col)
    return {
        "true_positives": F.count_if(predicted & actual),
        "false_positives": F.count_if(predicted & ~actual),
        "false_negatives": F.count_if(~predicted & actual),
        "true_negatives": F.count_if(~predicted & ~actual),
    }


def metric_columns() -> dict[str, Column]:
    """Return precision, recall and F1 from the output of `confusion_columns`; null where undefined."""
    tp = F.col("true_positives")
    predicted_positives = tp + F.col("false_positives")
    actual_positives = tp + F.col("false_negatives")
    return {
        "precision_rate": F.try_divide(tp, predicted_positives),
        "recall_rate": F.try_divide(tp, actual_positives),
        "f1": F.try_divide(2 * tp, predicted_positives + actual_positives),
    }


def sweep(
    readings: DataFrame,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
    may_repeat: bool = True,
) -> DataFrame:
    """Evaluate the per-minute z-score rule against the labels of all devices at each threshold.

    `readings` is scanned twice, so it should be stored or materialized.
    """
    counts = _confusion_by_threshold(readings, thresholds, may_repeat=may_repeat)
    return counts.withColumns(metric_columns()).drop("f1")


def select_best_thresholds(
    readings: DataFrame, thresholds: Sequence[float] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Select the threshold with the best F1 per device with a labelled anomaly; ties go to the largest."""
    count_cols = ["true_positives", "false_positives", "false_negatives"]
    return (
        _confusion_by_threshold(readings, thresholds, "device_id")
        .filter(F.col("true_positives") + F.col("false_negatives") > 0)
        .withColumns(metric_columns())
        .groupBy("device_id")
        .agg(F.max(F.struct("f1", "z_threshold", *count_cols)).alias("best"))
        .select(
            "device_id",
            *(f"best.{name}" for name in ("z_threshold", *count_cols, "f1")),
        )
    )


def compare_rules(
    readings: DataFrame, devices: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion matrices over device-minutes for the mean-ratio, z-score and fixed-limit rules."""
    labelled_minutes = (
        compute_minute_profiles(readings)
        .filter(F.col("spikes") + F.col("calm") > 0)
        .withColumn("has_spike", F.col("spikes") > 0)
        .join(devices, "device_id", "left")
    )
    rule_flags = {
        "mean_ratio": any_of(
            mean_ratio_flag(f"{prefix}_mean", f"{prefix}_std", threshold)
            for prefix in ALERT_SIGNAL_BY_PREFIX
        ),
        "zscore": exceeds(minute_peak_score(), threshold),
        "fixed_limit": any_of(
            exceeds(F.col(f"{prefix}_max"), F.col(LIMIT_COLUMN_BY_SIGNAL[signal]))
            for prefix, signal in ALERT_SIGNAL_BY_PREFIX.items()
        ),
    }
    return labelled_minutes.withColumns(rule_flags).agg(
        explode_cases(
            "rule_name",
            rule_flags,
            lambda rule: confusion_columns(F.col(rule), "has_spike"),
        )
    )


def _confusion_by_threshold(
    readings: DataFrame,
    thresholds: Sequence[float],
    *keys: str,
    may_repeat: bool = True,
) -> DataFrame:
    """Compute a confusion matrix per threshold and group.

    Flagged readings are counted directly; unflagged counts are derived by subtracting them from
    the per-minute label totals.
    """
    thresholds = normalise_thresholds(thresholds)
    profiles = materialize(compute_minute_profiles(readings, may_repeat))
    outliers = find_outliers(readings, thresholds[0], profiles).withColumn(
        "peak", peak_score()
    )
    combined = outliers.unionByName(
        profiles.select(*keys, "spikes", "calm"), allowMissingColumns=True
    )

    def build_confusion_aggregates(threshold: float) -> dict[str, Column]:
        outlier_counts = confusion_columns(F.col("peak") > threshold)
        return outlier_counts | {
            "false_negatives": F.zeroifnull(F.sum("spikes"))
            - outlier_counts["true_positives"],
            "true_negatives": F.zeroifnull(F.sum("calm"))
            - outlier_counts["false_positives"],
        }

    return combined.groupBy(*keys).agg(
        explode_cases("z_threshold", thresholds, build_confusion_aggregates)
    )
