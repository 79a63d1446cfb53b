"""Plans for per-reading anomaly detection and threshold tuning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugelake.functions.rules import CANDIDATE_THRESHOLDS, DEFAULT_THRESHOLD
from gaugelake.operators import incidents, messages, scores, tuning
from gaugelake.schemas import READING_KEY
from gaugelake.sources import datasets
from gaugelake.sources.datasets import Source
from gaugelake.sources.lake import Lake
from gaugelake.sources.workspace import store


def _read_sensor_readings(spark: SparkSession, source: Source) -> DataFrame:
    return datasets.read(spark, source, "sensor_readings")


def reading_zscore(
    spark: SparkSession, source: Source, z_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return readings that are z-score outliers within their one-minute window."""
    return scores.detect_minute_alerts(
        _read_sensor_readings(spark, source), z_threshold
    )


def rolling_zscore(
    spark: SparkSession, source: Source, z_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return readings that are z-score outliers relative to the preceding 60 seconds."""
    alerts = scores.filter_alerts(
        scores.compute_rolling_scores(_read_sensor_readings(spark, source)), z_threshold
    )
    return alerts.select(
        *READING_KEY, *scores.SCORE_COLUMNS, "alert_severity", "baseline_count"
    )


def tuned_threshold_alerts(
    spark: SparkSession, source: Source, z_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return per-minute z-score outliers, using the device's configured threshold as of event time."""
    changes = datasets.read(spark, source, "threshold_changes")
    return scores.detect_tuned_alerts(
        _read_sensor_readings(spark, source), changes, z_threshold
    )


def threshold_sweep(
    spark: SparkSession,
    source: Source,
    candidate_thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Replay bronze and evaluate each threshold against the anomaly labels. No live table is modified."""
    bronze = datasets.read_for_json(spark, source, "bronze_messages")
    return tuning.sweep(
        store(messages.to_silver(bronze)), candidate_thresholds, may_repeat=False
    )


def device_threshold_tuning(
    spark: SparkSession,
    source: Source,
    candidate_thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Save the best threshold for each device and return the stored table."""
    best_thresholds = tuning.select_best_thresholds(
        _read_sensor_readings(spark, source), candidate_thresholds
    )
    return Lake.scratch(spark, "tuning").save("device_thresholds", best_thresholds)


def incident_backtest(
    spark: SparkSession,
    source: Source,
    candidate_thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Backtest each threshold against the reported incidents."""
    tickets = datasets.read(spark, source, "incidents")
    return incidents.backtest(
        _read_sensor_readings(spark, source), tickets, candidate_thresholds
    )


def detection_rule_comparison(
    spark: SparkSession, source: Source, z_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Evaluate the mean-ratio, z-score and fixed-limit rules against the anomaly labels."""
    devices = datasets.read(spark, source, "devices")
    return tuning.compare_rules(
        _read_sensor_readings(spark, source), devices, z_threshold
    )
