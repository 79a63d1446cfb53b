"""Gold window aggregations: per-device minute statistics, anomaly flags and alert severity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.clock import MICROS_PER_MINUTE, period_start, add_micros
from gaugelake.functions.rules import DEFAULT_THRESHOLD, mean_ratio_flag, severity
from gaugelake.functions.stats import sample_stddev
from gaugelake.schemas import ALERT_SIGNAL_BY_PREFIX, GOLD


def signal_statistics() -> list[Column]:
    """Return aggregates for the row count and the mean and sample stddev of temperature and vibration."""
    columns = [F.count("*").alias("reading_count")]
    for prefix, signal in ALERT_SIGNAL_BY_PREFIX.items():
        columns += [
            F.avg(signal).alias(f"{prefix}_mean"),
            sample_stddev(signal).alias(f"{prefix}_std"),
        ]
    return columns


def compute_window_statistics(
    readings: DataFrame,
    window_micros: int = MICROS_PER_MINUTE,
    closed_by: Column | None = None,
) -> DataFrame:
    """Aggregate readings by device and tumbling window, without deduplicating them.

    Streaming callers pass their watermarked window as `closed_by` so Spark knows when a row is final.
    """
    keys = [
        "device_id",
        period_start("event_time", window_micros).alias("window_start"),
    ]
    if closed_by is not None:
        keys.append(closed_by.alias("closed_by"))
    statistics = readings.groupBy(*keys).agg(*signal_statistics()).drop("closed_by")
    return statistics.withColumn(
        "window_end", add_micros("window_start", window_micros)
    )


def classify_windows(
    statistics: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Set both anomaly flags and the severity from each window's means and standard deviations."""
    is_temp_anomaly, is_vibration_anomaly = (
        mean_ratio_flag(f"{prefix}_mean", f"{prefix}_std", threshold)
        for prefix in ALERT_SIGNAL_BY_PREFIX
    )
    return statistics.withColumns(
        {
            "is_temp_anomaly": is_temp_anomaly,
            "is_vibration_anomaly": is_vibration_anomaly,
            "alert_severity": severity(is_temp_anomaly, is_vibration_anomaly),
            "z_threshold": F.lit(float(threshold)),
        }
    )


def to_gold(
    readings: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    closed_by: Column | None = None,
) -> DataFrame:
    """Aggregate silver readings into gold rows, including windows with normal severity."""
    statistics = compute_window_statistics(readings, closed_by=closed_by)
    return classify_windows(statistics, threshold).select(*GOLD.names)


def reflag(gold: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Reclassify stored windows, recording the previous severity and whether it changed."""
    reclassified = classify_windows(
        gold.withColumn("previous_severity", F.col("alert_severity")), threshold
    )
    return reclassified.withColumn(
        "severity_changed",
        ~F.col("alert_severity").eqNullSafe(F.col("previous_severity")),
    )
