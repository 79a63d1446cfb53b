"""Data quality audits and cross-table reconciliation for the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.rules import DEFAULT_THRESHOLD
from gaugelake.operators import quality
from gaugelake.sources import datasets
from gaugelake.sources.datasets import Source


def silver_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile duplicate, non-finite, negative and unlabelled readings per device and day."""
    return quality.profile_silver(datasets.read(spark, source, "sensor_readings"))


def register_coverage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Identify devices missing from the equipment register and registered devices with no readings."""
    readings = datasets.read(spark, source, "sensor_readings")
    return quality.audit_register_coverage(
        readings, datasets.read(spark, source, "devices")
    )


def device_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute device availability relative to line uptime, to distinguish dropouts from line stoppages."""
    readings = datasets.read(spark, source, "sensor_readings")
    return quality.availability(readings, datasets.read(spark, source, "devices"))


def gold_staleness_audit(
    spark: SparkSession, source: Source, z_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Identify dates that need a backfill because gold windows are missing or inconsistent with silver."""
    readings = datasets.read(spark, source, "sensor_readings")
    return quality.summarise_gold_staleness(
        readings, datasets.read(spark, source, "alert_history"), z_threshold
    )


def stored_window_audit(
    spark: SparkSession, source: Source, z_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Reconcile a stored time range of gold against silver and report the mismatches per window."""
    stored = datasets.read(spark, source, "stored_windows")
    start, end = (
        stored.agg(bound).scalar()
        for bound in (F.min("window_start"), F.max("window_end"))
    )
    is_in_range = (F.col("event_time") >= start) & (F.col("event_time") < end)
    readings = datasets.read(spark, source, "sensor_readings").filter(is_in_range)
    return quality.reconcile_windows(readings, stored, z_threshold)
