"""Data quality checks on the silver table, and reconciliation against gold and the device registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.clock import MICROS_PER_SECOND, utc_date
from gaugelake.functions.rules import DEFAULT_THRESHOLD
from gaugelake.functions.stats import all_of, any_of, is_finite
from gaugelake.functions.text import normalize_label
from gaugelake.operators.readings import event_date, window_start
from gaugelake.operators.skew import look_up
from gaugelake.operators.windows import to_gold
from gaugelake.schemas import ALERT_SIGNALS, READING_KEY, SIGNALS, SILVER, WINDOW_KEY
from gaugelake.sources.workspace import materialize

_STATISTIC_COLUMNS = ("temp_mean", "temp_std", "vib_mean", "vib_std")
_FLAG_COLUMNS = ("is_temp_anomaly", "is_vibration_anomaly")
# Replaces the null standard deviation of a single-reading window; real values are never negative.
_NULL_STDDEV_SENTINEL = -1.0


def profile_silver(readings: DataFrame) -> DataFrame:
    """Count stored rows, distinct readings and readings with each quality issue, per device and day."""
    issue_conditions = {
        "non_finite_readings": ~all_of(map(is_finite, SIGNALS)),
        "negative_readings": any_of(F.col(signal) < 0 for signal in SIGNALS),
        "unlabelled_readings": F.isnull("injected_anomaly"),
        "whole_second_readings": F.unix_micros("event_time") % MICROS_PER_SECOND == 0,
    }
    return (
        readings.groupBy(*SILVER.names)
        .count()
        .groupBy("device_id", event_date())
        .agg(
            F.sum("count").alias("stored_rows"),
            F.count("*").alias("readings"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
    )


def audit_register_coverage(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Classify each device ID by whether it appears in the readings, the device registry or both.

    An unregistered device has no limits, site or line. If its ID differs from a registered ID
    only in case or whitespace, `resembles` holds the registered ID.
    """
    device_activity = readings.groupBy("device_id").agg(
        F.count("*").alias("stored_rows"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    registered_devices = devices.select("device_id", F.lit(True).alias("is_registered"))
    normalized_ids = devices.groupBy(
        normalize_label("device_id").alias("spelling")
    ).agg(F.min("device_id").alias("resembles"))
    is_unregistered = F.isnull("is_registered")
    status = F.when(is_unregistered, "unregistered").when(
        F.isnull("stored_rows"), "never_sent"
    )
    return (
        device_activity.join(registered_devices, "device_id", "full")
        .withColumn("spelling", normalize_label("device_id"))
        .join(normalized_ids, "spelling", "left")
        .select(
            "device_id",
            status.otherwise("reporting").alias("status"),
            F.when(is_unregistered, F.col("resembles")).alias("resembles"),
            F.zeroifnull("stored_rows").alias("stored_rows"),
            "first_seen",
            "last_seen",
        )
    )


def availability(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the fraction of its line's active minutes in which each device reported, per active day.

    A line is active in a minute if any of its devices reports, so planned stops do not reduce availability.
    """
    device_lines = devices.select("device_id", "line_id").dropna()
    reported_minutes = (
        readings.select("device_id", window_start())
        .distinct()
        .join(device_lines, "device_id")
    )
    device_minutes = materialize(reported_minutes).withColumn(
        "event_date", utc_date("window_start")
    )
    line_minutes = F.count_distinct("window_start").alias("line_minutes")
    line_uptime = materialize(
        device_minutes.groupBy("line_id", "event_date").agg(line_minutes)
    )
    join_keys = ["device_id", "event_date"]
    return (
        look_up(device_lines, line_uptime, ["line_id"])
        .join(device_minutes.groupBy(*join_keys).count(), join_keys, "left")
        .select(
            *join_keys,
            "line_id",
            "line_minutes",
            F.zeroifnull("count").alias("reported_minutes"),
        )
        .withColumn("availability", F.col("reported_minutes") / F.col("line_minutes"))
    )


def reconcile_windows(
    readings: DataFrame,
    gold: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compare gold with recomputed windows and return a `verdict` and mismatch flags for each window.

    A backfill would insert `missing` windows, update `stale` ones, and skip those that are `current` or
    `unbacked` (no source readings). A window is stale if it is duplicated (`is_repeated`) or any of its rows
    sets `has_other_end`, `has_other_statistics` (beyond `tolerance`), `has_other_flags` or `has_other_severity`.
    """

    def fill_null_stddevs(windows: DataFrame) -> DataFrame:
        std_columns = ("temp_std", "vib_std")
        return windows.withColumns(
            {
                name: F.coalesce(name, F.lit(_NULL_STDDEV_SENTINEL))
                for name in std_columns
            }
        )

    def has_mismatch(name: str) -> Column:
        # All rows of a window match the expected value if their minimum and maximum both do.
        return ~all_of(
            matches_expected(F.col(f"{name}_{bound}"), name)
            for bound in ("low", "high")
        )

    def matches_expected(actual: Column, name: str) -> Column:
        expected = F.col(name)
        if name not in _STATISTIC_COLUMNS:
            return actual == expected
        is_close = F.abs(actual - expected) <= tolerance * F.greatest(
            F.abs(expected), F.lit(1.0)
        )
        return (actual == expected) | (is_finite(expected) & is_close)

    recomputed = fill_null_stddevs(
        to_gold(readings.select(*READING_KEY, *ALERT_SIGNALS).distinct(), threshold)
    )
    compared_columns = (
        "window_end",
        *_STATISTIC_COLUMNS,
        *_FLAG_COLUMNS,
        "alert_severity",
    )
    stored = (
        fill_null_stddevs(gold)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count("*").alias("stored_rows"),
            *(F.min(name).alias(f"{name}_low") for name in compared_columns),
            *(F.max(name).alias(f"{name}_high") for name in compared_columns),
        )
    )
    stale_conditions = {
        "is_repeated": F.col("stored_rows") > 1,
        "has_other_end": has_mismatch("window_end"),
        "has_other_statistics": any_of(map(has_mismatch, _STATISTIC_COLUMNS)),
        "has_other_flags": any_of(map(has_mismatch, _FLAG_COLUMNS)),
        "has_other_severity": has_mismatch("alert_severity"),
    }
    verdict = (
        F.when(F.isnull("stored_rows"), "missing")
        .when(F.isnull("reading_count"), "unbacked")
        .when(any_of(stale_conditions.values()), "stale")
        .otherwise("current")
    )
    return recomputed.join(stored, list(WINDOW_KEY), "full").select(
        *WINDOW_KEY,
        verdict.alias("verdict"),
        *(
            F.coalesce(condition, F.lit(False)).alias(name)
            for name, condition in stale_conditions.items()
        ),
    )


def summarise_gold_staleness(
    readings: DataFrame, gold: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count the windows with each `reconcile_windows` verdict, per device and day."""
    verdicts = ("current", "stale", "missing", "unbacked")
    return (
        reconcile_windows(readings, gold, threshold)
        .groupBy("device_id", utc_date("window_start").alias("window_date"))
        .agg(
            *(
                F.count_if(F.col("verdict") == name).alias(f"{name}_windows")
                for name in verdicts
            )
        )
    )
