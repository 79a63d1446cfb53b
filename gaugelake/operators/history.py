"""Reports on stored alerts: episodes, transitions, rankings and fleet totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import (
    GRAINS,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    period_start,
    add_micros,
    utc_date,
)
from gaugelake.functions.rows import explode_cases
from gaugelake.functions.rules import CRITICAL, WARNING, is_alert, worst_severity
from gaugelake.functions.text import label_or_unknown
from gaugelake.operators.sequences import merge_spans
from gaugelake.schemas import WINDOW_KEY

# A theta sketch of 2**14 entries takes at most 128 KiB, and its standard error is 0.8%.
SKETCH_LOG_ENTRIES = 14


def device_minutes(gold: DataFrame) -> DataFrame:
    """Deduplicate to one row per device and window, keeping the highest stored severity."""
    return gold.groupBy(*WINDOW_KEY).agg(worst_severity().alias("alert_severity"))


def alert_minutes(gold: DataFrame) -> DataFrame:
    """Return the device minutes with warning or critical severity."""
    return device_minutes(gold.filter(is_alert()))


def find_alert_episodes(gold: DataFrame) -> DataFrame:
    """Merge each device's consecutive alert minutes into one row per episode."""
    spans = alert_minutes(gold).select(
        "device_id",
        F.col("window_start").alias("first_time"),
        F.col("window_start").alias("last_time"),
        F.lit(1).alias("alert_minutes"),
        (F.col("alert_severity") == CRITICAL).cast("int").alias("critical_minutes"),
    )
    count_columns = ["alert_minutes", "critical_minutes"]
    return merge_spans(spans, ["device_id"], MICROS_PER_MINUTE, count_columns).select(
        "device_id",
        F.col("first_time").alias("episode_start"),
        add_micros("last_time", MICROS_PER_MINUTE).alias("episode_end"),
        *count_columns,
        F.when(F.col("critical_minutes") > 0, CRITICAL)
        .otherwise(WARNING)
        .alias("peak_severity"),
    )


def transitions(gold: DataFrame) -> DataFrame:
    """Count severity transitions between consecutive minutes for each device."""
    states = device_minutes(gold)
    previous_states = states.select(
        "device_id",
        add_micros("window_start", MICROS_PER_MINUTE).alias("window_start"),
        F.col("alert_severity").alias("from_severity"),
    )
    count = F.count("*")
    outgoing_total = F.sum(count).over(Window.partitionBy("device_id", "from_severity"))
    return (
        previous_states.join(
            states.withColumnRenamed("alert_severity", "to_severity"), list(WINDOW_KEY)
        )
        .groupBy("device_id", "from_severity", "to_severity")
        .agg(
            count.alias("transitions"),
            (count / outgoing_total).alias("transition_share"),
        )
    )


def _count_daily_minutes(minutes: DataFrame, date_column: str) -> DataFrame:
    return minutes.groupBy(
        utc_date("window_start").alias(date_column), "device_id"
    ).agg(
        F.count("*").alias("device_minutes"),
        F.count_if(F.col("alert_severity") == WARNING).alias("warning_minutes"),
        F.count_if(F.col("alert_severity") == CRITICAL).alias("critical_minutes"),
    )


def rank_alerting_devices(
    gold: DataFrame, devices: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's `top_n` devices, ranked by critical minutes and then warning minutes.

    Spark applies the limit within each task first, so no single task receives all of a day's devices.
    """
    rank_window = Window.partitionBy("alert_date").orderBy(
        F.desc("critical_minutes"), F.desc("warning_minutes"), "device_id"
    )
    ranked = _count_daily_minutes(alert_minutes(gold), "alert_date").select(
        "alert_date",
        F.row_number().over(rank_window).alias("day_rank"),
        "device_id",
        "critical_minutes",
        "warning_minutes",
    )
    return (
        ranked.filter(F.col("day_rank") <= top_n)
        .join(devices, "device_id", "left")
        .select(*ranked.columns, "site", "equipment_type")
    )


def roll_up_fleet_health(gold: DataFrame, devices: DataFrame) -> DataFrame:
    """Roll up daily alert minutes by site and equipment type, by site, and for the whole fleet."""
    dimensions = ["site", "equipment_type"]
    daily_counts = (
        _count_daily_minutes(device_minutes(gold), "report_date")
        .join(devices, "device_id", "left")
        .withColumns(
            {dimension: label_or_unknown(dimension) for dimension in dimensions}
        )
    )
    grouping_sets = {"equipment": dimensions, "site": ["site"], "fleet": []}

    def build_group_columns(level: str) -> dict[str, Column]:
        return {
            name: F.col(name) if name in grouping_sets[level] else F.lit("all")
            for name in dimensions
        }

    measures = ["device_minutes", "warning_minutes", "critical_minutes"]
    total_alert_minutes = F.col("warning_minutes") + F.col("critical_minutes")
    return (
        daily_counts.select(
            "report_date",
            *measures,
            explode_cases("rollup_level", grouping_sets, build_group_columns),
        )
        .groupBy("report_date", "rollup_level", *dimensions)
        .agg(
            F.count("*").alias("devices_reporting"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .withColumn("alert_share", total_alert_minutes / F.col("device_minutes"))
    )


def build_hourly_sketches(gold: DataFrame) -> DataFrame:
    """Build hourly row counts and mergeable sketches of reporting and alerting devices.

    A theta sketch keeps the smallest hashes, so it is unaffected by row order and duplicates.
    Device IDs are hashed first because the sketch would ignore an empty string.
    """
    device_hash = F.xxhash64("device_id")
    return gold.groupBy(
        period_start("window_start", MICROS_PER_HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("window_rows"),
        F.theta_sketch_agg(device_hash, SKETCH_LOG_ENTRIES).alias("reporting"),
        F.theta_sketch_agg(F.when(is_alert(), device_hash), SKETCH_LOG_ENTRIES).alias(
            "alerting"
        ),
    )


def estimate_distinct_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per hour and per day using only the `build_hourly_sketches` output."""
    periods = explode_cases(
        "grain",
        GRAINS,
        lambda grain: {"period_start": period_start("hour_start", GRAINS[grain])},
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_LOG_ENTRIES)).alias(
            f"devices_{name}"
        )
        for name in ("reporting", "alerting")
    )
    return (
        sketches.select("*", periods)
        .groupBy("grain", "period_start")
        .agg(F.sum("window_rows").alias("window_rows"), *estimates)
    )
