"""Timeliness audits: late data dropped by watermarks, alert latency and device clock skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    truncate_to_minute,
    period_start,
    seconds_between,
    add_micros,
)
from gaugelake.functions.rows import explode_cases
from gaugelake.operators import messages
from gaugelake.operators.medians import compute_exact_medians
from gaugelake.operators.skew import TASK_ROWS, find_skewed_keys, look_up
from gaugelake.schemas import OFFSET_KEY, READING_KEY
from gaugelake.sources.workspace import materialize, store

TRIGGER_SECONDS = 10
CANDIDATE_DELAYS = (10, 30, 60, 120, 300, 600)


def with_max_event_time(
    arrivals: DataFrame, trigger_seconds: int = TRIGGER_SECONDS
) -> DataFrame:
    """Add `clock`, the maximum event time a live stream would have seen before each arrival.

    Arrivals are bucketed by trigger interval; `clock` is null in the first bucket. Only one row per
    bucket (8,640 a day by default) goes through the unpartitioned window.
    """
    bucket_start = period_start("kafka_timestamp", trigger_seconds * MICROS_PER_SECOND)
    bucketed = store(arrivals).withColumn("slice", bucket_start)
    prior_buckets = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    max_times = bucketed.groupBy("slice").agg(
        F.max(F.max("event_time")).over(prior_buckets).alias("clock")
    )
    return look_up(bucketed, materialize(max_times), ["slice"]).drop("slice")


def find_late_messages(bronze: DataFrame, delay_seconds: int = 300) -> DataFrame:
    """Return the valid messages that would be dropped as late, with the watermark at arrival.

    Duplicates do not affect the watermark, so deduplication runs last, on the few late rows.
    """
    columns = [*OFFSET_KEY, *READING_KEY, "kafka_timestamp"]
    return (
        with_max_event_time(messages.filter_valid_messages(bronze).select(*columns))
        .select(
            *columns,
            add_micros("clock", -delay_seconds * MICROS_PER_SECOND).alias("watermark"),
        )
        .filter(F.col("event_time") <= F.col("watermark"))
        .distinct()
    )


def compute_watermark_losses(
    bronze: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the readings and anomalies that each candidate watermark delay (in seconds) would drop."""
    delays = sorted(set(delays))
    first_deliveries = messages.get_first_deliveries(
        messages.filter_valid_messages(bronze),
        [*READING_KEY, "injected_anomaly", "kafka_timestamp"],
    )
    lateness_micros = micros_between("event_time", "clock")
    is_late = {delay: lateness_micros >= delay * MICROS_PER_SECOND for delay in delays}
    device_counts = (
        with_max_event_time(first_deliveries)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("readings"),
            *(F.count_if(is_late[delay]).alias(f"lost_{delay}") for delay in delays),
            *(
                F.count_if(is_late[delay] & F.col("injected_anomaly")).alias(
                    f"spikes_{delay}"
                )
                for delay in delays
            ),
        )
    )

    def build_loss_aggregates(delay: int) -> dict[str, Column]:
        return {
            "readings": F.zeroifnull(F.sum("readings")),
            "lost_readings": F.zeroifnull(F.sum(f"lost_{delay}")),
            "devices_affected": F.count_if(F.col(f"lost_{delay}") > 0),
            "lost_anomalies": F.zeroifnull(F.sum(f"spikes_{delay}")),
            "lost_share": F.try_divide(F.sum(f"lost_{delay}"), F.sum("readings")),
        }

    return device_counts.agg(
        explode_cases("delay_seconds", delays, build_loss_aggregates)
    )


def compute_alert_latency(bronze: DataFrame, delay_minutes: int = 5) -> DataFrame:
    """Compute the time from each one-minute window's first arrival until the watermark can close it.

    Only one row per minute (1,440 a day) goes through the unpartitioned window.
    """
    minute_stats = (
        messages.filter_valid_messages(bronze)
        .groupBy(
            add_micros(truncate_to_minute("event_time"), MICROS_PER_MINUTE).alias(
                "window_end"
            )
        )
        .agg(
            F.count_distinct("device_id").alias("devices"),
            F.min("kafka_timestamp").alias("first_arrival"),
        )
    )
    closing_minutes = Window.orderBy(-F.unix_micros("window_end")).rangeBetween(
        Window.unboundedPreceding, -(delay_minutes + 1) * MICROS_PER_MINUTE
    )
    close_times = minute_stats.withColumn(
        "closable_at", F.min("first_arrival").over(closing_minutes)
    )
    return close_times.withColumn(
        "wait_seconds", seconds_between("first_arrival", "closable_at")
    )


def clock_skew(
    bronze: DataFrame, tolerance_seconds: float = 5.0, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Summarise event-to-arrival lag per device and classify clock skew from the median lag."""
    by_reading = messages.filter_valid_messages(bronze).groupBy(*READING_KEY)
    lag = seconds_between("event_time", F.min("kafka_timestamp"))
    lags = store(by_reading.agg(lag.alias("lag")).drop("event_time"))

    skewed_keys = find_skewed_keys(lags, ["device_id"], task_rows)
    medians = compute_exact_medians(
        lags, ["device_id"], ["lag"], skewed_keys, task_rows=task_rows
    )
    lag_stats = lags.groupBy("device_id").agg(
        F.count("*").alias("readings"),
        F.min("lag").alias("least"),
        F.max("lag").alias("greatest"),
    )
    median = F.col("lag_median")
    return lag_stats.join(medians, "device_id").select(
        "device_id",
        "readings",
        F.col("least").alias("min_lag_seconds"),
        median.alias("median_lag_seconds"),
        F.col("greatest").alias("max_lag_seconds"),
        F.when(median < -tolerance_seconds, "ahead")
        .when(median > tolerance_seconds, "behind")
        .otherwise("ok")
        .alias("clock_state"),
    )
