"""Declarative monitoring streams whose state and windows are managed by Spark."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions import moments
from gaugelake.functions.clock import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    seconds_between,
)
from gaugelake.functions.rows import with_pushdown_barrier, explode_cases
from gaugelake.functions.stats import any_of, exceeds
from gaugelake.operators import messages
from gaugelake.operators.readings import filter_finite
from gaugelake.operators.skew import look_up
from gaugelake.schemas import (
    ALERT_SIGNAL_BY_PREFIX,
    ALERT_SIGNALS,
    LIMIT_COLUMN_BY_SIGNAL,
    READING_KEY,
    SIGNALS,
)
from gaugelake.sources.files import HadoopFileSystem
from gaugelake.sources.lake import Lake
from gaugelake.streaming.dedup import (
    collect_closed_minutes,
    reassign_watermark_time,
    group_by_time_bucket,
    unshift_watermark_time,
    deduplicate_readings_on_arrival,
    with_shifted_watermark,
)
from gaugelake.streaming.runner import (
    DISABLE_NO_DATA_BATCHES_CONF,
    Stream,
    start_append_stream,
    start_foreach_batch,
    start_upsert_stream,
)

LATENCY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# The relative rank error of each minute's approximate quantiles is at most 1 / LATENCY_ACCURACY.
LATENCY_ACCURACY = 1_000
# A bucket's timestamps are collected into one set, so cap its duration regardless of the session gap.
_MAX_BUCKET_SPAN = 2 * MICROS_PER_MINUTE


def start_sliding_baselines(
    readings: DataFrame, lake: Lake, minutes: int = 5
) -> Stream:
    """Append each device's mean and standard deviation over a window of `minutes`, sliding every minute.

    Readings are pre-aggregated by minute, so only the aggregates are replicated across windows.
    """
    columns = {
        "window_start": unshift_watermark_time("window.start"),
        "window_end": unshift_watermark_time("window.end"),
        "device_id": F.col("device_id"),
        "reading_count": F.col("count"),
    }
    for prefix, signal in ALERT_SIGNAL_BY_PREFIX.items():
        columns |= {
            f"{prefix}_mean": F.col(f"{signal}_mean"),
            f"{prefix}_std": moments.sample_stddev(signal),
        }
    baselines_df = (
        collect_closed_minutes(readings, lake.settings.watermark_delay, *ALERT_SIGNALS)
        .select(
            "window", "device_id", with_pushdown_barrier(*moments.summarize_arrays())
        )
        .groupBy(F.window("window", f"{minutes} minutes", "1 minute"), "device_id")
        .agg(*moments.merge_summaries())
        .select(*(column.alias(name) for name, column in columns.items()))
    )
    return start_append_stream(baselines_df, lake, "sliding_baselines")


def start_sessions(
    readings: DataFrame,
    lake: Lake,
    max_gap_seconds: int = 120,
    backlog: DataFrame | None = None,
) -> Stream:
    """Append each device session once a gap over `max_gap_seconds` ends it and the watermark closes it.

    `backlog` holds the stored rows that a new stream starts with and does not affect the results. It
    indicates how far the first batch advances the watermark. Up to that point, readings share one state
    row per time bucket, each too short to contain a session gap.
    """
    bucket_micros = min(max_gap_seconds * MICROS_PER_SECOND, _MAX_BUCKET_SPAN)
    max_columns = {"temp_max": "temperature_c", "vib_max": "vibration_mm_s"}
    initial_watermark = _get_initial_watermark(backlog, lake, "sessions")
    summaries_df = group_by_time_bucket(
        readings, lake.settings.watermark_delay, bucket_micros, initial_watermark
    ).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.size(F.collect_set("event_time")).alias("times"),
        *(F.max(signal).alias(name) for name, signal in max_columns.items()),
    )
    endpoints = {
        "first": {"event_time": F.col("first"), "count": F.col("times")},
        "last": {"event_time": F.col("last"), "count": F.lit(0)},
    }
    sessions_df = (
        reassign_watermark_time(
            summaries_df.select("*", explode_cases("end", endpoints, endpoints.get)),
            "event_time",
        )
        .groupBy(
            "device_id",
            F.session_window("watermark_time", f"{max_gap_seconds} seconds"),
        )
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.sum("count").alias("reading_count"),
            *(F.max(name).alias(name) for name in max_columns),
        )
        .drop("session_window")
    )
    return start_append_stream(sessions_df, lake, "sessions")


def _get_initial_watermark(
    backlog: DataFrame | None, lake: Lake, name: str
) -> int | None:
    """Return a new stream's watermark after the backlog, in epoch microseconds, or None if unknown.

    The state keys depend on this value, so it is persisted in the checkpoint and reused across restarts.
    """
    marker_dir = f"{lake.settings.checkpoint(name)}/first_watermark"
    fs = HadoopFileSystem(lake.spark, marker_dir)
    if not fs.names(marker_dir):
        watermark = (
            F.unix_micros(F.max("event_time"))
            - lake.settings.watermark_seconds * MICROS_PER_SECOND
        )
        watermark_micros = (
            None
            if backlog is None
            else filter_finite(backlog).agg(watermark).first()[0]
        )
        fs.make_folder(f"{marker_dir}/{json.dumps(watermark_micros)}")
    return json.loads(fs.names(marker_dir)[0])


def start_device_states(readings: DataFrame, lake: Lake) -> Stream:
    """Upsert each device's latest reading. There is no watermark, so late rows are never dropped."""
    states_df = (
        readings.groupBy("device_id")
        .agg(
            F.max("event_time").alias("latest"),
            *(F.max_by(signal, "event_time").alias(signal) for signal in SIGNALS),
            F.min("event_time").alias("first_seen"),
            F.count("*").alias("rows_seen"),
        )
        .withColumnRenamed("latest", "event_time")
    )
    return start_upsert_stream(states_df, lake, "device_states", ["device_id"])


def start_limit_breaches(readings: DataFrame, lake: Lake, devices: DataFrame) -> Stream:
    """Append each value above its device's fixed limit as it arrives.

    Deduplication runs after the limit check, so state holds only the few breaches, not every reading.
    """

    def build_comparison_columns(signal: str) -> dict[str, Column]:
        return {
            "reading_value": F.col(signal),
            "limit_value": F.col(LIMIT_COLUMN_BY_SIGNAL[signal]),
        }

    device_columns = ["site", *LIMIT_COLUMN_BY_SIGNAL.values()]
    over_limit_df = look_up(
        readings, devices.select("device_id", *device_columns), ["device_id"]
    ).filter(
        any_of(
            exceeds(F.col(signal), F.col(limit))
            for signal, limit in LIMIT_COLUMN_BY_SIGNAL.items()
        )
    )
    breaches_df = (
        deduplicate_readings_on_arrival(
            over_limit_df,
            lake.settings.watermark_delay,
            *LIMIT_COLUMN_BY_SIGNAL,
            *device_columns,
        )
        .select(
            *READING_KEY,
            explode_cases("signal", LIMIT_COLUMN_BY_SIGNAL, build_comparison_columns),
            "site",
        )
        .filter(exceeds(F.col("reading_value"), F.col("limit_value")))
    )
    name = "limit_breaches"
    table = lake.table(name, breaches_df.schema, "event_time")
    query = start_foreach_batch(
        breaches_df,
        lake,
        name,
        table.append,
        DISABLE_NO_DATA_BATCHES_CONF,
        mode="update",
    )
    return Stream(name, query, table)


def start_ingest_latency(topic: DataFrame, lake: Lake) -> Stream:
    """Upsert approximate quantiles of the latency from event time to arrival, per arrival minute."""
    latency_seconds = seconds_between("event_time", "kafka_timestamp")
    quantiles = F.percentile_approx(
        latency_seconds, list(LATENCY_QUANTILES.values()), LATENCY_ACCURACY
    )
    valid_df = messages.filter_valid_messages(messages.to_bronze(topic))
    latencies_df = (
        with_shifted_watermark(
            valid_df, lake.settings.watermark_delay, "kafka_timestamp"
        )
        .groupBy(F.window("watermark_time", "1 minute"))
        .agg(
            F.count("*").alias("messages"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
        .select(
            unshift_watermark_time("window.start").alias("arrival_minute"),
            "messages",
            *LATENCY_QUANTILES,
        )
    )
    return start_upsert_stream(
        latencies_df, lake, "ingest_latency", ["arrival_minute"], "arrival_minute"
    )
