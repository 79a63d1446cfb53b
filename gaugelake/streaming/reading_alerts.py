"""Streaming alerts on individual readings, scored against the device's previous minute.

State keyed by device would process all of a hot device's readings in one task. Instead, each batch is
aggregated to per-minute moments, merged with the few minutes of state per device, and joined back.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions import moments
from gaugelake.functions.clock import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    add_micros,
)
from gaugelake.functions.stats import z_score
from gaugelake.operators.readings import window_start
from gaugelake.operators.scores import (
    MIN_BASELINE_READINGS,
    SCORE_COLUMNS,
    filter_alerts,
    score_columns,
)
from gaugelake.operators.skew import look_up
from gaugelake.schemas import (
    ALERT_SIGNALS,
    DOUBLE,
    READING_KEY,
    STRING,
    TIMESTAMP,
    WINDOW_KEY,
    schema,
)
from gaugelake.sources.lake import Lake
from gaugelake.sources.tables import MicroBatch
from gaugelake.sources.workspace import cached
from gaugelake.streaming.dedup import deduplicate_readings_on_arrival
from gaugelake.streaming.runner import (
    DISABLE_NO_DATA_BATCHES_CONF,
    Stream,
    start_foreach_batch,
)

NAME = "reading_alerts"
READING_ALERTS = schema(
    device_id=STRING,
    event_time=TIMESTAMP,
    **dict.fromkeys(SCORE_COLUMNS, DOUBLE),
    alert_severity=STRING,
)
MOMENTS = schema(moments.MOMENTS_SCHEMA, device_id=STRING, window_start=TIMESTAMP)


def start_reading_alerts(readings: DataFrame, lake: Lake) -> Stream:
    """Start a stream that appends each alert in the same micro-batch as its reading."""
    table = lake.table(NAME, READING_ALERTS, "event_time")
    state = lake.memory(NAME, "moments", MOMENTS)

    def score_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df), cached(
            _merge_minute_moments(state.before(batch), batch_df)
        ) as minute_moments:
            table.append(
                filter_alerts(
                    _score_readings(batch_df, minute_moments), lake.settings.z_threshold
                ),
                batch,
            )
            state.keep(
                _filter_recent_minutes(minute_moments, lake.settings.watermark_seconds),
                batch,
            )

    deduplicated = deduplicate_readings_on_arrival(
        readings, lake.settings.watermark_delay, *ALERT_SIGNALS
    )
    query = start_foreach_batch(
        deduplicated,
        lake,
        NAME,
        score_batch,
        DISABLE_NO_DATA_BATCHES_CONF,
        mode="update",
    )
    return Stream(NAME, query, table)


def _merge_minute_moments(
    previous_moments: DataFrame, readings: DataFrame
) -> DataFrame:
    batch_moments = readings.groupBy("device_id", window_start()).agg(
        *moments.aggregate_readings()
    )
    return (
        batch_moments.unionByName(previous_moments)
        .groupBy(*WINDOW_KEY)
        .agg(*moments.merge_summaries())
    )


def _score_readings(readings: DataFrame, minute_moments: DataFrame) -> DataFrame:
    baselines = minute_moments.filter(F.col("count") >= MIN_BASELINE_READINGS).select(
        "device_id",
        add_micros("window_start", MICROS_PER_MINUTE).alias("window_start"),
        *(f"{signal}_mean" for signal in ALERT_SIGNALS),
        *(
            moments.sample_stddev(signal).alias(f"{signal}_std")
            for signal in ALERT_SIGNALS
        ),
    )
    scores = score_columns(
        lambda _prefix, signal: z_score(signal, f"{signal}_mean", f"{signal}_std")
    )
    return look_up(readings.select("*", window_start()), baselines, WINDOW_KEY).select(
        *READING_KEY, *scores
    )


def _filter_recent_minutes(
    minute_moments: DataFrame, watermark_seconds: int
) -> DataFrame:
    """Return each device's per-minute moments still needed to score readings within the watermark."""
    age = micros_between(
        "window_start", F.max("window_start").over(Window.partitionBy("device_id"))
    )
    return minute_moments.withColumn("age", age).filter(
        F.col("age") < watermark_seconds * MICROS_PER_SECOND + 2 * MICROS_PER_MINUTE
    )
