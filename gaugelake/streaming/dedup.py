"""Streaming deduplication of readings.

`dropDuplicates` shuffles every duplicate, so a heavily duplicated reading would skew a single task,
and it keeps an arbitrary row when duplicates conflict. An aggregation avoids both problems. Either
way, Spark evicts a reading's state once the watermark passes it and drops later arrivals.

A state row costs far more than a value within it, so a device's readings for one minute can share a
row. Their state is then evicted, and new arrivals are late, once the watermark passes the end of
that minute.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gaugelake.functions.clock import (
    MICROS_PER_DAY,
    timestamp_literal,
    period_start,
    add_micros,
)
from gaugelake.functions.rows import with_pushdown_barrier
from gaugelake.operators import messages
from gaugelake.operators.readings import filter_finite
from gaugelake.schemas import READING_KEY

STATE_KEY = ("event_time", "device_id", "watermark_time")
# Shifts year 1 past 1970. Uses whole days to preserve minute boundaries.
_EPOCH_SHIFT = 719_200 * MICROS_PER_DAY
# A reading's message count is exact as long as its messages span at most this many batches.
_MAX_TRACKED_BATCHES = 256


def with_shifted_watermark(
    df: DataFrame, delay: str, time_col: str = "event_time"
) -> DataFrame:
    """Add `watermark_time`, a watermarked copy of `time_col` that is shifted into the future.

    Spark's initial watermark is the Unix epoch, so it would drop readings from a device with a reset
    clock, even in a backlog with no late data.
    """
    shifted_df = df.withColumn("watermark_time", add_micros(time_col, _EPOCH_SHIFT))
    return shifted_df.withWatermark("watermark_time", delay)


def reassign_watermark_time(df: DataFrame, time_col: str) -> DataFrame:
    """Recompute `watermark_time` of emitted rows from `time_col`, preserving the watermark metadata."""
    watermark_metadata = df.schema["watermark_time"].metadata
    shifted_time = add_micros(time_col, _EPOCH_SHIFT).alias(
        "watermark_time", metadata=watermark_metadata
    )
    return df.select(
        *(name for name in df.columns if name != "watermark_time"), shifted_time
    )


def unshift_watermark_time(watermark_time: Column | str) -> Column:
    """Convert a `watermark_time` back to the original timestamp."""
    return add_micros(watermark_time, -_EPOCH_SHIFT)


def deduplicate_messages_on_arrival(valid_df: DataFrame, delay: str) -> DataFrame:
    """Emit each reading's earliest message in the first batch that contains one. Requires update mode.

    Spark counts late rows only after duplicates are aggregated. Each batch therefore observes the number
    of input messages (`offered`) and of those merged into state (`absorbed`); the rest were late.
    """
    input_df = _with_watermark_and_batch_time(
        valid_df.observe("offered", F.count("*").alias("rows")), delay
    )
    batch_histogram = F.histogram_numeric(
        F.unix_millis("batch_time").cast("double"), F.lit(_MAX_TRACKED_BATCHES)
    )
    updated_df = messages.get_first_deliveries(
        input_df, keys=STATE_KEY, is_new=_is_new_key(), by_batch=batch_histogram
    )
    latest_bins = F.filter(
        "by_batch", lambda hist_bin: hist_bin["x"] > F.array_max("by_batch.x") - 0.5
    )
    new_message_count = F.aggregate(
        latest_bins, F.lit(0.0), lambda acc, hist_bin: acc + hist_bin["y"]
    ).cast("long")
    observed_df = updated_df.observe(
        "absorbed", F.zeroifnull(F.sum(new_message_count)).alias("rows")
    )
    return observed_df.filter("is_new").drop("by_batch")


def deduplicate_readings_on_arrival(
    readings: DataFrame, delay: str, *columns: str
) -> DataFrame:
    """Emit the key and `columns` of each finite reading once, in its first batch. Requires update mode."""
    minutes_df = _collect_minute_readings(
        _with_watermark_and_batch_time(filter_finite(readings), delay),
        "batch_time",
        *columns,
    )
    return (
        minutes_df.select("device_id", F.inline("readings"))
        .filter(F.col("batch_time") == F.current_timestamp())
        .select(*READING_KEY, *columns)
    )


def group_by_time_bucket(
    readings: DataFrame, delay: str, bucket_micros: int, cutoff_micros: int | None
) -> GroupedData:
    """Group finite readings by device and time so that append mode emits them as early as possible.

    This normally takes one group per timestamp. However, the first batch must advance the watermark past
    `cutoff_micros`, so earlier readings are all emitted at once and share buckets of `bucket_micros`.
    """
    bucket_start = period_start("event_time", bucket_micros)
    group_time = F.when(
        add_micros(bucket_start, bucket_micros) <= timestamp_literal(cutoff_micros),
        bucket_start,
    ).otherwise(F.col("event_time"))
    watermarked_df = with_shifted_watermark(
        filter_finite(readings).withColumn("stretch", group_time), delay, "stretch"
    )
    return _repartition_and_group(watermarked_df, "watermark_time", "device_id")


def collect_closed_minutes(readings: DataFrame, delay: str, *columns: str) -> DataFrame:
    """Collect `columns` of finite readings into arrays per device and minute `window`, emitted on close."""
    minutes_df = _collect_minute_readings(
        with_shifted_watermark(filter_finite(readings), delay), *columns
    )
    return minutes_df.select(
        "window", "device_id", *(f"readings.{column}" for column in columns)
    )


def _collect_minute_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Collect `readings` per device and minute `window`, keeping the smallest `columns` per event time."""
    sorted_readings = F.col("copies")

    def is_first_occurrence(reading: Column, index: Column) -> Column:
        return ~reading["event_time"].eqNullSafe(
            F.get(sorted_readings, index - 1)["event_time"]
        )

    return (
        _repartition_and_group(
            readings.select("*", F.window("watermark_time", "1 minute")),
            "window",
            "device_id",
        )
        .agg(
            F.sort_array(F.collect_set(F.struct("event_time", *columns))).alias(
                "copies"
            )
        )
        .select(
            "window",
            "device_id",
            with_pushdown_barrier(
                F.filter(sorted_readings, is_first_occurrence).alias("readings")
            ),
        )
    )


def _repartition_and_group(readings: DataFrame, *keys: str) -> GroupedData:
    """Spread rows across the shuffle partitions before grouping, since `collect_set` sorts each task's rows.

    Keys are salted with the input partition ID, so heavy duplicates are still pre-aggregated in parallel.
    """
    return (
        readings.withColumn("source", F.spark_partition_id())
        .repartition(*keys, "source")
        .groupBy(*keys)
    )


def _with_watermark_and_batch_time(readings: DataFrame, delay: str) -> DataFrame:
    return with_shifted_watermark(readings, delay).withColumn(
        "batch_time", F.current_timestamp()
    )


def _is_new_key() -> Column:
    """Aggregate: whether all rows of a key arrived in one batch, which in update mode is the current one."""
    return F.min("batch_time") == F.max("batch_time")
