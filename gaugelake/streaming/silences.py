"""Streaming alerts for devices that stop sending messages.

The stream keeps each device's recent activity spans as state; silences are the gaps after them. Each
batch is pre-aggregated to spans before any shuffle, so a high-volume device does not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import MICROS_PER_SECOND, micros_between, period_start
from gaugelake.functions.text import decode_utf8
from gaugelake.operators.sequences import merge_spans
from gaugelake.schemas import BOOLEAN, STRING, TIMESTAMP, schema
from gaugelake.sources.lake import Lake
from gaugelake.sources.tables import MicroBatch
from gaugelake.sources.workspace import cached
from gaugelake.streaming.runner import Stream, start_foreach_batch

NAME = "silences"
SPANS = schema(device_key=STRING, first_time=TIMESTAMP, last_time=TIMESTAMP)
SILENCES = schema(
    device_key=STRING, last_heard=TIMESTAMP, resumed_at=TIMESTAMP, is_withdrawn=BOOLEAN
)
_SILENCE_KEY = ["device_key", "last_heard"]


def start_silences(topic: DataFrame, lake: Lake, max_pause_seconds: int = 60) -> Stream:
    """Open a silence when a device trails others by over `max_pause_seconds`, and close it on resumption.

    Partitions lag behind each other, so a late message may fall in a period already reported as
    silent. If it is within the watermark delay, the row is corrected or marked as withdrawn.
    """
    max_pause_micros = max_pause_seconds * MICROS_PER_SECOND
    delay_micros = lake.settings.watermark_seconds * MICROS_PER_SECOND
    table = lake.table(NAME, SILENCES, "last_heard")
    state = lake.memory(NAME, "spans", SPANS)

    def update_silences(batch_df: DataFrame, batch: MicroBatch) -> None:
        previous_spans = state.before(batch)
        batch_spans = (
            batch_df.filter(_is_recent("kafka_timestamp", previous_spans, delay_micros))
            .groupBy("device_key", period_start("kafka_timestamp", max_pause_micros))
            .agg(
                F.min("kafka_timestamp").alias("first_time"),
                F.max("kafka_timestamp").alias("last_time"),
            )
            .select(*SPANS.names)
        )
        with cached(
            merge_spans(
                previous_spans.unionByName(batch_spans),
                ["device_key"],
                max_pause_micros,
            )
        ) as spans:
            table.upsert(
                _diff_silences(
                    _detect_silences(previous_spans, max_pause_micros),
                    _detect_silences(spans, max_pause_micros),
                ),
                _SILENCE_KEY,
                batch,
            )
            state.keep(
                _with_resumed_at(spans).filter(
                    _is_recent("resumed_at", spans, delay_micros)
                ),
                batch,
            )
        table.remove_own_outdated()

    activity = topic.select(
        decode_utf8("msg_key").alias("device_key"), "kafka_timestamp"
    ).dropna()
    return Stream(
        NAME, start_foreach_batch(activity, lake, NAME, update_silences), table
    )


def exclude_withdrawn_silences(silences: DataFrame) -> DataFrame:
    """Return the silences that have not been invalidated by a late message."""
    return silences.filter(~F.col("is_withdrawn")).drop("is_withdrawn")


def _age_micros(time_col: str, spans: DataFrame) -> Column:
    """Return the microseconds from `time_col` to the latest activity across all devices."""
    return micros_between(time_col, spans.agg(F.max("last_time")).scalar())


def _is_recent(time_col: str, spans: DataFrame, delay_micros: int) -> Column:
    return F.coalesce(_age_micros(time_col, spans) <= delay_micros, F.lit(True))


def _with_resumed_at(spans: DataFrame) -> DataFrame:
    device_window = Window.partitionBy("device_key").orderBy("first_time")
    return spans.withColumn("resumed_at", F.lead("first_time").over(device_window))


def _detect_silences(spans: DataFrame, max_pause_micros: int) -> DataFrame:
    return (
        _with_resumed_at(spans)
        .filter(
            F.col("resumed_at").isNotNull()
            | (_age_micros("last_time", spans) > max_pause_micros)
        )
        .select("device_key", F.col("last_time").alias("last_heard"), "resumed_at")
    )


def _diff_silences(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.select(*_SILENCE_KEY, F.struct("resumed_at").alias("old"))
    new = after.select(*_SILENCE_KEY, F.struct("resumed_at").alias("new"))
    return (
        new.join(old, _SILENCE_KEY, "full")
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .select(
            *_SILENCE_KEY, "new.resumed_at", F.col("new").isNull().alias("is_withdrawn")
        )
    )
