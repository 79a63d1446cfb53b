"""Medallion streaming pipelines, run until all stored input has been processed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.config import ZERO_INTERVAL_TRIGGER
from gaugelake.functions.clock import MICROS_PER_SECOND, add_micros
from gaugelake.functions.rules import DEFAULT_THRESHOLD
from gaugelake.jobs import compaction, merge, rebuild
from gaugelake.operators import messages, windows
from gaugelake.schemas import ALERTS
from gaugelake.sources import datasets
from gaugelake.sources.datasets import Source
from gaugelake.sources.lake import Lake
from gaugelake.streaming import layers, playback, progress
from gaugelake.streaming.groups import GOLD, SILVER, drain, medallion

log = logging.getLogger(__name__)


def silver_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid, deduplicated readings from bronze as a batch query."""
    return messages.to_silver(datasets.read_for_json(spark, source, "bronze_messages"))


def gold_alerts(
    spark: SparkSession, source: Source, z_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute statistics, anomaly flags and severity per device and minute from silver as a batch query."""
    return windows.to_gold(datasets.read(spark, source, "sensor_readings"), z_threshold)


def bronze_ingest_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest all topic messages and return the bronze table."""
    topic = datasets.read_stream(spark, source, "topic_messages")
    return layers.start_bronze(topic, Lake.scratch(spark, "bronze")).finish()


def silver_clean_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Parse, validate and deduplicate all bronze messages and return the silver table."""
    bronze = datasets.stream_for_json(spark, source, "bronze_messages")
    return layers.start_silver(bronze, Lake.scratch(spark, "silver")).finish()


def gold_alerts_stream(
    spark: SparkSession, source: Source, z_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Run the gold stream over all silver readings and return the closed windows."""
    readings = datasets.read_stream(spark, source, "sensor_readings")
    lake = Lake.scratch(spark, "gold", z_threshold=z_threshold)
    return layers.start_gold(readings, lake).finish().select(*ALERTS.names)


def fused_alerts_stream(
    spark: SparkSession, source: Source, z_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Run a single bronze-to-gold streaming query and return the closed windows."""
    bronze = datasets.stream_for_json(spark, source, "bronze_messages")
    lake = Lake.scratch(spark, "fused", z_threshold=z_threshold)
    return layers.start_fused(bronze, lake).finish().select(*ALERTS.names)


def dead_letter_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bronze rows that fail validation, with their reject reasons."""
    bronze = datasets.stream_for_json(spark, source, "bronze_messages")
    return layers.start_dead_letters(
        bronze, Lake.scratch(spark, "dead-letters")
    ).finish()


def gold_live_upsert_stream(
    spark: SparkSession, source: Source, z_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Replay silver through the live gold stream and return both open and closed windows."""
    lake = Lake.scratch(
        spark, "live-gold", ZERO_INTERVAL_TRIGGER, z_threshold=z_threshold
    )
    batches = playback.in_time_order(
        datasets.read(spark, source, "sensor_readings"), "event_time"
    )
    live_gold = playback.play(batches, layers.start_live_gold, lake).table.read()
    return layers.with_is_closed(
        live_gold.drop("z_threshold"), lake.settings.watermark_seconds
    )


def medallion_end_to_end(
    spark: SparkSession, source: Source, z_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Process the topic through the bronze, silver and gold streams and return the gold table."""
    lake = Lake.scratch(
        spark, "medallion", ZERO_INTERVAL_TRIGGER, z_threshold=z_threshold
    )
    with medallion(
        datasets.stream_for_json(spark, source, "topic_messages"), lake
    ) as streams:
        streams.catch_up()
    return lake.gold.read().select(*ALERTS.names)


def medallion_restart_recovery(
    spark: SparkSession, source: Source, z_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Simulate recovery by restarting all streams halfway through the input, and return the gold table.

    The number of late rows dropped by the restored watermark is logged and stored in the `progress` table.
    """
    lake = Lake.scratch(
        spark, "restart-drill", ZERO_INTERVAL_TRIGGER, z_threshold=z_threshold
    )
    topic = datasets.read_for_json(spark, source, "topic_messages")
    with progress.ProgressLog(lake) as progress_log:
        for batch in playback.in_time_order(topic, "kafka_timestamp", deliveries=2):
            streams = playback.play([batch], medallion, lake)

    late_count = (
        progress_log.table.read().agg(F.zeroifnull(F.sum("late_rows"))).first()[0]
    )
    log.log(
        logging.WARNING if late_count else logging.INFO,
        "%d rows were dropped as late",
        late_count,
    )
    playback.verify_idle_restart(streams.starts, lake)
    return lake.gold.read().drop("z_threshold")


def gold_restart_new_threshold(
    spark: SparkSession,
    source: Source,
    z_threshold: float = DEFAULT_THRESHOLD,
    new_threshold: float = 4.0,
    held_back_seconds: int = 450,
) -> DataFrame:
    """Restart the gold stream with a new threshold near the end of the input and return the gold table."""
    lake = Lake.scratch(spark, "threshold-drill", z_threshold=z_threshold)
    readings = datasets.read(spark, source, "sensor_readings")
    _, latest = playback.time_range(readings, "event_time")
    before, after = playback.cut_at(
        readings, "event_time", [latest - held_back_seconds * MICROS_PER_SECOND - 1]
    )
    playback.play([before], layers.start_gold, lake)
    playback.play(
        [after], layers.start_gold, lake.with_settings(z_threshold=new_threshold)
    )
    return lake.gold.read().drop("reading_count")


def medallion_rebuild_resume(
    spark: SparkSession,
    source: Source,
    z_threshold: float = DEFAULT_THRESHOLD,
    old_threshold: float = 4.0,
) -> DataFrame:
    """Rebuild silver and gold, resume their streams and return the closed gold windows."""
    lake = Lake.scratch(spark, "rebuild-drill", z_threshold=z_threshold)
    streams = [SILVER, GOLD]
    lake.bronze.append(datasets.read_for_json(spark, source, "bronze_messages"))
    drain(streams, lake.with_settings(z_threshold=old_threshold))
    rebuild.reprocess(lake.bronze.read(), lake)
    merge.catch_up_bronze(
        datasets.read_for_json(spark, source, "topic_messages"), lake.bronze, lake
    )
    drain(streams, lake)
    playback.verify_idle_restart(streams, lake)

    watermark = add_micros(
        F.max("event_time"), -lake.settings.watermark_seconds * MICROS_PER_SECOND
    )
    is_closed = (
        F.col("window_end") <= lake.silver.snapshot().recent.agg(watermark).scalar()
    )
    return lake.gold.read().filter(is_closed).drop("z_threshold")


def gold_checkpoint_reset(
    spark: SparkSession, source: Source, z_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Repair and compact silver, rerun the gold stream from a fresh checkpoint and return the gold table."""
    lake = Lake.scratch(spark, "reset-drill", z_threshold=z_threshold)
    lake.silver.append(datasets.read(spark, source, "sensor_readings"))
    drain([GOLD], lake)
    merge.deduplicate_readings(lake.silver)
    merge.merge_late_readings(
        datasets.read_for_json(spark, source, "bronze_messages"), lake.silver, lake
    )
    compaction.compact(lake.silver)
    rebuild.reset_gold(lake)
    drain([GOLD], lake)
    playback.verify_idle_restart([GOLD], lake)
    return lake.gold.read().drop("z_threshold")


def stream_progress_report(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the topic in arrival order and return micro-batch progress metrics for all three streams."""
    lake = Lake.scratch(spark, "progress", ZERO_INTERVAL_TRIGGER)
    topic = datasets.read_for_json(spark, source, "topic_messages")
    with progress.ProgressLog(lake) as progress_log:
        playback.play(playback.in_time_order(topic, "kafka_timestamp"), medallion, lake)
    return progress.with_hindsight_backlog(progress_log.table.read())
