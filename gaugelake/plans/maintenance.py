"""Repair, rebuild and replay plans, each run on a copy of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.clock import MICROS_PER_MINUTE, add_micros
from gaugelake.functions.rules import DEFAULT_THRESHOLD
from gaugelake.jobs import merge, rebuild
from gaugelake.operators import messages
from gaugelake.schemas import READING_KEY, SILVER
from gaugelake.sources import datasets
from gaugelake.sources.datasets import Source
from gaugelake.sources.lake import Lake, StoredTable
from gaugelake.sources.workspace import new_temp_path


def _create_working_table(
    rows: DataFrame, lake: Lake, layer: str, dated_by: str
) -> StoredTable:
    """Create a table from `rows` with an `origin` column to track row lineage."""
    stored = rows.withColumn("origin", F.lit("stored"))
    table = lake.table(layer, stored.schema, dated_by)
    table.append(stored)
    return table


def publish_keyed_json(spark: SparkSession, source: Source) -> DataFrame:
    """Publish silver to a topic folder and return the published messages with their parsed fields."""
    topic = Lake.scratch(
        spark, "publish", topic_folder=new_temp_path(spark, "topic")
    ).topic
    topic.publish(datasets.read(spark, source, "sensor_readings"))
    published = messages.parse_payloads(messages.to_bronze(topic.read()))
    return published.select(
        "device_key", "raw_payload", "kafka_partition", *SILVER.names
    )


def bronze_full_reprocess(
    spark: SparkSession, source: Source, z_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Rebuild silver and gold from all bronze messages and return the gold table."""
    lake = Lake.scratch(spark, "reprocess", z_threshold=z_threshold)
    rebuild.reprocess(datasets.read_for_json(spark, source, "bronze_messages"), lake)
    return lake.gold.read().drop("z_threshold")


def replay_from_offsets(
    spark: SparkSession, source: Source, minutes_back: int = 10
) -> DataFrame:
    """Replay bronze and return the readings with their topic, partition and offset.

    The replay starts at the offsets `minutes_back` minutes before the latest Kafka timestamp.
    """
    arrivals = datasets.read(spark, source, "bronze_messages")
    start_time = add_micros(
        arrivals.agg(F.max("kafka_timestamp")).scalar(),
        -minutes_back * MICROS_PER_MINUTE,
    )
    bronze = datasets.read_for_json(spark, source, "bronze_messages")
    return rebuild.replay(
        bronze,
        rebuild.get_offsets_for_time(arrivals, start_time),
        Lake.scratch(spark, "replay"),
    )


def bronze_catch_up(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill missing messages from the topic and return the bronze table."""
    lake = Lake.scratch(spark, "catch-up")
    stored = datasets.read(spark, source, "bronze_messages").distinct()
    bronze = _create_working_table(stored, lake, "bronze", "kafka_timestamp")
    merge.catch_up_bronze(datasets.read(spark, source, "topic_messages"), bronze, lake)
    return bronze.read()


def silver_late_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the bronze readings that are missing from silver and return the silver table."""
    lake = Lake.scratch(spark, "late-merge")
    stored = datasets.read(spark, source, "sensor_readings").dropDuplicates(
        list(READING_KEY)
    )
    silver = _create_working_table(stored, lake, "silver", "event_time")
    merge.merge_late_readings(
        datasets.read_for_json(spark, source, "bronze_messages"), silver, lake
    )
    return silver.read()


def gold_backfill_merge(
    spark: SparkSession, source: Source, z_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Recompute windows from silver, upsert them into the alert history and return the result."""
    lake = Lake.scratch(spark, "backfill", z_threshold=z_threshold)
    gold = _create_working_table(
        datasets.read(spark, source, "alert_history"), lake, "gold", "window_start"
    )
    merge.backfill_gold(datasets.read(spark, source, "sensor_readings"), gold, lake)
    return gold.read()


def gold_reflag(
    spark: SparkSession, source: Source, z_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Re-evaluate the alert history with the current anomaly rule and flag severity changes."""
    history = datasets.read(spark, source, "alert_history")
    lake = Lake.scratch(spark, "reflag", z_threshold=z_threshold)
    return rebuild.reflag(history, lake).drop("z_threshold")


def dead_letter_redrive(spark: SparkSession, source: Source) -> DataFrame:
    """Redrive the rejected bronze messages and return the recovered readings."""
    lake = Lake.scratch(spark, "redrive")
    parsed = messages.with_reject_reason(
        datasets.read_for_json(spark, source, "bronze_messages")
    )
    lake.dead_letters.append(parsed.filter(F.col("reject_reason").isNotNull()))
    return merge.redrive_dead_letters(lake)
