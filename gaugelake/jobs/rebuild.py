"""Jobs that rebuild tables from raw messages or stored statistics."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.operators import messages, series, windows
from gaugelake.operators.delivery import PARTITION
from gaugelake.operators.skew import look_up
from gaugelake.schemas import OFFSETS, SILVER_WITH_OFFSETS
from gaugelake.sources.files import HadoopFileSystem
from gaugelake.sources.lake import Lake
from gaugelake.sources.tables import create_literal_df, create_empty_df
from gaugelake.sources.workspace import materialize


def reprocess(bronze: DataFrame, lake: Lake) -> None:
    """Rebuild silver and gold from all of `bronze`, using the same transformations as the streams.

    No data is dropped as late and no window stays open. Drain and stop the streams first. They resume
    from their checkpoints, and the gold stream overwrites each previously open window when it closes.
    """
    lake.silver.overwrite(messages.to_silver(bronze))
    lake.gold.overwrite(windows.to_gold(lake.silver.read(), lake.settings.z_threshold))


def reset_gold(lake: Lake) -> str | None:
    """Truncate gold and archive its stream's checkpoint, so the next run reads all of silver.

    Stop the stream first. No files are deleted. Returns the archived checkpoint path, if any.
    """
    checkpoint = lake.settings.checkpoint("gold").rstrip("/")
    fs = HadoopFileSystem(lake.spark, checkpoint)
    archive_path = f"{checkpoint}-retired-{uuid.uuid4().hex[:8]}"
    is_archived = fs.exists(checkpoint) and fs.claim(checkpoint, archive_path)
    lake.gold.overwrite(create_empty_df(lake.spark, lake.gold.schema))
    return archive_path if is_archived else None


def get_offsets_for_time(bronze: DataFrame, timestamp: Column) -> DataFrame:
    """Return each partition's earliest offset with a Kafka timestamp at or after `timestamp`."""
    recent = bronze.filter(F.col("kafka_timestamp") >= timestamp)
    return recent.groupBy(*PARTITION).agg(F.min("kafka_offset").alias("kafka_offset"))


def offsets_to_dataframe(
    spark: SparkSession, offsets: Mapping[str, Mapping[str | int, int]]
) -> DataFrame:
    """Convert offsets in Kafka's `{topic: {partition: offset}}` format to a DataFrame."""
    records = [
        dict(zip(OFFSETS.names, (topic, int(partition), int(offset))))
        for topic, partitions in offsets.items()
        for partition, offset in partitions.items()
    ]
    return create_literal_df(spark, records, OFFSETS)


def replay(
    bronze: DataFrame, start_offsets: DataFrame, lake: Lake, name: str = "replay"
) -> DataFrame:
    """Replay messages starting at `start_offsets` into `<name>_silver` and return its rows.

    Each reading keeps its message's Kafka position, and `<name>_offsets` records the start offsets.
    Partitions without a start offset are skipped. Live tables and checkpoints are not modified.
    """
    starts = lake.save(f"{name}_offsets", start_offsets).withColumnRenamed(
        "kafka_offset", "start"
    )
    offset = F.col("kafka_offset")
    # A single lower bound across all partitions lets the scan skip older files using their statistics.
    recent = bronze.filter(offset >= F.lit(starts.agg(F.min("start")).first()[0]))
    replayed = look_up(recent, starts, PARTITION).filter(offset >= F.col("start"))
    readings = messages.get_first_deliveries(
        messages.filter_valid_messages(replayed), SILVER_WITH_OFFSETS.names
    )
    return lake.save(f"{name}_silver", readings, "event_time")


def reflag(gold: DataFrame, lake: Lake) -> DataFrame:
    """Re-evaluate stored windows against the configured threshold; save and return `gold_reflagged`."""
    return lake.save(
        "gold_reflagged",
        windows.reflag(gold, lake.settings.z_threshold),
        "window_start",
    )


def refresh_rollups(readings: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the rollups for the days in `readings`, which must be complete, and return all rollups."""
    rollups = materialize(series.rollups(readings))
    table = lake.table("signal_rollups", rollups.schema, "period_start")
    table.rewrite(table.days_of(rollups), lambda _existing: rollups)
    return table.read()
