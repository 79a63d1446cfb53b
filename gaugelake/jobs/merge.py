"""Merge, backfill and repair jobs for stored tables.

Each job updates its target in a single commit and compares against the target's existing rows to
find what is missing, so it is safe to retry after a failure. If the target has an `origin` column,
the job also records the source of each row.
"""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.operators import messages, windows
from gaugelake.operators.delivery import PARTITION
from gaugelake.operators.readings import distinct_readings, window_start
from gaugelake.operators.repairs import recover_readings
from gaugelake.operators.skew import broadcast_if_small, look_up
from gaugelake.schemas import (
    ALERT_SIGNALS,
    BRONZE,
    INT,
    OFFSETS,
    OFFSET_KEY,
    READING_KEY,
    SILVER,
    STRING,
    TIMESTAMP,
    WINDOW_KEY,
    schema,
)
from gaugelake.sources.lake import Lake, StoredTable
from gaugelake.sources.workspace import materialize, store

STALE_WINDOWS_SCHEMA = schema(device_id=STRING, window_start=TIMESTAMP)
RECOVERED_SCHEMA = schema(schema(OFFSETS, element_index=INT), SILVER)


def catch_up_bronze(kafka_df: DataFrame, bronze: StoredTable, lake: Lake) -> DataFrame:
    """Insert messages whose offsets are missing from bronze, then save and return `next_offsets`."""
    return _insert_messages(messages.to_bronze(kafka_df), bronze, lake)


def import_bronze(source_df: DataFrame, bronze: StoredTable, lake: Lake) -> DataFrame:
    """Like `catch_up_bronze`, but from another bronze table, which may use `partition`/`offset` columns."""
    renamed = source_df.withColumnsRenamed(
        {"partition": "kafka_partition", "offset": "kafka_offset"}
    )
    conformed = renamed.select(
        *(F.col(field.name).cast(field.dataType) for field in BRONZE)
    )
    return _insert_messages(conformed.distinct(), bronze, lake)


def starting_offsets(next_offsets: DataFrame) -> str:
    """Serialize per-partition offsets as JSON for the `starting_offsets` setting."""
    offsets_by_topic: dict[str, dict[int, int]] = {}
    for topic, partition, offset in sorted(next_offsets.select(*OFFSET_KEY).collect()):
        offsets_by_topic.setdefault(topic, {})[partition] = offset
    return json.dumps(offsets_by_topic)


def deduplicate_readings(
    silver: StoredTable, days: Collection[str] | None = None
) -> None:
    """Remove duplicate readings from silver for the given days, or for all days by default."""
    silver.rewrite(days or silver.days_of(silver.read()), distinct_readings)


def merge_late_readings(
    bronze: DataFrame, silver: StoredTable, lake: Lake
) -> DataFrame:
    """Insert readings missing from silver and return the `stale_windows` to recompute in gold."""
    return _insert_readings(messages.to_silver(bronze), silver, lake)


def merge_recovered_readings(
    recovered: DataFrame, silver: StoredTable, lake: Lake
) -> DataFrame:
    """Like `merge_late_readings`, but for redriven dead letters, deduplicated by lowest Kafka position."""
    first = F.min(F.struct(*OFFSET_KEY, "element_index", *SILVER.names)).alias("first")
    readings = (
        recovered.groupBy(*READING_KEY)
        .agg(first)
        .select("first.*")
        .select(*SILVER.names)
    )
    return _insert_readings(readings, silver, lake)


def backfill_gold(readings: DataFrame, gold: StoredTable, lake: Lake) -> None:
    """Recompute the windows for `readings` and upsert them, replacing all gold rows with the same key.

    Readings are deduplicated first. Only days with recomputed windows are rewritten, and those
    windows are then removed from `stale_windows`.
    """
    deduplicated = readings.select(*READING_KEY, *ALERT_SIGNALS).distinct()
    recomputed = materialize(windows.to_gold(deduplicated, lake.settings.z_threshold))
    join_keys = list(WINDOW_KEY)

    def upsert(existing: DataFrame) -> DataFrame:
        existing_keys = existing.select(
            *join_keys, F.lit("replaced").alias("origin")
        ).distinct()
        incoming = recomputed.join(existing_keys, join_keys, "left").fillna(
            {"origin": "added"}
        )
        return existing.join(recomputed, join_keys, "anti").unionByName(
            incoming.select(*existing.columns)
        )

    days = gold.days_of(recomputed)
    gold.rewrite(days, upsert)
    if (stale_table := _stale_windows_table(lake)).exists():
        stale_table.rewrite(
            days, lambda existing: existing.join(recomputed, join_keys, "anti")
        )


def redrive_dead_letters(lake: Lake) -> DataFrame:
    """Move repairable dead letters to `recovered_readings` and return that table's rows.

    A message is removed from the dead-letter table only after its readings have been written.
    """
    recovered_table = lake.table("recovered_readings", RECOVERED_SCHEMA, "event_time")
    dead_letters = lake.dead_letters.read()
    repaired = recover_readings(
        messages.deduplicate_by_offset(dead_letters, "raw_payload")
    )
    recovered_table.append(
        repaired.join(recovered_table.read(), [*OFFSET_KEY, "element_index"], "anti")
    )

    readings = recovered_table.read()
    lake.dead_letters.rewrite(
        lake.dead_letters.days_of(dead_letters),
        lambda df: df.join(readings, list(OFFSET_KEY), "anti"),
    )
    return readings


def _insert_messages(incoming: DataFrame, bronze: StoredTable, lake: Lake) -> DataFrame:
    """Append messages that are not yet in bronze, then save and return `next_offsets`.

    Bronze holds far more history than the input, so only the overlapping offset range is compared.
    If that overlap is small enough to broadcast, no payloads are shuffled.
    """
    offset = F.col("kafka_offset")
    min_offsets = materialize(
        incoming.groupBy(*PARTITION).agg(F.min(offset).alias("first_offered"))
    )
    existing_offsets = materialize(
        look_up(bronze.read().select(*OFFSET_KEY), min_offsets, PARTITION)
        .filter(offset >= F.col("first_offered"))
        .select(*OFFSET_KEY)
        .distinct()
    )
    missing = incoming.join(
        broadcast_if_small(existing_offsets), list(OFFSET_KEY), "anti"
    )
    bronze.append(missing.withColumn("origin", F.lit("added")))
    next_offsets = (
        bronze.read().groupBy(*PARTITION).agg((F.max(offset) + 1).alias("kafka_offset"))
    )
    return lake.save("next_offsets", next_offsets)


def _insert_readings(incoming: DataFrame, silver: StoredTable, lake: Lake) -> DataFrame:
    """Append readings that are not yet in silver and return the updated `stale_windows`.

    Only days present in the input are read from silver, and only matching minutes are shuffled.
    Stale windows are written first: once the readings are inserted, a retry could no longer tell
    which ones were new.
    """
    incoming = store(incoming)
    days = silver.days_of(incoming)
    minutes = broadcast_if_small(
        materialize(incoming.select(window_start()).distinct())
    )
    overlap = (
        silver.read(days)
        .select(*READING_KEY, window_start())
        .join(minutes, "window_start", "semi")
    )
    existing_keys = overlap.select(*READING_KEY).distinct()
    missing = store(incoming.join(existing_keys, list(READING_KEY), "anti"))

    stale_table = _stale_windows_table(lake)
    affected_windows = missing.select("device_id", window_start()).distinct()
    stale_table.append(
        affected_windows.join(stale_table.read(days), list(WINDOW_KEY), "anti")
    )
    silver.append(missing.withColumn("origin", F.lit("added")))
    return stale_table.read()


def _stale_windows_table(lake: Lake) -> StoredTable:
    return lake.table("stale_windows", STALE_WINDOWS_SCHEMA, "window_start")
