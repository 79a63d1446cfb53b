"""Streams that populate the bronze, silver and gold layers, and their variants."""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.clock import MICROS_PER_SECOND, add_micros
from gaugelake.operators import messages, windows
from gaugelake.schemas import SILVER_WITH_OFFSETS, WINDOW_KEY
from gaugelake.sources.lake import Lake, StoredTable
from gaugelake.sources.tables import MicroBatch, DeltaTable
from gaugelake.sources.workspace import cached
from gaugelake.streaming.dedup import (
    STATE_KEY,
    with_shifted_watermark,
    deduplicate_messages_on_arrival,
)
from gaugelake.streaming.runner import Stream, start_foreach_batch, start_upsert_stream


def start_bronze(topic: DataFrame, lake: Lake) -> Stream:
    """Ingest every raw message with its partition, offset and arrival time."""
    return _start_layer_sink(lake.bronze, messages.to_bronze(topic), lake, "bronze")


def start_silver(bronze: DataFrame, lake: Lake) -> Stream:
    """Deduplicate valid readings and append each in the batch where it first arrives."""
    deduplicated_df = deduplicate_messages_on_arrival(
        messages.filter_valid_messages(bronze), lake.settings.watermark_delay
    )
    return _start_layer_sink(
        lake.silver, deduplicated_df, lake, "silver", mode="update"
    )


def start_gold(readings: DataFrame, lake: Lake) -> Stream:
    """Write each device's one-minute window once the watermark closes it, replacing any existing row.

    The threshold is applied after the stateful step, so it may change between restarts.
    """
    gold_df = _build_gold_windows(
        with_shifted_watermark(readings, lake.settings.watermark_delay), lake
    )
    return _start_gold_sink(gold_df, lake, "gold")


def start_fused(bronze: DataFrame, lake: Lake) -> Stream:
    """Populate gold directly from bronze with one checkpoint and no intermediate silver table."""
    valid_df = with_shifted_watermark(
        messages.filter_valid_messages(bronze), lake.settings.watermark_delay
    )
    required_columns = [*STATE_KEY, "temperature_c", "vibration_mm_s"]
    gold_df = _build_gold_windows(
        messages.get_first_deliveries(valid_df, required_columns, STATE_KEY), lake
    )
    return _start_gold_sink(gold_df, lake, "fused")


def start_live_gold(readings: DataFrame, lake: Lake) -> Stream:
    """Upsert windows while they are still open, so that alerts do not wait for the watermark."""
    gold_df = _build_gold_windows(
        with_shifted_watermark(readings, lake.settings.watermark_delay), lake
    )
    return start_upsert_stream(
        gold_df, lake, "live_gold", WINDOW_KEY, dated_by="window_start"
    )


def with_is_closed(live_gold: DataFrame, watermark_seconds: int) -> DataFrame:
    """Add `is_closed`, marking windows as final once the watermark implied by the latest one passes them."""
    watermark = add_micros(
        F.max("window_start"), -watermark_seconds * MICROS_PER_SECOND
    )
    return live_gold.withColumn(
        "is_closed", F.col("window_end") <= live_gold.agg(watermark).scalar()
    )


def start_dead_letters(bronze: DataFrame, lake: Lake) -> Stream:
    """Route each row to the `accepted` table or, with its reject reason, to the dead-letter table."""
    accepted_table = lake.table("accepted", SILVER_WITH_OFFSETS, "event_time")

    def route_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            accepted_table.append(
                batch_df.filter(F.col("reject_reason").isNull()), batch
            )
            lake.dead_letters.append(
                batch_df.filter(F.col("reject_reason").isNotNull()), batch
            )

    validated_df = messages.with_reject_reason(bronze)
    # Only rejected rows need their payload; nulling it for the rest keeps the cached batch small.
    pruned_df = validated_df.withColumn(
        "raw_payload", F.when(F.isnotnull("reject_reason"), F.col("raw_payload"))
    )
    return Stream(
        "dead_letters",
        start_foreach_batch(pruned_df, lake, "dead_letters", route_batch),
        lake.dead_letters,
    )


def _start_layer_sink(
    table: StoredTable, df: DataFrame, lake: Lake, name: str, mode: str = "append"
) -> Stream:
    table.create()
    return Stream(
        name, start_foreach_batch(df, lake, name, table.append, mode=mode), table
    )


def _start_gold_sink(closed_windows_df: DataFrame, lake: Lake, name: str) -> Stream:
    """Upsert closed windows, which a rebuild, backfill or earlier checkpoint may already have written.

    A Parquet upsert rewrites whole date partitions, so a batch is appended instead if all its windows
    are later than the table's latest window, which is looked up at startup and after each rewrite.
    """
    gold = lake.gold

    @lru_cache(maxsize=1)
    def get_latest_window_start(_rewrite_count: int) -> int | None:
        return (
            _get_window_start_bound(gold.snapshot().recent, F.max)
            if gold.exists()
            else None
        )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if isinstance(gold, DeltaTable):
            gold.upsert(batch_df, WINDOW_KEY, batch)
        elif (max_stored_start := get_latest_window_start(gold.rewrites())) is None:
            gold.append(batch_df, batch)
        else:
            with cached(batch_df):
                min_batch_start = _get_window_start_bound(batch_df, F.min)
                if min_batch_start is None or min_batch_start > max_stored_start:
                    gold.append(batch_df, batch)
                else:
                    gold.upsert(batch_df, WINDOW_KEY, batch)

    gold.create()
    return Stream(
        name, start_foreach_batch(closed_windows_df, lake, name, write_batch), gold
    )


def _get_window_start_bound(
    gold_df: DataFrame, agg_func: Callable[[str], Column]
) -> int | None:
    return gold_df.agg(F.unix_micros(agg_func("window_start"))).first()[0]


def _build_gold_windows(readings: DataFrame, lake: Lake) -> DataFrame:
    minute_window = F.window("watermark_time", "1 minute")
    return windows.to_gold(readings, lake.settings.z_threshold, closed_by=minute_window)
