"""CLI command implementations that operate on a live data lake."""

import inspect
import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.config import LAYERS
from gaugelake.functions.clock import is_on_days
from gaugelake.jobs import compaction, merge, rebuild
from gaugelake.jobs.dashboard import DashboardState, FeedTables, poll_snapshots
from gaugelake.models.catalog import MODELS
from gaugelake.plans.catalog import PLANS
from gaugelake.sources import datasets
from gaugelake.sources.lake import Lake
from gaugelake.sources.tables import DeltaTable
from gaugelake.streaming.catalog import STREAMS
from gaugelake.streaming.groups import StreamGroup
from gaugelake.streaming.progress import ProgressLog

Days = Sequence[date] | None


def utc_day(text: str) -> date:
    """Parse an ISO 8601 date."""
    return date.fromisoformat(text)


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def stream(lake: Lake, names: Sequence[str]) -> None:
    """Run the named streams until they finish, are interrupted, or one of them fails."""
    if {"gold", "fused"} <= set(names):
        raise ValueError(
            "the gold and fused streams both fill the gold table; choose one"
        )
    start_fns = [start_fn for name, start_fn in STREAMS.items() if name in names]
    with ProgressLog(lake) as progress, StreamGroup(start_fns, lake) as streams:
        streams.supervise(progress)


def medallion(lake: Lake) -> None:
    """Run the bronze, silver and gold streams together."""
    stream(lake, LAYERS)


def dashboard(
    lake: Lake, refreshes: int | None = None, output: str | None = None
) -> None:
    """Write the dashboard metrics, device status and timeline on each refresh, and show the metrics."""
    gold = datasets.table(lake.spark, lake, "alert_history")
    feeds = FeedTables(lake.with_settings(board_path=output) if output else lake)
    for snapshot in islice(
        poll_snapshots(gold, lake.settings.dashboard_refresh_seconds), refreshes
    ):
        print(snapshot.state.value)
        if snapshot.state is not DashboardState.NOT_READY:
            feeds.publish(snapshot)
            feeds.tables["figures"].read().show()


def reprocess(lake: Lake) -> None:
    """Rebuild silver and gold from the full bronze table."""
    rebuild.reprocess(_read_bronze(lake), lake)


def reset_gold(lake: Lake) -> None:
    """Truncate gold and archive its checkpoint, so the gold stream reprocesses all of silver."""
    if archived_checkpoint := rebuild.reset_gold(lake):
        print(archived_checkpoint)


def replay(
    lake: Lake, into: str, since: datetime | None = None, offsets: str | None = None
) -> None:
    """Replay bronze from a timestamp or from given offsets into a separate silver table."""
    if since:
        offsets_df = rebuild.get_offsets_for_time(
            datasets.read(lake.spark, lake, "bronze_messages"), F.lit(since)
        )
    else:
        offsets_df = rebuild.offsets_to_dataframe(lake.spark, json.loads(offsets))
    rebuild.replay(_read_bronze(lake), offsets_df, lake, into)


def catch_up(lake: Lake) -> None:
    """Add missing topic messages to bronze, and print the offsets to restart its stream from."""
    print(
        merge.starting_offsets(
            merge.catch_up_bronze(lake.topic.read(), lake.bronze, lake)
        )
    )


def import_bronze(lake: Lake, source: str, source_format: str) -> None:
    """Import another bronze table, and print the starting offsets for the bronze stream."""
    source_df = lake.spark.read.load(source, source_format)
    print(merge.starting_offsets(merge.import_bronze(source_df, lake.bronze, lake)))


def drop_repeats(lake: Lake, days: Days = None) -> None:
    """Deduplicate the readings in silver."""
    merge.deduplicate_readings(lake.silver, days and [day.isoformat() for day in days])


def merge_late(lake: Lake, days: Days = None) -> None:
    """Merge missing late-arriving readings into silver, and list the stale gold windows."""
    bronze_df = _read_bronze(lake).filter(is_on_days("kafka_timestamp", days))
    stale_windows_df = merge.merge_late_readings(bronze_df, lake.silver, lake)
    stale_windows_df.orderBy(F.desc("window_start"), "device_id").show()


def backfill(lake: Lake, days: Days = None) -> None:
    """Recompute gold windows from silver and upsert them."""
    merge.backfill_gold(_silver(lake, days), lake.gold, lake)


def reflag(lake: Lake) -> None:
    """Re-evaluate stored windows against the configured threshold and write them to `gold_reflagged`."""
    reflagged_df = rebuild.reflag(
        datasets.read(lake.spark, lake, "alert_history"), lake
    )
    reflagged_df.groupBy("previous_severity", "alert_severity").count().show()


def redrive(lake: Lake, into_silver: bool = False) -> None:
    """Recover readings from the dead-letter table into `recovered_readings`."""
    recovered_df = merge.redrive_dead_letters(lake)
    if into_silver:
        merge.merge_recovered_readings(recovered_df, lake.silver, lake)


def rollups(lake: Lake, days: Days = None) -> None:
    """Refresh the hourly and daily statistics in `signal_rollups`."""
    rebuild.refresh_rollups(_silver(lake, days), lake)


def publish(lake: Lake, days: Days = None) -> None:
    """Republish silver readings to the topic."""
    lake.topic.publish(_silver(lake, days))


def compact(lake: Lake, layer: str, target_bytes: int, days: Days = None) -> None:
    """Compact a table's small files, and print the superseded directories that can be archived."""
    table = getattr(lake, layer)
    partitions = days and [day.isoformat() for day in days]
    if isinstance(table, DeltaTable):
        table.optimize(partitions)
    else:
        compaction.compact(table, target_bytes, partitions)
        print(*table.superseded(), sep="\n")


def train(lake: Lake, model: str, days: Days = None) -> None:
    """Train a model on silver, save it with its metrics, and show sample predictions."""
    MODELS[model].train(_silver(lake, days), lake).show()


def score(lake: Lake, model: str, days: Days = None, output: str | None = None) -> None:
    """Score silver with a saved model, without retraining it."""
    _write_or_show(MODELS[model].apply(_silver(lake, days), lake), output)


def query(
    lake: Lake, plan: str, data_dir: str | None = None, output: str | None = None
) -> None:
    """Run a read-only plan against the live tables or a directory of exported tables."""
    parameters = inspect.signature(PLANS[plan]).parameters
    settings = {
        name: value
        for name, value in asdict(lake.settings).items()
        if name in parameters
    }
    _write_or_show(PLANS[plan](lake.spark, data_dir or lake, **settings), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def _read_bronze(lake: Lake) -> DataFrame:
    return datasets.read_for_json(lake.spark, lake, "bronze_messages")


def _silver(lake: Lake, days: Days = None) -> DataFrame:
    return datasets.read(lake.spark, lake, "sensor_readings").filter(
        is_on_days("event_time", days)
    )
