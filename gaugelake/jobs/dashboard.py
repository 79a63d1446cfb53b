"""Alert dashboard refresh: take one snapshot of gold and compute the feeds from it."""

import time
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.operators import board
from gaugelake.sources.lake import Lake, StoredTable
from gaugelake.sources.tables import Table
from gaugelake.sources.workspace import materialize

FEED_NAMES = ("figures", "status", "timeline")


class DashboardState(Enum):
    """Whether the dashboard has data to display."""

    NOT_READY = "the gold table is not ready yet"
    NO_DATA = "no data yet"
    READY = "ready"


@dataclass(frozen=True)
class DashboardSnapshot:
    """Feeds computed from the same data files, so they stay consistent under concurrent writes."""

    state: DashboardState
    figures: DataFrame
    status: DataFrame
    timeline: DataFrame


class FeedTables:
    """The `figures`, `status` and `timeline` tables in the lake's board directory, for any front end."""

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self.tables: dict[str, StoredTable] = {}

    def publish(self, snapshot: DashboardSnapshot) -> None:
        """Overwrite each table with the corresponding feed from `snapshot`."""
        for name in FEED_NAMES:
            feed_df = getattr(snapshot, name)
            path = f"{self._lake.settings.path('board')}/{name}"
            table = self.tables.setdefault(
                name, self._lake.table_at(path, feed_df.schema)
            )
            table.overwrite(feed_df)
            table.remove_own_outdated()

    def read(self) -> DataFrame:
        """Return the union of all published feeds, with each row's `feed` name and `window_end`."""
        figures, status, timeline = (
            self.tables[name].read().withColumn("feed", F.lit(name))
            for name in FEED_NAMES
        )
        figures = figures.withColumnRenamed("latest_window_end", "window_end")
        status = status.withColumn(
            "window_end", figures.agg(F.max("window_end")).scalar()
        )
        leading_cols = ["feed", "window_end", "device_id", "alert_severity"]
        combined = status.unionByName(timeline, allowMissingColumns=True)
        combined = combined.unionByName(figures, allowMissingColumns=True)
        return combined.select(
            *leading_cols,
            *(name for name in combined.columns if name not in leading_cols),
        )


def load_snapshot(gold: Table) -> DashboardSnapshot:
    """Load the current dashboard snapshot. A missing table gives `NOT_READY` instead of raising."""
    is_ready = gold.exists()
    snapshot = gold.snapshot()
    # Find the latest window only once, without a full history scan if the table is partitioned by day.
    latest = materialize(board.filter_latest_window(snapshot.recent))
    if not is_ready:
        state = DashboardState.NOT_READY
    else:
        state = DashboardState.NO_DATA if latest.isEmpty() else DashboardState.READY
    return DashboardSnapshot(
        state,
        figures=board.compute_headline_metrics(latest),
        status=board.get_device_status(latest),
        timeline=board.build_alert_timeline(snapshot.rows),
    )


def poll_snapshots(
    gold: Table, refresh_seconds: float = 15.0
) -> Iterator[DashboardSnapshot]:
    """Yield a new snapshot immediately and then after each refresh interval, indefinitely."""
    while True:
        yield load_snapshot(gold)
        time.sleep(refresh_seconds)
