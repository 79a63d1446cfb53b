"""Tests for audit reports on incidents and stored windows, using hand-computed expected rows."""

from gaugelake.jobs.merge import backfill_gold
from gaugelake.operators import quality, windows
from gaugelake.schemas import GOLD, INCIDENTS
from tests.support import at, make_df, group_rows, reading, collect_rows


def test_backfill_upserts_exactly_the_stale_and_missing_windows(spark, lake):
    readings_df = make_df(
        spark,
        [
            reading(at(minute, second), 50 + second)
            for minute in range(6)
            for second in (0, 2)
        ],
    )
    correct_rows = [
        dict(zip(GOLD.names, row))
        for row in sorted(collect_rows(windows.to_gold(readings_df)))
    ]
    stored_rows = [
        correct_rows[0],
        correct_rows[1] | {"alert_severity": "normal"},
        correct_rows[2] | {"is_temp_anomaly": False},
        correct_rows[3] | {"temp_mean": 51.00001},
        correct_rows[4],
        correct_rows[4],
        correct_rows[0] | {"window_start": at(9), "window_end": at(10)},
    ]
    lake.gold.append(make_df(spark, [row.values() for row in stored_rows], GOLD))
    statuses = dict(
        collect_rows(
            quality.reconcile_windows(readings_df, lake.gold.read()),
            "window_start",
            "verdict",
        )
    )
    assert [statuses[start] for start in sorted(statuses)] == [
        "current",
        *["stale"] * 4,
        "missing",
        "unbacked",
    ]

    before = group_rows(collect_rows(lake.gold.read()), lambda row: row[0])
    backfill_gold(readings_df, lake.gold, lake)
    after = group_rows(collect_rows(lake.gold.read()), lambda row: row[0])
    changed_windows = {start for start in after if after[start] != before.get(start)}
    assert changed_windows == {
        start for start, status in statuses.items() if status in ("stale", "missing")
    }
