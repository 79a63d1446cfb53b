"""Tests for jobs that repair, rebuild, compact and serve tables. The malformed payloads are synthetic."""

import json
import shutil
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugelake.jobs import compaction, dashboard, merge, rebuild
from gaugelake.operators import delivery, messages, windows
from gaugelake.plans import maintenance
from gaugelake.schemas import BRONZE, GOLD, SILVER, TOPIC
from gaugelake.sources import datasets
from gaugelake.sources.tables import create_empty_df
from gaugelake.sources.topic import iter_producer_batches
from tests.awkward import DAY
from tests.support import (
    assert_rows_equal,
    at,
    encoded,
    make_df,
    group_rows,
    make_message,
    make_payload,
    reading,
    collect_rows,
)

READINGS = [
    reading(at(minute, second), 50 + second)
    for minute in (0, 1, DAY)
    for second in (0, 30)
]
MESSAGES = [
    make_message(make_payload(row), offset, row[1])
    for offset, row in enumerate(READINGS)
]


def test_reprocess_is_idempotent(spark, lake):
    lake.silver.append(make_df(spark, [reading(at(9 * DAY))]))
    for _ in range(2):
        rebuild.reprocess(
            make_df(spark, MESSAGES * 2, BRONZE), lake.with_settings(z_threshold=3.5)
        )
        assert_rows_equal(lake.silver.read(), READINGS)
        assert_rows_equal(
            lake.gold.read(),
            collect_rows(windows.to_gold(make_df(spark, READINGS), 3.5)),
        )


def test_replay_records_starting_offsets_without_modifying_live_tables(spark, lake):
    bronze_df = make_df(
        spark,
        [*MESSAGES, make_message(make_payload(reading(at(5))), 9, partition=1)],
        BRONZE,
    )
    replayed_df = rebuild.replay(
        bronze_df, rebuild.offsets_to_dataframe(spark, {"readings": {"0": 4}}), lake
    )
    assert_rows_equal(
        replayed_df, [(*READINGS[offset], "readings", 0, offset) for offset in (4, 5)]
    )
    assert_rows_equal(
        lake.table("replay_offsets", rebuild.OFFSETS).read(), [("readings", 0, 4)]
    )
    assert not lake.silver.exists() and not lake.gold.exists()


def test_bronze_catch_up_recovers_from_crash(spark, lake, crash_after_commit):
    lake.bronze.append(make_df(spark, [MESSAGES[0], MESSAGES[2]], BRONZE))
    conflicting_message = make_message("changed", 2)
    topic_df = make_df(
        spark, map(encoded, [MESSAGES[1], conflicting_message, *MESSAGES[3:]]), TOPIC
    )

    crash_after_commit("bronze")
    with pytest.raises(OSError):
        merge.catch_up_bronze(topic_df, lake.bronze, lake)
    offsets_df = merge.catch_up_bronze(topic_df, lake.bronze, lake)
    assert_rows_equal(lake.bronze.read(), MESSAGES)
    assert json.loads(merge.starting_offsets(offsets_df)) == {"readings": {"0": 6}}


def test_bronze_import_is_idempotent(spark, lake):
    lake.bronze.append(make_df(spark, MESSAGES[:3] * 2, BRONZE))
    column_mapping = {"kafka_partition": "partition", "kafka_offset": "offset"}
    source_df = make_df(spark, MESSAGES[2:] * 2, BRONZE).withColumnsRenamed(
        column_mapping
    )
    for _ in range(2):
        assert_rows_equal(
            merge.import_bronze(source_df, lake.bronze, lake), [("readings", 0, 6)]
        )
        assert_rows_equal(lake.bronze.read(), MESSAGES[:3] + MESSAGES)


@pytest.mark.parametrize("crash_at", ["stale_windows", "silver"])
def test_late_readings_merge_recovers_from_crash(
    spark, lake, crash_after_commit, crash_at
):
    existing_row = reading(at(0), 99)
    lake.silver.append(make_df(spark, [existing_row, *READINGS[1:3]]))
    bronze_df = make_df(spark, MESSAGES, BRONZE)

    crash_after_commit(crash_at)
    with pytest.raises(OSError):
        merge.merge_late_readings(bronze_df, lake.silver, lake)
    stale_windows_df = merge.merge_late_readings(bronze_df, lake.silver, lake)
    assert_rows_equal(lake.silver.read(), [existing_row, *READINGS[1:]])
    assert_rows_equal(stale_windows_df, [("a", at(1)), ("a", at(DAY))])

    merge.backfill_gold(lake.silver.read(["2024-03-04"]), lake.gold, lake)
    assert_rows_equal(
        merge.merge_late_readings(bronze_df, lake.silver, lake), [("a", at(DAY))]
    )


def test_backfill_is_atomic_and_idempotent(spark, lake):
    stale_gold_df = windows.to_gold(
        make_df(spark, [reading(at(0), 1), reading(at(7)), reading(at(-DAY))])
    )
    lake.gold.append(stale_gold_df.union(stale_gold_df))
    unaffected_folders = lake.gold.folders()["2024-03-03"]
    unaffected_rows = [
        row for row in collect_rows(stale_gold_df) if row[0] != at(0)
    ] * 2

    for expected_rewrites in (1, 2):
        merge.backfill_gold(make_df(spark, READINGS * 2), lake.gold, lake)
        assert lake.gold.rewrites() == expected_rewrites
        assert_rows_equal(
            lake.gold.read(),
            unaffected_rows + collect_rows(windows.to_gold(make_df(spark, READINGS))),
        )
    assert lake.gold.folders()["2024-03-03"] == unaffected_folders


def test_redrive_recovers_from_crash_and_retains_unrecoverable_messages(
    spark, lake, crash_after_commit
):
    dead_letters = [
        make_message(f"[{make_payload(READINGS[0])}, {make_payload(READINGS[1])}]", 0),
        make_message("link lost", 1),
    ]
    lake.dead_letters.append(
        messages.with_reject_reason(make_df(spark, dead_letters * 2, BRONZE))
    )

    crash_after_commit("recovered_readings")
    with pytest.raises(OSError):
        merge.redrive_dead_letters(lake)
    recovered_df = merge.redrive_dead_letters(lake)
    assert_rows_equal(recovered_df.select(*SILVER.names), READINGS[:2])
    assert_rows_equal(
        lake.dead_letters.read(), [(*dead_letters[1], "malformed_json")] * 2
    )

    lake.silver.append(make_df(spark, READINGS[:1]))
    merge.merge_recovered_readings(recovered_df.union(recovered_df), lake.silver, lake)
    assert_rows_equal(lake.silver.read(), READINGS[:2])


def test_rollup_refresh_overwrites_only_affected_days(spark, lake):
    rebuild.refresh_rollups(make_df(spark, READINGS), lake)
    rollups_df = rebuild.refresh_rollups(
        make_df(spark, [reading(at(DAY + 90), 7)]), lake
    )
    temperature_df = rollups_df.filter("signal = 'temperature_c'")
    assert_rows_equal(
        temperature_df.select("grain", "period_start", "mean_value"),
        [
            ("hour", at(0), 65.0),
            ("day", at(0), 65.0),
            ("hour", at(DAY + 60), 7.0),
            ("day", at(DAY), 7.0),
        ],
    )


@pytest.fixture
def fragmented(awkward_table, lake):
    for _ in range(2):
        lake.silver.append(awkward_table("sensor_readings").repartition(5))
    return lake.silver


def test_compaction_merges_files_and_preserves_rows(fragmented):
    rows = collect_rows(fragmented.read())
    summary = collect_rows(compaction.compact_silver(fragmented))

    assert_rows_equal(fragmented.read(), rows)
    expected = []
    for key, group in group_rows(rows, lambda row: (row[1].date(), row[0])).items():
        event_times = [row[1] for row in group]
        labels = [row[5] for row in group]
        expected.append(
            (*key, len(group), min(event_times), max(event_times), labels.count(True))
        )
    assert_rows_equal([row[:6] for row in summary], expected)
    assert all(
        files_before > files_after == 1 for *_, files_before, files_after in summary
    )

    for (folder,) in fragmented.folders().values():
        event_times = collect_rows(pq.read_table(folder), "event_time")
        assert event_times == sorted(event_times)

    compaction.compact(fragmented)
    assert fragmented.rewrites() == 1


def test_compaction_respects_target_file_size(fragmented):
    largest_partition = max(
        compaction.get_file_layout(fragmented).items(), key=lambda item: item[1].bytes
    )
    compaction.compact(fragmented, target_bytes=largest_partition[1].bytes // 3 + 1)
    assert compaction.get_file_layout(fragmented)[largest_partition[0]].files == 3
    times_per_file = sorted(
        collect_rows(pq.read_table(file), "event_time")
        for file in fragmented.read([largest_partition[0]]).inputFiles()
    )
    assert all(earlier[-1] <= later[0] for earlier, later in pairwise(times_per_file))


@pytest.mark.parametrize("files", [1, 2])
def test_compaction_sorts_large_files_in_bounded_partitions(
    fragmented, monkeypatch, files
):
    rows = collect_rows(fragmented.read())
    partition_sizes = []
    original_stage = fragmented._stage
    day, layout = max(
        compaction.get_file_layout(fragmented).items(), key=lambda item: item[1].bytes
    )
    task_rows = fragmented.read([day]).count() // 8

    def stage_spy(df, **options):
        partition_sizes.extend(
            count
            for _, count in collect_rows(df.groupBy(F.spark_partition_id()).count())
        )
        return original_stage(df, **options)

    monkeypatch.setattr(fragmented, "_stage", stage_spy)
    compaction.compact(fragmented, layout.bytes // files + 1, task_rows=task_rows)

    assert max(partition_sizes) <= 2 * task_rows
    assert_rows_equal(fragmented.read(), rows)
    times_per_file = sorted(
        collect_rows(pq.read_table(file), "event_time")
        for file in fragmented.read([day]).inputFiles()
    )
    event_times = [
        event_time for file_times in times_per_file for event_time in file_times
    ]
    assert len(times_per_file) == files and event_times == sorted(event_times)


def test_compaction_rewrites_only_requested_days(fragmented):
    folders_before = fragmented.folders()
    compaction.compact(fragmented, days=["2024-03-05", "2031-01-01"])
    assert [
        day
        for day, folders in fragmented.folders().items()
        if folders != folders_before[day]
    ] == ["2024-03-05"]


def test_compaction_preserves_concurrent_appends(spark, fragmented, monkeypatch):
    rows = collect_rows(fragmented.read())
    appended_row = reading(at(1), device="newcomer")
    original_verify = compaction.verify_same_rows

    def append_and_verify(old_df, new_df):
        fragmented.append(make_df(spark, [appended_row]))
        original_verify(old_df, new_df)

    monkeypatch.setattr(compaction, "verify_same_rows", append_and_verify)
    compaction.compact(fragmented)
    assert_rows_equal(fragmented.read(), [*rows, appended_row])
    assert compaction.get_file_layout(fragmented)["2024-03-04"].files == 2


@pytest.mark.parametrize("fault", ["lost", "altered"])
def test_rewrite_is_not_committed_when_row_verification_fails(fragmented, fault):
    folders_before = fragmented.folders()

    def corrupt_rows(df):
        return (
            df.distinct()
            if fault == "lost"
            else df.withColumn("pressure_psi", F.lit(0.0))
        )

    with pytest.raises(compaction.RowsChangedError):
        fragmented.rewrite(
            list(folders_before), corrupt_rows, compaction.verify_same_rows
        )
    assert fragmented.folders() == folders_before


def test_dashboard_waits_for_gold_and_reads_consistent_snapshot(spark, lake):
    snapshots = dashboard.poll_snapshots(lake.gold, refresh_seconds=0)
    not_ready = next(snapshots)
    lake.gold.append(create_empty_df(spark, GOLD))
    no_data = next(snapshots)
    lake.gold.append(windows.to_gold(make_df(spark, READINGS[:4])))
    ready = next(snapshots)
    lake.gold.append(windows.to_gold(make_df(spark, READINGS[4:])))

    assert [snapshot.state for snapshot in (not_ready, no_data, ready)] == list(
        dashboard.DashboardState
    )
    assert (
        collect_rows(not_ready.figures)
        == collect_rows(no_data.figures)
        == [(None, 0, 0, 0, False)]
    )
    assert collect_rows(ready.figures) == [(at(2), 1, 1, 0, True)]
    assert collect_rows(ready.status) == [("a", 65.0, 1.0, "critical", 1, 1)]
    assert_rows_equal(
        ready.timeline, [(at(minute), "a", "critical", "red") for minute in (1, 2)]
    )


def test_dashboard_scans_only_latest_non_empty_partition(spark, lake):
    lake.gold.append(windows.to_gold(make_df(spark, [*READINGS, reading(at(2 * DAY))])))
    lake.gold.rewrite(["2024-03-06"], lambda df: df.limit(0))
    assert all(
        "day=2024-03-05" in file for file in lake.gold.snapshot().recent.inputFiles()
    )
    assert collect_rows(
        dashboard.load_snapshot(lake.gold).figures, "latest_window_end"
    ) == [(at(DAY + 1),)]


def test_dashboard_accepts_window_struct_and_rejects_missing_bounds(
    spark, lake, tmp_path
):
    def write_and_load_snapshot(name: str, df) -> dashboard.DashboardSnapshot:
        df.drop("window_start", "window_end").write.parquet(str(tmp_path / name))
        return dashboard.load_snapshot(
            datasets.table(
                spark,
                lake.with_settings(gold_path=str(tmp_path / name)),
                "alert_history",
            )
        )

    flat_df = windows.to_gold(make_df(spark, READINGS[:2]))
    nested_df = flat_df.withColumn(
        "window", F.expr("named_struct('start', window_start, 'end', window_end)")
    )
    assert collect_rows(write_and_load_snapshot("nested", nested_df).figures) == [
        (at(1), 1, 1, 0, True)
    ]
    with pytest.raises(ValueError, match="window_end"):
        write_and_load_snapshot("unbounded", flat_df)


def test_producer_serializes_hot_key_in_parallel_and_preserves_order(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    readings = [
        reading(at(0, second * 7 % 400), device="busy" if second % 10 else "calm")
        for second in range(400)
    ]
    batches = list(iter_producer_batches(make_df(session, readings), turn_rows=100))

    assert len(batches) == 4 and len(batches[0].inputFiles()) > 2
    records = [
        (key, json.loads(value)["event_time"])
        for batch in batches
        for key, value in collect_rows(batch)
    ]
    assert len(set(records)) == 400
    assert all(
        group == sorted(group)
        for group in group_rows(records, lambda record: record[0]).values()
    )


@pytest.mark.parametrize("kind", ["fleet", "awkward", "empty"])
def test_published_readings_round_trip(spark, data_dirs, kind):
    published_rows = collect_rows(
        maintenance.publish_keyed_json(spark, data_dirs[kind])
    )
    assert_rows_equal(
        datasets.read(spark, data_dirs[kind], "sensor_readings"),
        [row[3:] for row in published_rows],
    )
    for key, group in group_rows(published_rows, lambda row: row[0]).items():
        assert {(row[3], json.loads(row[1])["device_id"]) for row in group} == {
            (key, key)
        }
        assert len({row[2] for row in group}) == 1 and 0 <= group[0][2] < 6


def test_publish_preserves_order_without_offset_gaps(awkward_table, lake):
    readings_df = awkward_table("sensor_readings")
    is_before_cutoff = F.col("event_time") < F.lit(at(DAY))
    for batch_df in (
        readings_df.filter(is_before_cutoff),
        readings_df.filter(~is_before_cutoff),
    ):
        lake.topic.publish(batch_df)

    bronze_df = messages.to_bronze(lake.topic.read())
    assert (
        bronze_df.select("kafka_partition", "kafka_offset").distinct().count()
        == readings_df.count()
    )
    assert delivery.offset_gaps(bronze_df).isEmpty()
    audit_rows = collect_rows(
        delivery.device_order(bronze_df),
        "partitions_used",
        "key_mismatches",
        "out_of_order",
    )
    assert set(audit_rows) == {(1, 0, 0)}
