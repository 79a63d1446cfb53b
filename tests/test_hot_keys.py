"""Tests that skew-handling code paths produce the same results as the regular ones.

Row limits are set low so that small inputs contain both skewed and non-skewed keys.
"""

import random
import statistics
import uuid
from collections.abc import Callable, Iterator
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from gaugelake.jobs import merge
from gaugelake.operators import delivery, drift, health, skew, storms, timeliness
from gaugelake.operators.components import connected_components
from gaugelake.operators.medians import compute_exact_medians, compute_minute_medians
from gaugelake.plans import alerts_sql, audits_sql, signals_sql
from gaugelake.schemas import (
    ALERTS,
    DEVICES,
    DOUBLE,
    LONG,
    READING_KEY,
    SIGNALS,
    STRING,
    schema,
)
from tests.support import (
    assert_rows_equal,
    at,
    get_executed_plan,
    make_df,
    group_rows,
    reading,
    collect_rows,
    run_sql,
    window,
)

VALUES = schema(key=STRING, order=LONG, value=DOUBLE)
EDGES = schema(part=STRING, node=STRING, other=STRING)


@pytest.fixture(scope="module")
def values() -> list[tuple]:
    rng = random.Random(5)
    group_sizes = {"hot": 400, "odd": 101, "even": 6, "lone": 1}
    return [
        (key, rng.randrange(-90, 90), float(rng.randrange(-20, 60)))
        for key, size in group_sizes.items()
        for _ in range(size)
    ]


@pytest.fixture
def small_tasks(spark, awkward_table, monkeypatch) -> int:
    """Set and return a per-task row limit at which the edge-case readings need four tasks per core."""
    limit = awkward_table("sensor_readings").count() // (
        4 * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr("gaugelake.operators.readings.TASK_ROWS", limit)
    return limit


@pytest.fixture
def reading_shuffles(spark, small_tasks, monkeypatch) -> list[float]:
    """Record the average rows per partition for every repartition by the reading key."""
    df_class = type(spark.range(0))
    avg_partition_sizes = []
    original_repartition = df_class.repartition

    def repartition_spy(df, num_partitions, *keys):
        if keys == tuple(READING_KEY):
            avg_partition_sizes.append(df.count() / num_partitions)
        return original_repartition(df, num_partitions, *keys)

    monkeypatch.setattr(df_class, "repartition", repartition_spy)
    return avg_partition_sizes


@pytest.fixture
def narrow_session(spark):
    """Return a session where any shuffle without an explicit partition count produces one partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.fixture
def busiest_task(spark) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the maximum shuffle records read by any task in the test."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    jvm_sc = sc._jsc.sc()

    def iter_shuffle_read_counts() -> Iterator[int]:
        jvm_sc.listenerBus().waitUntilEmpty()
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(job_tag):
            for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
                tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
                for i in range(tasks.size()):
                    yield tasks.apply(
                        i
                    ).taskMetrics().get().shuffleReadMetrics().recordsRead()

    sc.addJobTag(job_tag)
    yield lambda: max(iter_shuffle_read_counts())
    sc.removeJobTag(job_tag)


def make_single_site_tables(spark, alert_minutes: dict[str, set[int]]) -> tuple:
    """Build the gold and device DataFrames for a single site from each device's alert minutes."""
    gold_df = make_df(
        spark,
        [
            window(minute, "warning", device)
            for device in alert_minutes
            for minute in alert_minutes[device]
        ],
        ALERTS,
    )
    return gold_df, make_df(
        spark,
        [(device, "mill", None, None, None, None) for device in alert_minutes],
        DEVICES,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_lookup_matches_regular_join(spark, values, how, max_bytes):
    names = {"hot": "H", "even": "E", "absent": "A"}
    lookup_df = make_df(spark, names.items(), schema(key=STRING, name=STRING))
    joined_df = skew.look_up(
        make_df(spark, values, VALUES).repartition(8),
        lookup_df,
        ["key"],
        how,
        max_bytes,
        50,
    )
    assert_rows_equal(
        joined_df,
        [
            (*row, names.get(row[0]))
            for row in values
            if row[0] in names or how == "left"
        ],
    )


@pytest.mark.parametrize("counted_in", [None, "rows"])
def test_non_broadcast_lookup_spreads_duplicate_rows_across_partitions(
    spark, counted_in
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    duplicates_df = session.range(0, 8000, 1, 8).select(F.lit("hot").alias("key"))
    lookup_df = make_df(session, [("hot", 8000)], schema(key=STRING, rows=LONG))

    joined_df = skew.look_up(
        duplicates_df,
        lookup_df,
        ["key"],
        max_bytes=0,
        task_rows=1000,
        counted_in=counted_in,
    )
    partition_sizes = [
        count
        for _, count in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 2000


def test_non_broadcast_lookup_supports_streaming_input(spark, values, lake):
    source_table = lake.table("inbox", VALUES)
    source_table.append(make_df(spark, values, VALUES))
    lookup_df = make_df(spark, [("hot", "H")], schema(key=STRING, name=STRING))
    joined_df = skew.look_up(
        source_table.read_stream(), lookup_df, ["key"], max_bytes=0
    )
    query = (
        joined_df.writeStream.format("memory")
        .queryName("looked_up")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert_rows_equal(
        spark.table("looked_up"), [(*row, "H") for row in values if row[0] == "hot"]
    )


def test_broadcasts_only_within_size_limit(spark):
    text_df = make_df(spark, [("x" * 1000,), (None,)], schema(text=STRING))
    assert skew.is_broadcastable(text_df, 1100) and not skew.is_broadcastable(
        text_df, 1000
    )
    assert "Broadcast" in get_executed_plan(
        spark.range(3).join(skew.broadcast_if_small(spark.range(2)), "id")
    )


def test_running_max_and_row_number_continue_across_blocks(spark, values):
    df = make_df(spark, values, VALUES).withColumnRenamed("order", "step")
    running_max_df = skew.with_running_max(
        df, ["key"], F.col("step"), 7, high=F.col("value")
    )
    expected = [
        (
            *row,
            max(
                value for key, step, value in values if key == row[0] and step <= row[1]
            ),
        )
        for row in values
    ]
    assert_rows_equal(running_max_df, expected)

    numbered_rows = collect_rows(
        skew.with_row_number(df, ["key"], "step").orderBy("step", "place")
    )
    for key, group in group_rows(numbered_rows, lambda row: row[0]).items():
        assert [row[-1] for row in group] == list(range(len(group))), key


def test_row_numbering_spreads_duplicate_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    step = F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(4001).alias("step")
    df = session.range(0, 8000, 1, 16).select(F.lit("hot").alias("key"), step)
    numbered_df = skew.with_row_number(df, ["key"], "step").withColumn(
        "task", F.spark_partition_id()
    )
    numbered_rows = sorted(collect_rows(numbered_df, "step", "place", "task"))
    assert [row_number for _, row_number, _ in numbered_rows] == list(range(8000))
    assert max(map(len, group_rows(numbered_rows, lambda row: row[2]).values())) <= 3000


@pytest.mark.parametrize("task_rows", [0, 100, skew.TASK_ROWS])
def test_medians_are_exact(spark, values, task_rows):
    df = make_df(spark, values, VALUES)
    skewed_keys = skew.find_skewed_keys(df, ["key"], task_rows)
    expected = []
    for key, group in group_rows(values, lambda row: row[0]).items():
        median = statistics.median(row[2] for row in group)
        expected.append(
            (key, median, statistics.median(abs(row[2] - median) for row in group))
        )
    assert (skewed_keys is None) == (task_rows == skew.TASK_ROWS)
    assert_rows_equal(
        compute_exact_medians(df, ["key"], ["value"], skewed_keys, with_mad=True),
        expected,
    )


def test_skew_handling_does_not_change_minute_medians(awkward_table):
    readings_df = awkward_table("sensor_readings")
    assert_rows_equal(
        compute_minute_medians(readings_df, *SIGNALS, task_rows=20),
        collect_rows(compute_minute_medians(readings_df, *SIGNALS)),
    )


@pytest.mark.parametrize(
    ("operator", "table", "limit", "sql"),
    [
        (
            health.robust_outliers,
            "sensor_readings",
            {"task_rows": 200},
            signals_sql.ROBUST_OUTLIERS,
        ),
        (
            drift.daily_drift,
            "sensor_readings",
            {"task_rows": 400},
            signals_sql.BASELINE_DRIFT,
        ),
        (
            timeliness.clock_skew,
            "bronze_messages",
            {"task_rows": 200},
            audits_sql.DEVICE_CLOCK_SKEW,
        ),
        (
            delivery.offset_gaps,
            "bronze_messages",
            {"block": 4},
            audits_sql.OFFSET_GAP_AUDIT,
        ),
        (
            delivery.device_order,
            "bronze_messages",
            {"block": 4},
            audits_sql.DEVICE_ORDER_AUDIT,
        ),
    ],
    ids=["outliers", "drift", "clocks", "gaps", "order"],
)
def test_operators_match_reference_sql_with_small_limits(
    data_dirs, awkward_table, operator, table, limit, sql
):
    assert_rows_equal(
        operator(awkward_table(table), **limit),
        collect_rows(run_sql(sql, data_dirs["awkward"])),
    )


def test_deduplication_bounds_partition_size(spark, lake, small_tasks):
    hot_key_rows = [reading(at(), device="flood")] * 3 * small_tasks
    sparse_rows = [
        reading(at(0, 10 * step), device=device)
        for step in range(2000)
        for device in ("a", None)
    ]
    lake.silver.append(make_df(spark, [*hot_key_rows, *sparse_rows, *sparse_rows]))
    merge.deduplicate_readings(lake.silver)

    assert_rows_equal(lake.silver.read(), [hot_key_rows[0], *sparse_rows])
    rows_per_file = collect_rows(
        lake.silver.read().groupBy("_metadata.file_path").count(), "count"
    )
    assert max(rows_per_file)[0] <= 2 * small_tasks


def test_drift_deduplicates_in_bounded_partitions(
    data_dirs, awkward_table, small_tasks, reading_shuffles
):
    drift_df = drift.daily_drift(awkward_table("sensor_readings"))
    assert_rows_equal(
        drift_df,
        collect_rows(run_sql(signals_sql.BASELINE_DRIFT, data_dirs["awkward"])),
    )
    assert 0 < max(reading_shuffles) <= small_tasks


def test_outlier_detection_deduplicates_in_bounded_partitions(
    data_dirs, awkward_table, small_tasks, reading_shuffles
):
    outliers_df = health.robust_outliers(
        awkward_table("sensor_readings"), task_rows=200
    )
    assert_rows_equal(
        outliers_df,
        collect_rows(run_sql(signals_sql.ROBUST_OUTLIERS, data_dirs["awkward"])),
    )
    assert 0 < max(reading_shuffles) <= small_tasks


@pytest.mark.parametrize("devices", [1, 400], ids=["crowded", "ordinary"])
def test_outlier_detection_bounds_shuffle_reads_per_task(
    spark, narrow_session, busiest_task, monkeypatch, devices
):
    task_rows = 2000 // max(20, 2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr("gaugelake.operators.readings.TASK_ROWS", task_rows)
    rng = random.Random(8)
    rows = [
        reading(
            at(seconds=5 * step),
            level + rng.random(),
            level + rng.random(),
            device=f"d{device}",
        )
        for device in range(devices)
        for step, level in enumerate([0, 0, 0, 100, 200] * (400 // devices))
    ]
    expected = []
    for device_rows in group_rows(rows, lambda row: row[0]).values():
        for col_index, signal in enumerate(SIGNALS, 2):
            median = statistics.median(row[col_index] for row in device_rows)
            mad = statistics.median(abs(row[col_index] - median) for row in device_rows)
            for row in device_rows:
                if mad and abs(score := (row[col_index] - median) / (1.4826 * mad)) > 3:
                    expected.append(
                        (*row[:2], signal, row[col_index], median, mad, score)
                    )

    readings_df = make_df(narrow_session, sorted(rows + rows[::7]))
    assert_rows_equal(
        health.robust_outliers(readings_df, task_rows=task_rows), expected
    )
    assert busiest_task() < len(expected) / 2


def test_minute_medians_use_bounded_partitions(narrow_session):
    rows = [reading(at(minute), minute) for minute in range(2000)]
    medians_df = compute_minute_medians(
        make_df(narrow_session, rows), "temperature_c", task_rows=100
    )
    assert_rows_equal(
        medians_df,
        [(event_time, device, value) for device, event_time, value, *_ in rows],
    )
    partition_sizes = collect_rows(
        medians_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes)[0] <= 200


def test_storm_detection_matches_reference_sql_with_small_limits(
    data_dirs, awkward_table
):
    gold_df = awkward_table("alert_history")
    devices_df = awkward_table("devices")
    expected_pairs, expected_groups = (
        collect_rows(run_sql(sql, data_dirs["awkward"]))
        for sql in (alerts_sql.CO_ALERTING_PAIRS, alerts_sql.ALERT_STORM_GROUPS)
    )
    assert_rows_equal(
        storms.find_co_alerting_pairs(gold_df, devices_df, tile=2), expected_pairs
    )
    assert_rows_equal(
        storms.find_storm_groups(gold_df, devices_df, task_rows=1), expected_groups
    )


@pytest.mark.parametrize("min_shared", [1, 2, 4])
@pytest.mark.parametrize("calm_minutes", [20, 2 * storms.STORM_MINUTES])
def test_co_alerting_pairs_match_brute_force_with_skewed_minutes(
    spark, min_shared, calm_minutes
):
    rng = random.Random(min_shared)
    alert_rates = [1.0, 1.0, 0.6, 0.6, *[0.12] * calm_minutes]
    alert_minutes = {
        f"d{i:02}": {
            minute for minute, rate in enumerate(alert_rates) if rng.random() < rate
        }
        for i in range(30)
    }
    expected = [
        (
            a,
            b,
            "mill",
            len(shared_minutes),
            len(shared_minutes) / len(alert_minutes[a] | alert_minutes[b]),
        )
        for a, b in combinations(alert_minutes, 2)
        if len(shared_minutes := alert_minutes[a] & alert_minutes[b]) >= min_shared
    ]
    assert_rows_equal(
        storms.find_co_alerting_pairs(
            *make_single_site_tables(spark, alert_minutes), min_shared, tile=7
        ),
        expected,
    )


@pytest.mark.parametrize("share", [0.08, 0.12, 0.4])
def test_storm_groups_match_brute_force_connected_components(spark, share):
    rng = random.Random(4)
    alert_minutes = {
        f"d{i:02}": {minute for minute in range(60) if rng.random() < share}
        for i in range(50)
    }
    groups = {device: {device} for device in alert_minutes}
    for a, b in combinations(alert_minutes, 2):
        if len(alert_minutes[a] & alert_minutes[b]) >= 3:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    expected = [
        (device, min(group), len(group), "mill")
        for device, group in groups.items()
        if len(group) > 1
    ]
    assert_rows_equal(
        storms.find_storm_groups(*make_single_site_tables(spark, alert_minutes)),
        expected,
    )


def test_large_overlapping_storm_groups_avoid_pairwise_device_join(spark, monkeypatch):
    alert_minutes = {f"a{i:03}": {0, 1, 2, 10, 11, 12} for i in range(100)}
    alert_minutes |= {f"b{i:03}": {5, 6, 7, 10 + i % 3} for i in range(100)}
    join_input_counts = []
    original_sharing_pairs = storms._sharing_pairs
    monkeypatch.setattr(
        storms,
        "_sharing_pairs",
        lambda df, *args: join_input_counts.append(df.count())
        or original_sharing_pairs(df, *args),
    )
    assert_rows_equal(
        storms.find_storm_groups(*make_single_site_tables(spark, alert_minutes)),
        [(device, f"{device[0]}000", 100, "mill") for device in alert_minutes],
    )
    assert join_input_counts[0] <= 3


@pytest.mark.parametrize("task_rows", [3, skew.TASK_ROWS])
def test_connected_components_handles_long_chains(spark, task_rows):
    nodes = [f"n{i:02}" for i in range(40)]
    random.Random(1).shuffle(nodes)
    chains = {"mill": [nodes[:30], nodes[30:]], "yard": [["y", "x"]]}
    edges = [
        (site, *pair)
        for site in chains
        for chain in chains[site]
        for pair in zip(chain, chain[1:])
    ]
    expected = [
        (site, node, min(chain))
        for site in chains
        for chain in chains[site]
        for node in chain
    ]
    assert_rows_equal(
        connected_components(
            make_df(spark, [*edges, ("yard", "z", "z")], EDGES), task_rows
        ),
        expected,
    )
