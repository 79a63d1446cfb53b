"""Tests for window-level and per-reading anomaly rules and alert severities."""

from pyspark.sql import functions as F

from gaugelake.functions.clock import MICROS_PER_HOUR
from gaugelake.functions.rules import severity
from gaugelake.operators import scores, windows
from gaugelake.schemas import ALERTS, BOOLEAN, schema
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    at,
    make_df,
    reading,
    collect_rows,
    window,
)

# (mean, standard deviation, expected anomaly flag at a threshold of 3)
FLAG_CASES = [
    (10.0, 1.0, True),
    (-10.0, 1.0, True),
    (1.0, 5.0, False),
    (3.0, 1.0, False),
    (2.0, 0.0, True),
    (0.0, 0.0, False),
    (1.0, None, False),
    (NAN, 1.0, False),
    (10.0, NAN, False),
    (INF, 1.0, True),
    (INF, INF, False),
]


def test_assigns_severity_for_every_flag_combination(spark):
    pairs = [(temp, vib) for temp in FLAG_CASES for vib in FLAG_CASES]
    window_rows = [
        window(minute, "?", stats=(*temp[:2], *vib[:2]))
        for minute, (temp, vib) in enumerate(pairs)
    ]
    classified_df = windows.classify_windows(make_df(spark, window_rows, ALERTS))
    assert_rows_equal(
        classified_df.select(
            "window_start", "is_temp_anomaly", "is_vibration_anomaly", "alert_severity"
        ),
        [
            (
                at(minute),
                temp[2],
                vib[2],
                ("normal", "warning", "critical")[temp[2] + vib[2]],
            )
            for minute, (temp, vib) in enumerate(pairs)
        ],
    )


def test_severity_treats_null_flag_as_false(spark):
    flags_df = make_df(
        spark,
        [(None, True), (None, False), (None, None)],
        schema(temp=BOOLEAN, vib=BOOLEAN),
    )
    severity_df = flags_df.select(severity(F.col("temp"), F.col("vib")).alias("level"))
    assert collect_rows(severity_df) == [("warning",), ("normal",), ("normal",)]


def test_reflag_applies_custom_threshold(spark):
    alerts_df = make_df(
        spark, [window(0, "critical", stats=(10.0, 1.0, 3.5, 1.0))], ALERTS
    )
    assert collect_rows(
        windows.reflag(alerts_df, 4), "alert_severity", "severity_changed"
    ) == [("warning", True)]


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    readings_df = make_df(
        spark, [reading(at(0), 1), reading(at(1, micros=-1), 3), reading(at(1), 7)]
    )
    columns = ["window_start", "window_end", "reading_count", "temp_mean", "temp_std"]
    expected = [(at(0), at(1), 2, 2.0, 2**0.5), (at(1), at(2), 1, 7.0, None)]
    assert_rows_equal(windows.to_gold(readings_df).select(*columns), expected)
    assert_rows_equal(
        windows.compute_window_statistics(readings_df, MICROS_PER_HOUR).select(
            *columns[:3]
        ),
        [(at(0), at(60), 3)],
    )


def test_constant_signal_has_zero_stddev_across_partitions(spark):
    readings_df = make_df(
        spark, [reading(at(0, second), 0.1, 0.0) for second in range(59)]
    ).repartition(7)
    assert collect_rows(
        windows.to_gold(readings_df), "temp_std", "vib_std", "alert_severity"
    ) == [(0, 0, "warning")]
    assert scores.detect_minute_alerts(readings_df, 0.01).isEmpty()


def test_spike_detection_requires_at_least_eleven_distinct_readings(spark):
    def make_readings_with_spike(device: str, count: int) -> list[tuple]:
        return [
            reading(at(0, second), 50 if second else 150, device=device)
            for second in range(count)
        ]

    readings_df = make_df(
        spark,
        make_readings_with_spike("ten", 10) * 2
        + make_readings_with_spike("eleven", 11) * 2,
    )
    assert_rows_equal(
        scores.detect_minute_alerts(readings_df),
        [("eleven", at(), 10 / 11**0.5, None, "warning")],
    )


def test_rolling_baseline_lookback_is_exactly_one_minute(spark):
    event_times = [at(0, 30), at(0, 30, 1), at(1, 30), at(1, 30, 1), at(1, 30, 2)]
    scored_df = scores.compute_rolling_scores(
        make_df(spark, [reading(event_time) for event_time in event_times])
    )
    assert_rows_equal(
        scored_df.select("event_time", "baseline_count"),
        zip(event_times, [0, 1, 2, 2, 2]),
    )


def test_rolling_baseline_is_unaffected_by_outlier_outside_window(spark):
    constant_rows = [reading(at(0, second), 0.1) for second in range(10, 80, 2)]
    readings_df = make_df(
        spark,
        [
            reading(at(), 1e12),
            *constant_rows,
            reading(at(0, 80), 0.2),
            reading(at(0, 81), 0.1),
        ],
    )
    scored_df = scores.compute_rolling_scores(readings_df).filter(
        F.col("event_time") >= F.lit(at(0, 80))
    )
    assert_rows_equal(
        scored_df.select("event_time", "temp_z"),
        [(at(0, 80), None), (at(0, 81), -(30**-0.5))],
    )
