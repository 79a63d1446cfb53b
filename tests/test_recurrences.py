"""Check iterative computations against pure-Python reference implementations."""

import statistics
from collections.abc import Iterator

import pytest

from gaugelake.operators import clipping, levels
from gaugelake.plans import signals
from gaugelake.schemas import SIGNALS
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    group_rows,
    truncate_to_minute,
    reading,
    read_usable_rows,
)


@pytest.fixture(params=["awkward", "small fleet", "empty"])
def data_dir(request, data_dirs, data_root) -> str:
    return data_dirs.get(request.param, str(data_root / "sf0.001"))


def read_rows_by_device(data_dir: str) -> dict[str, list[tuple]]:
    return group_rows(read_usable_rows(data_dir), lambda row: row[0])


def minute_medians(rows: list[tuple], signal: str) -> dict:
    column_index = 2 + SIGNALS.index(signal)
    rows_by_minute = group_rows(rows, lambda row: truncate_to_minute(row[1]))
    return {
        minute: statistics.median(row[column_index] for row in rows_by_minute[minute])
        for minute in rows_by_minute
    }


def expected_ewma_baselines(data_dir: str) -> Iterator[tuple]:
    for device, rows in read_rows_by_device(data_dir).items():
        temp_ewma, vib_ewma = rows[0][2:4]
        for minute, minute_rows in group_rows(
            rows, lambda row: truncate_to_minute(row[1])
        ).items():
            for row in minute_rows:
                temp_ewma = 0.05 * row[2] + 0.95 * temp_ewma
                vib_ewma = 0.05 * row[3] + 0.95 * vib_ewma
            yield device, minute, len(minute_rows), temp_ewma, vib_ewma


def expected_sigma_clipped_baselines(data_dir: str) -> Iterator[tuple]:
    for device, rows in read_rows_by_device(data_dir).items():
        for column_index, signal in enumerate(SIGNALS, 2):
            values, passes = [row[column_index] for row in rows], 0
            while passes < 10 and len(set(values)) > 1:
                mean, stddev = statistics.fmean(values), statistics.stdev(values)
                inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
                if len(inliers) == len(values):
                    break
                values, passes = inliers, passes + 1
            stddev = statistics.stdev(values) if len(values) > 1 else None
            yield device, signal, len(rows), len(values), passes, statistics.fmean(
                values
            ), stddev


def test_ewma_baselines_match_reference(spark, data_dir):
    assert_rows_equal(
        signals.ewma_baselines(spark, data_dir), expected_ewma_baselines(data_dir)
    )


def test_ewma_state_carries_across_arrow_batches(spark, data_dirs):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert_rows_equal(
        signals.ewma_baselines(session, data_dirs["awkward"]),
        expected_ewma_baselines(data_dirs["awkward"]),
    )


def test_sigma_clipped_baselines_match_reference(spark, data_dir):
    assert_rows_equal(
        signals.sigma_clipped_baselines(spark, data_dir),
        expected_sigma_clipped_baselines(data_dir),
    )


def test_clipping_matches_reference_for_devices_over_task_row_limit(
    data_dirs, awkward_table
):
    baselines_df = clipping.clipped_baselines(
        awkward_table("sensor_readings"), task_rows=100
    )
    assert_rows_equal(
        baselines_df, expected_sigma_clipped_baselines(data_dirs["awkward"])
    )


@pytest.mark.parametrize("task_rows", [1, 1000])
def test_clipping_stops_at_max_passes(spark, task_rows):
    temperatures = [0.0] * 30 + [1e3, 1e6, 1e9]
    readings_df = make_df(
        spark,
        [reading(at(0, second), value) for second, value in enumerate(temperatures)],
    )
    baselines_df = clipping.clipped_baselines(
        readings_df, max_passes=2, task_rows=task_rows
    )
    retained_values = temperatures[:-2]
    assert_rows_equal(
        baselines_df.filter("signal = 'temperature_c'"),
        [
            (
                "a",
                "temperature_c",
                33,
                31,
                2,
                statistics.fmean(retained_values),
                statistics.stdev(retained_values),
            )
        ],
    )


def test_cusum_shift_alarms_match_reference(spark, data_dir):
    expected = []
    for device, rows in read_rows_by_device(data_dir).items():
        for signal in SIGNALS:
            medians = minute_medians(rows, signal)
            if max(medians.values()) - min(medians.values()) < 1e-9:
                continue
            mean = statistics.fmean(medians.values())
            stddev = statistics.stdev(medians.values())
            for direction, sign in (("up", 1), ("down", -1)):
                cusum = 0.0
                for minute, median in medians.items():
                    cusum = max(0.0, cusum + sign * (median - mean) / stddev - 0.5)
                    if cusum > 4:
                        expected.append((device, signal, minute, direction, cusum))
                        cusum = 0.0
    assert_rows_equal(signals.cusum_shift_alarms(spark, data_dir), expected)


def test_vibration_regimes_match_reference(spark, data_dir):
    def sum_squared_errors(series: list[tuple]) -> float:
        mean = statistics.fmean(value for _, value in series)
        return sum((value - mean) ** 2 for _, value in series)

    def segment_series(series: list[tuple]) -> list[list[tuple]]:
        split_costs = {
            split: sum_squared_errors(series[:split])
            + sum_squared_errors(series[split:])
            for split in range(5, len(series) - 4)
        }
        min_cost = min(split_costs.values(), default=0)
        for split, cost in split_costs.items():
            if cost <= min_cost + 1e-9:
                if sum_squared_errors(series) - cost > max(
                    sum_squared_errors(series) / 4, 1e-9
                ):
                    return segment_series(series[:split]) + segment_series(
                        series[split:]
                    )
                break
        return [series]

    expected = [
        (
            device,
            segment[0][0],
            segment[-1][0],
            len(segment),
            statistics.fmean(value for _, value in segment),
        )
        for device, rows in read_rows_by_device(data_dir).items()
        for segment in segment_series(
            list(minute_medians(rows, "vibration_mm_s").items())
        )
    ]
    assert_rows_equal(signals.regime_change_points(spark, data_dir), expected)


def test_step_change_is_detected_at_exact_minute(spark):
    readings_df = make_df(
        spark, [reading(at(minute), vib=1 if minute < 7 else 2) for minute in range(20)]
    )
    expected = [("a", at(0), at(6), 7, 1.0), ("a", at(7), at(19), 13, 2.0)]
    assert_rows_equal(levels.detect_vibration_regimes(readings_df), expected)
