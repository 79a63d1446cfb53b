"""Tests that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from gaugelake.operators import history
from gaugelake.plans import alerts, signals
from gaugelake.plans.shared_sql import utc_date, utc_period
from tests.support import assert_rows_equal, at, collect_rows, run_sql

DATASET_KINDS = ["fleet", "awkward", "empty"]


def assert_quantiles(
    approx_rows: list[tuple],
    exact_rows: list[tuple],
    quantiles: tuple,
    rank_error: float,
) -> None:
    """Assert that each approximate quantile is within the allowed relative rank error.

    Approximate rows hold the group key, a count and one estimate per quantile.
    Exact rows hold the group key and a sorted list of all the group's values.
    """
    values_by_key = {row[:-1]: row[-1] for row in exact_rows}
    assert len(approx_rows) == len(values_by_key)
    for row in approx_rows:
        *key, count = row[: -len(quantiles)]
        values = values_by_key[tuple(key)]
        assert count == len(values)
        for quantile, estimate in zip(quantiles, row[-len(quantiles) :]):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks)
                <= rank_error * count + 1
            )


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_approx_signal_quantiles_are_within_error_bound(spark, data_dirs, kind):
    exact_sql = f"""
        SELECT {utc_date("event_time")}, coalesce(nullif(lower(trim(equipment_type, ' ')), ''), 'unknown'),
            signal, list(value ORDER BY value)
        FROM sensor_readings UNPIVOT (value FOR signal IN (temperature_c, vibration_mm_s, pressure_psi))
        LEFT JOIN devices USING (device_id) WHERE isfinite(value) GROUP BY ALL"""
    approx_rows = collect_rows(signals.approx_signal_quantiles(spark, data_dirs[kind]))
    assert_quantiles(
        approx_rows,
        collect_rows(run_sql(exact_sql, data_dirs[kind])),
        (0.01, 0.5, 0.99),
        0.001,
    )


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_approx_device_counts_are_exact_at_low_cardinality(spark, data_dirs, kind):
    exact_sql = f"""
        SELECT grain, {utc_period("grain", "window_start")} AS period_start, count(*) AS window_rows,
            count(DISTINCT device_id) AS reporting,
            count(DISTINCT device_id) FILTER (alert_severity IN ('warning', 'critical')) AS alerting
        FROM alert_history, (VALUES ('hour'), ('day')) grains(grain) GROUP BY ALL"""
    counts_df = alerts.approx_devices_reporting(spark, data_dirs[kind])
    assert_rows_equal(counts_df, collect_rows(run_sql(exact_sql, data_dirs[kind])))


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    row_id = F.col("id")
    gold_df = spark.range(400_000).select(
        (row_id % 300_000).cast("string").alias("device_id"),
        F.when(row_id < 200_000, F.lit(at(0)))
        .otherwise(F.lit(at(60)))
        .alias("window_start"),
        F.when(row_id % 10 == 0, "warning").otherwise("normal").alias("alert_severity"),
    )
    sketches_df = history.build_hourly_sketches(gold_df)
    assert all(
        len(sketch) < 300_000 for (sketch,) in collect_rows(sketches_df, "reporting")
    )

    daily_row = (
        history.estimate_distinct_devices(sketches_df).filter("grain = 'day'").first()
    )
    assert daily_row.window_rows == 400_000
    assert daily_row.devices_reporting == pytest.approx(300_000, rel=0.05)
    assert daily_row.devices_alerting == pytest.approx(30_000, rel=0.05)
