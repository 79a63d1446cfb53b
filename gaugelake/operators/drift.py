"""Day-over-day drift in signal distributions, which a rolling baseline would mask."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.rows import explode_cases
from gaugelake.operators.readings import event_date, usable
from gaugelake.operators.skew import (
    TASK_ROWS,
    process_by_group_size,
    find_skewed_keys,
    with_cumulative_sums,
)
from gaugelake.schemas import DOUBLE, SIGNALS
from gaugelake.sources.workspace import materialize, store

_DEVICE_DAY_KEYS = ["event_date", "device_id"]


def daily_drift(readings: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive days per device and signal.

    Days that fit in one task are compared in memory. Devices with a larger day are aggregated to
    value counts and compared using distributed cumulative sums.
    """
    skewed_days = find_skewed_keys(readings, [event_date(), "device_id"], task_rows)
    skewed_devices = None if skewed_days is None else skewed_days.select("device_id")
    return process_by_group_size(
        readings, skewed_devices, _compute_drift_in_task, _compute_drift_distributed
    )


def _compute_drift_in_task(readings: DataFrame) -> DataFrame:
    daily_samples = materialize(
        usable(readings, *SIGNALS)
        .groupBy(event_date(), "device_id")
        .agg(
            F.struct(
                *(F.collect_list(signal).alias(signal) for signal in SIGNALS)
            ).alias("current")
        )
    )
    previous_samples = daily_samples.select(
        F.date_add("event_date", 1).alias("event_date"),
        "device_id",
        F.col("current").alias("previous"),
    )
    # The join sorts rows that each hold a full day, so base the partition count on the reading count.
    reading_count = daily_samples.agg(
        F.zeroifnull(F.sum(F.size(F.col("current")[SIGNALS[0]])))
    ).first()[0]
    num_partitions = max(
        readings.sparkSession.sparkContext.defaultParallelism,
        math.ceil(reading_count / TASK_ROWS),
    )

    def build_sample_columns(signal: str) -> dict[str, Column]:
        return {period: F.col(period)[signal] for period in ("current", "previous")}

    return (
        daily_samples.repartition(num_partitions, *_DEVICE_DAY_KEYS)
        .join(
            previous_samples.repartition(num_partitions, *_DEVICE_DAY_KEYS),
            _DEVICE_DAY_KEYS,
        )
        .select(
            *_DEVICE_DAY_KEYS, explode_cases("signal", SIGNALS, build_sample_columns)
        )
        .select(
            "device_id",
            "signal",
            "event_date",
            F.size("current").cast("long").alias("reading_count"),
            F.size("previous").cast("long").alias("previous_count"),
            F.arrow_udf(_compute_ks_distances, DOUBLE)("current", "previous").alias(
                "ks_distance"
            ),
        )
    )


def _compute_ks_distances(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    def compute_distance(*samples: pa.ListScalar) -> float:
        first, second = (np.sort(sample.values.to_numpy()) for sample in samples)
        pooled_values = np.concatenate([first, second])
        ecdfs = [
            np.searchsorted(values, pooled_values, "right") / len(values)
            for values in (first, second)
        ]
        return np.abs(ecdfs[0] - ecdfs[1]).max()

    return pa.array(map(compute_distance, firsts, seconds), pa.float64())


def _compute_drift_distributed(readings: DataFrame) -> DataFrame:
    date, count = F.col("event_date"), F.col("count")
    period_columns = {
        "current": {"event_date": date, "current": count, "previous": F.lit(0)},
        "previous": {
            "event_date": F.date_add(date, 1),
            "current": F.lit(0),
            "previous": count,
        },
    }
    value_counts = store(
        usable(readings, *SIGNALS)
        .unpivot(["device_id", event_date()], list(SIGNALS), "signal", "value")
        .groupBy(*_DEVICE_DAY_KEYS, "signal", "value")
        .count()
        .select(
            "device_id",
            "signal",
            "value",
            explode_cases("role", period_columns, period_columns.get),
        )
        .drop("role")
    )
    keys = ["device_id", "signal", "event_date"]
    current_ecdf, previous_ecdf = (
        F.col(f"{period}_up_to") / F.col(f"{period}_total") for period in period_columns
    )
    return (
        with_cumulative_sums(value_counts, keys, "value", list(period_columns))
        .filter((F.col("current_total") > 0) & (F.col("previous_total") > 0))
        .groupBy(*keys)
        .agg(
            F.max("current_total").alias("reading_count"),
            F.max("previous_total").alias("previous_count"),
            F.max(F.abs(current_ecdf - previous_ecdf)).alias("ks_distance"),
        )
    )
