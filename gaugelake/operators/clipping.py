"""Estimate normal operating ranges by iteratively removing outliers with sigma clipping."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gaugelake.functions.rules import DEFAULT_THRESHOLD
from gaugelake.operators.readings import filter_finite, usable
from gaugelake.operators.skew import (
    TASK_ROWS,
    process_by_group_size,
    find_skewed_keys,
    is_broadcastable,
)
from gaugelake.schemas import DOUBLE, INT, LONG, SIGNALS, STRING, schema
from gaugelake.sources.workspace import materialize, store

MAX_PASSES = 10
BASELINE_SCHEMA = schema(
    device_id=STRING,
    signal=STRING,
    reading_count=LONG,
    kept_count=LONG,
    rounds=INT,
    baseline_mean=DOUBLE,
    baseline_std=DOUBLE,
)
_SERIES_KEYS = ["device_id", "signal"]


def clipped_baselines(
    readings: DataFrame,
    sigmas: float = DEFAULT_THRESHOLD,
    max_passes: int = MAX_PASSES,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Compute the mean and standard deviation per device and signal after removing values beyond `sigmas`.

    Devices whose row count fits in a single task run all passes in that task. Skewed devices use
    one distributed aggregation per pass.
    """
    if sigmas < 1:
        raise ValueError(f"fewer than one sigma could clip every value: {sigmas}")
    return process_by_group_size(
        readings,
        find_skewed_keys(readings, ["device_id"], task_rows),
        lambda non_skewed_df: _sigma_clip_in_task(non_skewed_df, sigmas, max_passes),
        lambda skewed_df: _sigma_clip_distributed(skewed_df, sigmas, max_passes),
    )


def _sigma_clip_in_task(
    readings: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    arrow_schema = to_arrow_schema(BASELINE_SCHEMA)

    def clip_device(table: pa.Table) -> pa.Table:
        device_id = table["device_id"][0].as_py()
        _, unique_indices = np.unique(table["time"].to_numpy(), return_index=True)
        rows = [
            (
                device_id,
                signal,
                len(unique_indices),
                *_sigma_clip(
                    table[signal].to_numpy()[unique_indices], sigmas, max_passes
                ),
            )
            for signal in SIGNALS
        ]
        return pa.table(list(zip(*rows)), schema=arrow_schema)

    # Group sizes were measured including duplicates, so it is safe to deduplicate within the task.
    finite_df = filter_finite(readings).select(
        "device_id", F.unix_micros("event_time").alias("time"), *SIGNALS
    )
    return finite_df.groupBy("device_id").applyInArrow(clip_device, BASELINE_SCHEMA)


def _sigma_clip(
    values: np.ndarray, sigmas: float, max_passes: int
) -> tuple[int, int, float, float | None]:
    passes = 0
    while np.ptp(values) > 0:
        mean, stddev = values.mean(), values.std(ddof=1)
        is_outlier = np.abs(values - mean) > sigmas * stddev
        if passes == max_passes or not is_outlier.any():
            return len(values), passes, mean, stddev
        values, passes = values[~is_outlier], passes + 1
    return len(values), passes, values[0], 0.0 if len(values) > 1 else None


def _sigma_clip_distributed(
    readings: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    """Run distributed sigma clipping. Inliers always form an interval, so each pass only narrows its bounds."""
    value_counts = store(
        usable(readings, *SIGNALS)
        .unpivot("device_id", list(SIGNALS), "signal", "value")
        .groupBy(*_SERIES_KEYS, "value")
        .count()
    )
    initial_bounds = materialize(
        value_counts.groupBy(*_SERIES_KEYS).agg(
            F.sum("count").alias("reading_count"),
            F.lit(0).alias("rounds"),
            F.lit(-math.inf).alias("low"),
            F.lit(math.inf).alias("high"),
        )
    )
    # Every pass keeps one row per series, so the broadcast size check only needs to run once.
    can_broadcast = is_broadcastable(initial_bounds)
    state = _aggregate_within_bounds(value_counts, initial_bounds, can_broadcast)

    mean = F.col("baseline_mean")
    threshold = sigmas * F.col("baseline_std")
    has_outliers = F.coalesce(
        F.greatest(mean - F.col("low"), F.col("high") - mean) > threshold, F.lit(False)
    )
    state_updates = {
        "rounds": F.col("rounds") + has_outliers.cast("int"),
        "low": F.greatest("low", F.when(has_outliers, mean - threshold)),
        "high": F.least("high", F.when(has_outliers, mean + threshold)),
    }
    for _ in range(max_passes):
        if state.where(has_outliers).isEmpty():
            break
        state = _aggregate_within_bounds(
            value_counts, state.withColumns(state_updates), can_broadcast
        )
    return state.select(*BASELINE_SCHEMA.names)


def _aggregate_within_bounds(
    value_counts: DataFrame, bounds: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Compute the range, count, and frequency-weighted mean and standard deviation of values within `bounds`."""
    value, count = F.col("value"), F.col("count")

    def filter_within_bounds(state: DataFrame) -> DataFrame:
        joined = value_counts.join(
            F.broadcast(state) if can_broadcast else state, _SERIES_KEYS
        )
        return joined.where(value.between(F.col("low"), F.col("high")))

    series_stats = (
        filter_within_bounds(bounds)
        .groupBy(*_SERIES_KEYS, "reading_count", "rounds")
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.sum(count).alias("kept_count"),
            F.when(F.count("*") == 1, F.min(value))
            .otherwise(F.sum(value * count) / F.sum(count))
            .alias("baseline_mean"),
        )
    )
    sum_of_squares = F.sum(count * (value - F.col("baseline_mean")) ** 2)
    stddev = F.sqrt(F.try_divide(sum_of_squares, F.col("kept_count") - 1))
    return materialize(
        filter_within_bounds(series_stats)
        .groupBy(*series_stats.columns)
        .agg(stddev.alias("baseline_std"))
    )
