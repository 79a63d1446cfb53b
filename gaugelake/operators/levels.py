"""Signal level analysis: EWMA smoothing, level shift detection and regime segmentation.

Readings are first aggregated to one row per device minute. Only those rows are scanned sequentially.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gaugelake.functions.rows import explode_cases
from gaugelake.functions.stats import z_score
from gaugelake.operators.medians import compute_minute_medians
from gaugelake.operators.readings import usable, window_start
from gaugelake.operators.sequences import State, scan_series
from gaugelake.schemas import (
    ALERT_SIGNAL_BY_PREFIX,
    DOUBLE,
    LONG,
    SIGNALS,
    STRING,
    TIMESTAMP,
    WINDOW_KEY,
    schema,
)

# Differences below this are treated as floating-point rounding error.
TOLERANCE = 1e-9

REGIME_SCHEMA = schema(
    device_id=STRING,
    first_minute=TIMESTAMP,
    last_minute=TIMESTAMP,
    minute_count=LONG,
    vib_level=DOUBLE,
)


def compute_ewma_levels(readings: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Compute the EWMA of temperature and vibration at the end of each device minute.

    `alpha` is the per-reading smoothing factor. The update is linear, so each minute collapses
    into a single step: decay the previous level, then add a weighted sum of the minute's readings.
    """
    recency_window = Window.partitionBy("window_start", "device_id").orderBy(
        F.desc("event_time")
    )
    reading_weight = alpha * F.pow(1 - alpha, F.row_number().over(recency_window) - 1)
    aggregates = {"kept": F.pow(1 - alpha, F.count("*"))}
    for prefix, signal in ALERT_SIGNAL_BY_PREFIX.items():
        aggregates[f"{prefix}_first"] = F.min_by(signal, "event_time")
        aggregates[f"{prefix}_added"] = F.sum(F.col("share") * F.col(signal))
    minute_stats = (
        usable(readings, *ALERT_SIGNAL_BY_PREFIX.values())
        .select("*", window_start())
        .withColumn("share", reading_weight)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count("*").alias("reading_count"),
            *(aggregates[name].alias(name) for name in aggregates),
        )
    )

    def update_ewma(
        state: State | None, decay, temp_first, temp_added, vib_first, vib_added
    ) -> State:
        temp_level, vib_level = state or (temp_first, vib_first)
        return decay * temp_level + temp_added, decay * vib_level + vib_added

    level_columns = ["temp_level", "vib_level"]
    smoothed = scan_series(
        minute_stats,
        ["device_id"],
        "window_start",
        list(aggregates),
        level_columns,
        update_ewma,
    )
    return smoothed.select(*WINDOW_KEY, "reading_count", *level_columns)


def detect_level_shifts(
    readings: DataFrame, slack: float = 0.5, limit: float = 4.0
) -> DataFrame:
    """Detect level shifts with a two-sided CUSUM over each signal's standardised minute medians."""
    series_keys = ["device_id", "signal"]
    series_window = Window.partitionBy(*series_keys)
    median = F.col("median")
    stddev = F.when(
        F.max(median).over(series_window) - F.min(median).over(series_window)
        >= TOLERANCE,
        F.stddev_samp(median).over(series_window),
    )
    medians = explode_cases(
        "signal", SIGNALS, lambda signal: {"median": F.col(f"{signal}_median")}
    )
    z_scores = (
        compute_minute_medians(readings, *SIGNALS)
        .select(*WINDOW_KEY, medians)
        .select(
            *series_keys,
            "window_start",
            z_score(median, F.avg(median).over(series_window), stddev).alias("z"),
        )
        .dropna(subset="z")
    )

    def update_cusum(state: State | None, z: float) -> State:
        up, down = (0.0 if cusum > limit else cusum for cusum in state or (0.0, 0.0))
        return max(0.0, up + z - slack), max(0.0, down - z - slack)

    directions = ["up", "down"]
    return (
        scan_series(
            z_scores, series_keys, "window_start", ["z"], directions, update_cusum
        )
        .unpivot([*series_keys, "window_start"], directions, "direction", "cusum")
        .where(F.col("cusum") > limit)
    )


def detect_vibration_regimes(
    readings: DataFrame, min_minutes: int = 5, min_gain: float = 0.25
) -> DataFrame:
    """Detect each device's steady vibration regimes by binary segmentation of its minute medians.

    A task holds one device's medians in memory: 16 bytes per minute, or 8 MB per year of continuous data.
    """
    arrow_schema = to_arrow_schema(REGIME_SCHEMA)

    def segment_device(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by("window_start")
        minutes = table["window_start"]
        medians = table["vibration_mm_s_median"].to_numpy()
        starts, stops = np.array(
            sorted(_segment_series(medians, min_minutes, min_gain))
        ).T
        columns = [
            pa.repeat(key[0], len(starts)),
            minutes.take(starts),
            minutes.take(stops - 1),
            stops - starts,
            np.add.reduceat(medians, starts) / (stops - starts),
        ]
        return pa.table(columns, schema=arrow_schema)

    medians = compute_minute_medians(readings, "vibration_mm_s")
    return medians.groupBy("device_id").applyInArrow(segment_device, REGIME_SCHEMA)


def _segment_series(
    values: np.ndarray, min_size: int, min_gain: float
) -> Iterator[tuple[int, int]]:
    pending = [(0, len(values))]
    while pending:
        start, stop = pending.pop()
        if split := _find_best_split(values[start:stop], min_size, min_gain):
            pending += [(start, start + split), (start + split, stop)]
        else:
            yield start, stop


def _find_best_split(values: np.ndarray, min_size: int, min_gain: float) -> int | None:
    """Return the earliest split that minimises squared error, or None if no split gains enough."""
    size = len(values)
    splits = np.arange(min_size, size - min_size + 1)
    if not len(splits):
        return None
    centred = values - values.mean()
    gains = np.cumsum(centred)[splits - 1] ** 2 * size / (splits * (size - splits))
    best_index = np.argmax(gains >= gains.max() - TOLERANCE)
    return (
        int(splits[best_index])
        if gains[best_index] > max(min_gain * (centred @ centred), TOLERANCE)
        else None
    )
