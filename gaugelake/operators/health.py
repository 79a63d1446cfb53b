"""Sensor and equipment health checks for faults that per-minute statistics miss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import MICROS_PER_DAY, micros_between, truncate_to_minute
from gaugelake.functions.rows import explode_cases
from gaugelake.functions.rules import DEFAULT_THRESHOLD
from gaugelake.functions.stats import any_of, exceeds, is_finite, varies, z_score
from gaugelake.operators.medians import compute_exact_medians
from gaugelake.operators.readings import (
    distinct_readings,
    event_date,
    filter_finite,
    usable,
    window_start,
)
from gaugelake.operators.skew import TASK_ROWS, find_skewed_keys, look_up
from gaugelake.schemas import READING_KEY, SIGNALS, WINDOW_KEY
from gaugelake.sources.workspace import materialize, store

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_DEVIATION = 1.4826


def robust_outliers(
    readings: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Find outliers by robust z-score, using each device's daily median and median absolute deviation."""
    device_day_keys = ["event_date", "device_id"]
    skewed_keys = find_skewed_keys(readings, [event_date(), "device_id"], task_rows)
    values = filter_finite(readings).select(*READING_KEY, *SIGNALS, event_date())
    baselines = materialize(
        compute_exact_medians(
            values,
            device_day_keys,
            SIGNALS,
            skewed_keys,
            with_mad=True,
            task_rows=task_rows,
            drop_repeats=True,
        )
    )

    def build_score_columns(signal: str) -> dict[str, Column]:
        median = F.col(f"{signal}_median")
        mad = F.col(f"{signal}_mad")
        return {
            "reading_value": F.col(signal),
            "median_value": median,
            "mad": mad,
            "robust_z": z_score(signal, median, MAD_TO_DEVIATION * mad),
        }

    def is_outlier(score: Column) -> Column:
        return exceeds(F.abs(score), threshold)

    outliers = store(
        look_up(values, baselines, device_day_keys)
        .filter(
            any_of(
                is_outlier(build_score_columns(signal)["robust_z"])
                for signal in SIGNALS
            )
        )
        .select(*READING_KEY, explode_cases("signal", SIGNALS, build_score_columns))
        .filter(is_outlier(F.col("robust_z")))
    )
    return distinct_readings(outliers)


def find_stuck_runs(readings: DataFrame, min_length: int = 10) -> DataFrame:
    """Find runs of at least `min_length` consecutive readings in which a signal is constant.

    Runs are detected within each device minute. Only the first and last run of a minute can cross
    its boundaries, so only those are merged across the device's timeline.
    """
    if min_length < 2:
        raise ValueError(f"a run takes at least two readings: {min_length}")
    run_window = Window.partitionBy("device_id", "signal", "inner_start").orderBy(
        "run_start"
    )
    continues_run = F.col("opens_minute") & F.col("stuck_value").eqNullSafe(
        F.lag("stuck_value").over(run_window)
    )
    is_minute_boundary = F.col("opens_minute") | F.col("closes_minute")
    return (
        _find_runs_within_minutes(usable(readings, *SIGNALS))
        .filter(is_minute_boundary | (F.col("reading_count") >= min_length))
        .withColumn("inner_start", F.when(~is_minute_boundary, F.col("run_start")))
        .withColumn("is_new", ~continues_run)
        .withColumn("run", F.count_if("is_new").over(run_window))
        .groupBy("device_id", "signal", "inner_start", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("reading_count").alias("reading_count"),
            F.min("stuck_value").alias("stuck_value"),
        )
        .filter(F.col("reading_count") >= min_length)
        .drop("inner_start", "run")
    )


def _find_runs_within_minutes(readings: DataFrame) -> DataFrame:
    """Return one row per signal and run of equal values, splitting runs at minute boundaries.

    Single-reading runs in the middle of a minute, the most common case, may be omitted.
    """
    minute_window = Window.partitionBy("minute", "device_id").orderBy("event_time")
    cumulative_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    boundary_columns = {
        "place": F.row_number().over(minute_window),
        "closes_minute": F.lead("event_time").over(minute_window).isNull(),
    }
    run_start_columns = {}
    for signal in SIGNALS:
        boundary_columns[f"{signal}_starts"] = ~F.col(signal).eqNullSafe(
            F.lag(signal).over(minute_window)
        )
        boundary_columns[f"{signal}_ends"] = ~F.col(signal).eqNullSafe(
            F.lead(signal).over(minute_window)
        )
        for name in ("place", "event_time"):
            start_value = F.when(F.col(f"{signal}_starts"), F.col(name))
            run_start_columns[f"{signal}_first_{name}"] = F.max(start_value).over(
                cumulative_window
            )

    def build_run_columns(signal: str) -> dict[str, Column]:
        start_position = F.col(f"{signal}_first_place")
        return {
            "ends_here": F.col(f"{signal}_ends"),
            "opens_minute": start_position == 1,
            "run_start": F.col(f"{signal}_first_event_time"),
            "run_end": F.col("event_time"),
            "reading_count": F.col("place") - start_position + 1,
            "stuck_value": F.col(signal),
        }

    is_run_boundary = any_of(
        F.col(f"{signal}_starts") != F.col(f"{signal}_ends") for signal in SIGNALS
    )
    return (
        readings.withColumn("minute", truncate_to_minute("event_time"))
        .withColumns(boundary_columns)
        .filter(is_run_boundary | (F.col("place") == 1) | F.col("closes_minute"))
        .withColumns(run_start_columns)
        .select(
            "device_id",
            "closes_minute",
            explode_cases("signal", SIGNALS, build_run_columns),
        )
        .filter("ends_here")
    )


def compute_peer_deviation(
    readings: DataFrame, devices: DataFrame, margin_c: float = 5.0
) -> DataFrame:
    """Compare each device's temperature rise above its own mean with its line peers', per minute.

    The peer mean is derived from the line total minus the device's own value, avoiding a self-join.
    """
    device_window = Window.partitionBy("device_id")
    line_minute_keys = ["line_id", "window_start"]
    total = F.col("total")
    count = F.col("count")
    own_excess = F.col("own_excess")
    device_excesses = materialize(
        usable(readings, "temperature_c")
        .groupBy("device_id", window_start())
        .agg(F.sum("temperature_c").alias("total"), F.count("*").alias("count"))
        .join(devices.select("device_id", "line_id").dropna(), "device_id")
        .withColumn(
            "own_excess",
            total / count
            - F.sum(total).over(device_window) / F.sum(count).over(device_window),
        )
        .drop("total", "count")
    )
    line_totals = materialize(
        device_excesses.groupBy(*line_minute_keys)
        .agg(
            (F.count("*") - 1).alias("peer_count"),
            F.sum(own_excess).alias("line_excess"),
        )
        .filter(F.col("peer_count") >= 2)
    )
    return (
        look_up(device_excesses, line_totals, line_minute_keys)
        .withColumn(
            "peer_excess", (F.col("line_excess") - own_excess) / F.col("peer_count")
        )
        .select(*WINDOW_KEY, "line_id", own_excess, "peer_count", "peer_excess")
        .withColumn("runs_hot", own_excess - F.col("peer_excess") > margin_c)
    )


def fit_vibration_trend(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Fit a least-squares vibration trend per device and estimate the days until it reaches the limit."""
    # Use an origin within the data so that day offsets keep microsecond precision as doubles.
    origin = readings.agg(F.max("event_time")).scalar()
    vibration = "vibration_mm_s"
    limit = F.col("vib_limit_mm_s")
    slope = F.col("slope_per_day")
    fitted = F.col("fitted_latest")
    trends = (
        usable(readings, vibration)
        .withColumn("day", micros_between(origin, "event_time") / MICROS_PER_DAY)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.when(varies(vibration), F.regr_slope(vibration, "day"))
            .otherwise(0.0)
            .alias("slope_per_day"),
            F.when(varies(vibration), F.avg(vibration))
            .otherwise(F.min(vibration))
            .alias("level"),
            (F.max("day") - F.avg("day")).alias("days_past_middle"),
        )
        .filter(F.col("reading_count") >= 2)
        .withColumn("fitted_latest", F.col("level") + slope * F.col("days_past_middle"))
    )
    days_to_limit = F.when(fitted >= limit, 0.0).when(
        slope > 0, (limit - fitted) / slope
    )
    return trends.join(devices, "device_id", "left").select(
        "device_id",
        "reading_count",
        slope,
        fitted,
        F.when(is_finite(limit), days_to_limit).alias("days_to_limit"),
    )
