"""Per-reading anomaly detection, using z-scores against each device's recent readings."""

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugelake.functions.clock import MICROS_PER_MINUTE, floor_to_multiple
from gaugelake.functions.rows import with_pushdown_barrier
from gaugelake.functions.rules import DEFAULT_THRESHOLD, severity
from gaugelake.functions.stats import exceeds, z_score
from gaugelake.operators.readings import filter_finite, usable, window_start
from gaugelake.operators.skew import look_up, with_running_max
from gaugelake.operators.windows import signal_statistics
from gaugelake.schemas import (
    ALERT_SIGNAL_BY_PREFIX,
    ALERT_SIGNALS,
    READING_KEY,
    WINDOW_KEY,
)
from gaugelake.sources.workspace import materialize

SCORE_COLUMNS = tuple(f"{prefix}_z" for prefix in ALERT_SIGNAL_BY_PREFIX)
MIN_BASELINE_READINGS = 10


def compute_minute_profiles(readings: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Compute signal statistics, ranges and label counts of finite readings, per device and minute.

    `spikes` and `calm` count the readings labelled true and false; `stored_rows` counts all rows,
    including duplicates. Disable `deduplicate` to avoid a shuffle if the input is already distinct.
    """
    finite_readings = filter_finite(readings).select(
        *READING_KEY, *ALERT_SIGNALS, "injected_anomaly"
    )
    deduplicated = (
        finite_readings.groupBy(*finite_readings.columns).count()
        if deduplicate
        else finite_readings.withColumn("count", F.lit(1))
    )
    return deduplicated.groupBy("device_id", window_start()).agg(
        F.sum("count").alias("stored_rows"),
        *signal_statistics(),
        *(
            F.min(signal).alias(f"{prefix}_min")
            for prefix, signal in ALERT_SIGNAL_BY_PREFIX.items()
        ),
        *(
            F.max(signal).alias(f"{prefix}_max")
            for prefix, signal in ALERT_SIGNAL_BY_PREFIX.items()
        ),
        F.count_if("injected_anomaly").alias("spikes"),
        F.count_if(~F.col("injected_anomaly")).alias("calm"),
    )


def minute_peak_score() -> Column:
    """Return the maximum absolute z-score in a minute, using only its profile columns."""
    extremes = product(ALERT_SIGNAL_BY_PREFIX, ("min", "max"))
    return _max_abs_score(
        *(
            _minute_z_score(F.col(f"{prefix}_{bound}"), prefix)
            for prefix, bound in extremes
        )
    )


def peak_score() -> Column:
    """Return the larger of a reading's two absolute z-scores, or null if it has neither."""
    return _max_abs_score(*map(F.col, SCORE_COLUMNS))


def find_outliers(
    readings: DataFrame, threshold: Column | float, profiles: DataFrame | None = None
) -> DataFrame:
    """Return distinct finite readings whose absolute z-score within their minute exceeds `threshold`.

    The baseline includes the reading itself. Each result has `temp_z`, `vib_z` and its label. Minutes
    are aggregated rather than sorted, so none has to fit in one task, and only those containing an
    outlier are joined back to the readings. Pass `profiles` to reuse the output of
    `compute_minute_profiles`. `threshold` may reference profile columns.
    """
    profiles = compute_minute_profiles(readings) if profiles is None else profiles
    stat_columns = (
        f"{prefix}_{name}"
        for prefix in ALERT_SIGNAL_BY_PREFIX
        for name in ("mean", "std")
    )
    profile_columns = (
        *WINDOW_KEY,
        *stat_columns,
        "stored_rows",
        F.lit(threshold).alias("above"),
    )
    outlier_minutes = materialize(
        profiles.filter(minute_peak_score() > threshold).select(*profile_columns)
    )
    finite_readings = filter_finite(readings).select(
        *READING_KEY, *ALERT_SIGNALS, "injected_anomaly", window_start()
    )
    scores = score_columns(
        lambda prefix, signal: _minute_z_score(F.col(signal), prefix)
    )
    return (
        look_up(finite_readings, outlier_minutes, WINDOW_KEY, counted_in="stored_rows")
        .select(*READING_KEY, *scores, "injected_anomaly", "above")
        .filter(peak_score() > F.col("above"))
        .drop("above")
        .distinct()
    )


def score_columns(score_fn: Callable[[str, str], Column]) -> list[Column]:
    """Build `temp_z` and `vib_z` by calling `score_fn` with each signal's prefix and name."""
    return [
        score_fn(prefix, signal).alias(f"{prefix}_z")
        for prefix, signal in ALERT_SIGNAL_BY_PREFIX.items()
    ]


def filter_alerts(
    scored_readings: DataFrame, threshold: Column | float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep readings with an absolute z-score above the threshold, and add `alert_severity`."""
    is_temp_anomaly, is_vibration_anomaly = (
        exceeds(F.abs(score), threshold) for score in SCORE_COLUMNS
    )
    return scored_readings.filter(is_temp_anomaly | is_vibration_anomaly).withColumn(
        "alert_severity", severity(is_temp_anomaly, is_vibration_anomaly)
    )


def detect_minute_alerts(
    readings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return readings that are outliers within their minute, with their z-scores and severity."""
    return filter_alerts(
        find_outliers(readings, threshold).drop("injected_anomaly"), threshold
    )


def detect_tuned_alerts(
    readings: DataFrame,
    threshold_changes: DataFrame,
    default_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Detect per-minute z-score alerts using the device's threshold as of each reading's event time.

    Only readings above their device's lowest historical threshold can alert. The as-of join unions
    these candidates with the threshold changes and forward-fills the latest change per device,
    so a reading is never joined to more than one change.
    """
    threshold = F.when(
        exceeds(F.col("z_threshold"), 0), F.col("z_threshold")
    ).otherwise(default_threshold)
    settings = threshold_changes.dropna(subset=["device_id", "valid_from"]).select(
        "device_id",
        F.col("valid_from").alias("event_time"),
        F.struct("valid_from", "change_id", threshold.alias("z_threshold")).alias(
            "setting"
        ),
    )
    min_thresholds = settings.groupBy("device_id").agg(
        F.min("setting.z_threshold").alias("lowest")
    )
    profiles = compute_minute_profiles(readings).join(
        min_thresholds, "device_id", "left"
    )
    candidates = find_outliers(
        readings, F.least("lowest", F.lit(default_threshold)), profiles
    )
    timeline = materialize(candidates.unionByName(settings, allowMissingColumns=True))
    candidates_with_threshold = (
        with_running_max(
            timeline,
            ["device_id"],
            F.unix_micros("event_time"),
            MICROS_PER_MINUTE,
            latest=F.col("setting"),
        )
        .filter(F.col("setting").isNull())
        .withColumn(
            "z_threshold", F.coalesce("latest.z_threshold", F.lit(default_threshold))
        )
    )
    return filter_alerts(candidates_with_threshold, F.col("z_threshold")).select(
        *READING_KEY,
        *SCORE_COLUMNS,
        "alert_severity",
        "z_threshold",
        "latest.change_id",
    )


def compute_rolling_scores(
    readings: DataFrame,
    lookback_micros: int = MICROS_PER_MINUTE,
    min_baseline: int = MIN_BASELINE_READINGS,
) -> DataFrame:
    """Compute z-scores and `baseline_count` over each device's preceding `lookback_micros`.

    Only distinct finite readings are used. A sliding window frame would be re-aggregated for every
    row, which is quadratic in a device's event rate. Instead, time is split into blocks of one lookback
    period. A baseline is the tail of the previous block plus the head of the current one, and both
    are running aggregates. A hot device is partitioned across its blocks, each of which has at most
    one reading per microsecond.
    """
    event_micros = F.unix_micros("event_time")
    is_tail = F.col("is_tail")
    blocks = (
        usable(readings, *ALERT_SIGNALS)
        .withColumn("is_tail", F.explode(F.lit([False, True])))
        .withColumn(
            "block",
            floor_to_multiple(event_micros, lookback_micros)
            + is_tail.cast("long") * lookback_micros,
        )
        .withColumn("phase", F.pmod(event_micros, F.lit(lookback_micros)))
    )
    block_window = Window.partitionBy("block", "device_id")
    descending_window = block_window.orderBy(F.desc("phase"), F.desc("is_tail"))
    tail_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    head_window = block_window.orderBy("phase").rowsBetween(
        Window.unboundedPreceding, -1
    )
    moments = (
        blocks.withColumns(_running_moments("tail", tail_window, is_tail))
        .filter(~is_tail)
        .withColumns(_running_moments("head", head_window, F.lit(True)))
    )
    count = F.col("tail_count") + F.col("head_count")
    scores = score_columns(
        lambda prefix, signal: F.when(count >= min_baseline, _pooled_z_score(signal))
    )
    return moments.select(
        *READING_KEY, with_pushdown_barrier(*scores), count.alias("baseline_count")
    )


def _minute_z_score(value: Column, prefix: str) -> Column:
    return z_score(value, f"{prefix}_mean", f"{prefix}_std")


def _max_abs_score(*scores: Column) -> Column:
    return F.greatest(*(F.nanvl(F.abs(score), F.lit(None)) for score in scores))


def _running_moments(
    segment: str, window: WindowSpec, condition: Column
) -> dict[str, Column]:
    """Return the count and per-signal mean and sum of squared deviations of matching rows in `window`."""
    count = F.count_if(condition).over(window)
    columns = {f"{segment}_count": count}
    for signal in ALERT_SIGNALS:
        value = F.when(condition, F.col(signal))
        mean, variance, max_value = (
            aggregate(value).over(window) for aggregate in (F.avg, F.var_pop, F.max)
        )
        # Equal values have a variance of exactly zero, but their average may have rounding error.
        columns[f"{segment}_{signal}_mean"] = F.when(
            variance == 0, max_value
        ).otherwise(mean)
        columns[f"{segment}_{signal}_scatter"] = F.zeroifnull(variance) * count
    return columns


def _pooled_z_score(signal: str) -> Column:
    """Combine the tail and head moments (Chan, Golub and LeVeque) and return the reading's z-score."""
    (tail_count, tail_mean, tail_m2), (head_count, head_mean, head_m2) = (
        (
            F.col(f"{segment}_count"),
            F.col(f"{segment}_{signal}_mean"),
            F.col(f"{segment}_{signal}_scatter"),
        )
        for segment in ("tail", "head")
    )
    head_weight = F.try_divide(head_count, tail_count + head_count)
    delta = F.zeroifnull(head_mean - tail_mean)
    mean = F.coalesce(tail_mean, head_mean) + delta * head_weight
    m2 = tail_m2 + head_m2 + delta * delta * tail_count * head_weight
    return z_score(signal, mean, F.sqrt(F.try_divide(m2, tail_count + head_count - 1)))
