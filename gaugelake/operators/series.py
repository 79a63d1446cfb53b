"""Aggregations of raw signals: rollups, resampling, downsampling, correlations and quantiles."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import (
    GRAINS,
    MICROS_PER_MINUTE,
    micros_between,
    period_start,
    add_micros,
)
from gaugelake.functions.rows import explode_cases
from gaugelake.functions.stats import sample_stddev, is_finite, varies
from gaugelake.functions.text import UNKNOWN, label_or_unknown
from gaugelake.operators.readings import event_date, filter_finite, usable, window_start
from gaugelake.operators.skew import look_up
from gaugelake.schemas import SIGNAL_BY_PREFIX, SIGNALS

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000


def rollups(readings: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min and max per device, signal and UTC hour or day."""
    periods = explode_cases(
        "grain",
        GRAINS,
        lambda grain: {"period_start": period_start("event_time", GRAINS[grain])},
    )

    def build_aggregates(signal: str) -> dict[str, Column]:
        return {
            "reading_count": F.count("*"),
            "mean_value": F.avg(signal),
            "std_value": sample_stddev(signal),
            "min_value": F.min(signal),
            "max_value": F.max(signal),
        }

    return (
        usable(readings, *SIGNALS)
        .select("*", periods)
        .groupBy("device_id", "grain", "period_start")
        .agg(explode_cases("signal", SIGNALS, build_aggregates))
        .select(
            "device_id",
            "signal",
            "grain",
            "period_start",
            *build_aggregates(SIGNALS[0]),
        )
    )


def resample_to_minutes(readings: DataFrame, max_gap_minutes: int = 5) -> DataFrame:
    """Compute per-minute means for each device, linearly interpolating gaps of up to `max_gap_minutes`."""
    mean_columns = {
        f"{prefix}_mean": signal for prefix, signal in SIGNAL_BY_PREFIX.items()
    }
    device_window = Window.partitionBy("device_id").orderBy("window_start")
    minute_means = (
        usable(readings, *SIGNALS)
        .groupBy("device_id", window_start())
        .agg(
            F.count("*").alias("count"),
            *(F.avg(mean_columns[name]).alias(name) for name in mean_columns),
        )
        .withColumn(
            "next", F.lead(F.struct("window_start", *mean_columns)).over(device_window)
        )
        .withColumn(
            "stride",
            (
                micros_between("window_start", "next.window_start") / MICROS_PER_MINUTE
            ).cast("long"),
        )
    )
    step, stride = F.col("step"), F.col("stride")
    minutes_to_fill = F.when(stride - 1 <= max_gap_minutes, stride - 1).otherwise(0)

    def interpolate(name: str) -> Column:
        delta = (F.col(f"next.{name}") - F.col(name)) * step / stride
        return F.when(step == 0, F.col(name)).otherwise(F.col(name) + delta).alias(name)

    return minute_means.withColumn(
        "step", F.explode(F.sequence(F.lit(0), minutes_to_fill))
    ).select(
        "device_id",
        add_micros("window_start", step * MICROS_PER_MINUTE).alias("window_start"),
        F.when(step == 0, F.col("count")).otherwise(0).alias("reading_count"),
        *map(interpolate, mean_columns),
        (step > 0).alias("is_filled"),
    )


def downsample_m4(
    readings: DataFrame, bucket_micros: int = 5 * MICROS_PER_MINUTE
) -> DataFrame:
    """Return the first, last, minimum and maximum values per device, signal and time bucket.

    Duplicates do not affect these aggregates, so deduplication is skipped.
    """

    def build_aggregates(signal: str) -> dict[str, Column]:
        min_point = F.min(F.struct(F.col(signal).alias("value"), "event_time"))
        max_point = F.min(F.struct((-F.col(signal)).alias("negated"), "event_time"))
        return {
            "open_value": F.min_by(signal, "event_time"),
            "close_value": F.max_by(signal, "event_time"),
            "min_value": min_point["value"],
            "min_time": min_point["event_time"],
            "max_value": -max_point["negated"],
            "max_time": max_point["event_time"],
        }

    return (
        filter_finite(readings)
        .groupBy(
            period_start("event_time", bucket_micros).alias("bucket_start"), "device_id"
        )
        .agg(explode_cases("signal", SIGNALS, build_aggregates))
        .select("device_id", "signal", "bucket_start", *build_aggregates(SIGNALS[0]))
    )


def correlation(signal_a: str, signal_b: str) -> Column:
    """Return a Pearson correlation aggregate that is null, rather than an error, if either signal is constant."""
    coefficient = F.try_divide(
        F.covar_samp(signal_a, signal_b),
        F.stddev_samp(signal_a) * F.stddev_samp(signal_b),
    )
    clamped = F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(
        coefficient
    )
    return F.when(varies(signal_a) & varies(signal_b), clamped)


def correlation_columns() -> list[Column]:
    """Build the `temp_vib_corr`, `temp_pressure_corr` and `vib_pressure_corr` aggregates."""
    return [
        correlation(SIGNAL_BY_PREFIX[prefix_a], SIGNAL_BY_PREFIX[prefix_b]).alias(
            f"{prefix_a}_{prefix_b}_corr"
        )
        for prefix_a, prefix_b in combinations(SIGNAL_BY_PREFIX, 2)
    ]


def compute_daily_correlations(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each signal pair, per device and day."""
    return (
        usable(readings, *SIGNALS)
        .groupBy("device_id", event_date())
        .agg(F.count("*").alias("reading_count"), *correlation_columns())
    )


def estimate_operating_ranges(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Estimate quantiles per day, equipment type and signal from all finite values, including duplicates."""

    def build_aggregates(signal: str) -> dict[str, Column]:
        quantiles = F.percentile_approx(
            signal, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        return {
            "value_count": F.count(signal),
            **{name: quantiles[index] for index, name in enumerate(QUANTILES)},
        }

    equipment_types = devices.select(
        "device_id", label_or_unknown("equipment_type").alias("equipment_type")
    )
    finite_values = readings.select(
        "device_id",
        event_date(),
        *(F.when(is_finite(name), F.col(name)).alias(name) for name in SIGNALS),
    )
    return (
        look_up(finite_values, equipment_types, ["device_id"], "left")
        .fillna({"equipment_type": UNKNOWN})
        .groupBy("event_date", "equipment_type")
        .agg(explode_cases("signal", SIGNALS, build_aggregates))
        .filter(F.col("value_count") > 0)
    )
