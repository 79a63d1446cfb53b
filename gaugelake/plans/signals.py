"""Raw signal aggregations and health diagnostics for sensors and equipment."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.jobs.rebuild import refresh_rollups
from gaugelake.operators import clipping, drift, health, incidents, levels, series
from gaugelake.sources import datasets
from gaugelake.sources.datasets import Source
from gaugelake.sources.lake import Lake


def _read_sensor_readings(spark: SparkSession, source: Source) -> DataFrame:
    return datasets.read(spark, source, "sensor_readings")


def _read_devices(spark: SparkSession, source: Source) -> DataFrame:
    return datasets.read(spark, source, "devices")


def signal_rollups(spark: SparkSession, source: Source) -> DataFrame:
    """Refresh and return the rollup table of hourly and daily statistics."""
    return refresh_rollups(
        _read_sensor_readings(spark, source), Lake.scratch(spark, "rollups")
    )


def minute_gap_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Resample readings to one-minute means and fill short gaps."""
    return series.resample_to_minutes(_read_sensor_readings(spark, source))


def signal_chart_downsample(spark: SparkSession, source: Source) -> DataFrame:
    """Downsample signals for charting with M4, keeping four readings per five minutes to preserve peaks."""
    return series.downsample_m4(_read_sensor_readings(spark, source))


def signal_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlations between signals per device and day."""
    return series.compute_daily_correlations(_read_sensor_readings(spark, source))


def approx_signal_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the daily operating range of each equipment type using approximate quantiles."""
    return series.estimate_operating_ranges(
        _read_sensor_readings(spark, source), _read_devices(spark, source)
    )


def robust_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Detect outliers relative to each device's daily median."""
    return health.robust_outliers(_read_sensor_readings(spark, source))


def stuck_sensor_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find the intervals in which a sensor was stuck at a constant value."""
    return health.find_stuck_runs(_read_sensor_readings(spark, source))


def baseline_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the day-over-day distribution drift of each signal."""
    return drift.daily_drift(_read_sensor_readings(spark, source))


def line_peer_deviation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each device's temperature with its peers to distinguish isolated from line-wide increases."""
    return health.compute_peer_deviation(
        _read_sensor_readings(spark, source), _read_devices(spark, source)
    )


def degradation_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Fit each device's vibration trend and estimate the days until it reaches its limit."""
    return health.fit_vibration_trend(
        _read_sensor_readings(spark, source), _read_devices(spark, source)
    )


def incident_signal_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the signal means before and during each reported incident."""
    tickets = datasets.read(spark, source, "incidents")
    return incidents.signal_shift(_read_sensor_readings(spark, source), tickets)


def device_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each device's ticketed outages, with mean time to repair (MTTR) and between failures (MTBF)."""
    return incidents.reliability(datasets.read(spark, source, "incidents"))


def sustained_limit_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of consecutive minutes above a signal's limit and report whether a ticket was filed."""
    tickets = datasets.read(spark, source, "incidents")
    return incidents.sustained_breaches(
        _read_sensor_readings(spark, source), _read_devices(spark, source), tickets
    )


def sigma_clipped_baselines(spark: SparkSession, source: Source) -> DataFrame:
    """Save and return each device's baseline range, with outliers removed by sigma clipping."""
    baselines = clipping.clipped_baselines(_read_sensor_readings(spark, source))
    return Lake.scratch(spark, "clipping").save("clipped_baselines", baselines)


def ewma_baselines(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exponentially weighted moving averages (EWMA) per device and minute."""
    return levels.compute_ewma_levels(_read_sensor_readings(spark, source))


def cusum_shift_alarms(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minutes at which the cumulative sum (CUSUM) of deviations indicates a sustained level shift."""
    return levels.detect_level_shifts(_read_sensor_readings(spark, source))


def regime_change_points(spark: SparkSession, source: Source) -> DataFrame:
    """Segment each device's history at the change points in its vibration level."""
    return levels.detect_vibration_regimes(_read_sensor_readings(spark, source))
