"""Plans that train, persist and evaluate models on the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.models import (
    clusters,
    covariance,
    early_warning,
    forecast,
    normal_range,
    spikes,
)
from gaugelake.sources import datasets
from gaugelake.sources.datasets import Source
from gaugelake.sources.lake import Lake


def _read_sensor_readings(spark: SparkSession, source: Source) -> DataFrame:
    return datasets.read(spark, source, "sensor_readings")


def spike_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the spike probability for each reading on the latest day."""
    return spikes.train_and_test(
        _read_sensor_readings(spark, source), Lake.scratch(spark, "spikes")
    )


def unsupervised_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an unsupervised anomaly score for each reading relative to its device's baseline."""
    return normal_range.fit_and_score(
        _read_sensor_readings(spark, source), Lake.scratch(spark, "normal-range")
    )


def multivariate_baseline_model(spark: SparkSession, source: Source) -> DataFrame:
    """Score each reading on the latest day by its distance from the device's multivariate baseline."""
    return covariance.fit_and_test(
        _read_sensor_readings(spark, source), Lake.scratch(spark, "covariance")
    )


def incident_early_warning(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the risk of an incident within five minutes, per device and minute of the latest day."""
    incidents = datasets.read(spark, source, "incidents")
    lake = Lake.scratch(spark, "early-warning")
    return early_warning.train_and_test(
        _read_sensor_readings(spark, source), incidents, lake
    )


def temperature_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast the mean temperature per device and minute of the latest day."""
    return forecast.train_and_test(
        _read_sensor_readings(spark, source), Lake.scratch(spark, "forecast")
    )


def device_behaviour_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster devices by their operating ranges."""
    return clusters.fit_and_assign(
        _read_sensor_readings(spark, source), Lake.scratch(spark, "clusters")
    )
