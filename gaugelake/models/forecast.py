"""Forecast each device's mean temperature one minute ahead.

The previous minute's mean is a poor forecast because a single spike can skew it. The model starts
from a baseline level that is robust to spikes and learns a relative correction from recent changes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import MICROS_PER_MINUTE, micros_between
from gaugelake.functions.stats import clamp, median_of_sorted
from gaugelake.models.evaluation import get_holdout_start, save_metrics
from gaugelake.models.linear import Features, LinearModel, fit_regression
from gaugelake.operators.readings import usable, window_start
from gaugelake.schemas import WINDOW_KEY
from gaugelake.sources.lake import Lake
from gaugelake.sources.workspace import materialize

NAME = "temperature_forecast"
_LEVEL_MINUTES = 5
# Larger relative changes between minutes are spikes and have no predictive value.
_MAX_CHANGE = 0.25
_MAX_TARGET = 3.0
_MAX_FORECAST = 1e300


def build_minute_features(readings: DataFrame) -> DataFrame:
    """Build lag features per device and minute, keeping only minutes that directly follow another."""
    temperature = F.col("temperature_c")
    count = F.count("*")
    mean_without_max = F.try_divide(F.sum(temperature) - F.max(temperature), count - 1)
    trimmed_mean = F.coalesce(mean_without_max, F.max(temperature))
    minute_stats = (
        usable(readings, "temperature_c")
        .groupBy("device_id", window_start())
        .agg(F.avg(temperature).alias("temp_mean"), trimmed_mean.alias("calm"))
    )
    device_window = Window.partitionBy("device_id").orderBy("window_start")
    recent_means = F.collect_list("calm").over(
        device_window.rowsBetween(-_LEVEL_MINUTES, -1)
    )
    return (
        minute_stats.select(
            *WINDOW_KEY,
            "temp_mean",
            F.lag("temp_mean").over(device_window).alias("previous_mean"),
            F.lag("window_start").over(device_window).alias("previous_start"),
            recent_means.alias("recent"),
        )
        .filter(micros_between("previous_start", "window_start") == MICROS_PER_MINUTE)
        .withColumn("level", median_of_sorted(F.sort_array("recent")))
    )


def features() -> Features:
    """Return recent temperatures as clamped changes relative to the baseline level."""
    values = {
        "last_minute": F.try_element_at("recent", F.lit(-1)),
        "minute_before": F.try_element_at("recent", F.lit(-2)),
        "last_mean": F.col("previous_mean"),
    }
    changes = {
        name: clamp(_relative_to_level(value), _MAX_CHANGE)
        for name, value in values.items()
    }
    return changes | {
        "coolest_minute": clamp(_relative_to_level(F.array_min("recent")), 1.0)
    }


def predict(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return each minute's `forecast` with its actual mean and the previous minute's mean."""
    forecast = clamp(F.col("level") * (1 + model.value(features())), _MAX_FORECAST)
    return features_df.select(
        *WINDOW_KEY, "temp_mean", "previous_mean", forecast.alias("forecast")
    )


def train_and_test(readings: DataFrame, lake: Lake) -> DataFrame:
    """Train on all but the latest day, save the model, and forecast the holdout day with the saved model."""
    is_train = F.col("window_start") < get_holdout_start(readings)
    features_df = materialize(build_minute_features(readings))
    target = clamp(_relative_to_level(F.col("temp_mean")), _MAX_TARGET)
    fit_regression(features_df.filter(is_train), features(), target).save(lake, NAME)
    forecasts = predict(features_df.filter(~is_train), LinearModel.load(lake, NAME))
    rmse_columns = (
        F.sqrt(F.avg((F.col(name) - F.col("temp_mean")) ** 2)).alias(f"{name}_rmse")
        for name in ("forecast", "previous_mean")
    )
    save_metrics(lake, NAME, forecasts.agg(*rmse_columns))
    return forecasts


def apply_stored(readings: DataFrame, lake: Lake) -> DataFrame:
    """Generate per-minute forecasts for `readings` with the saved model."""
    return predict(build_minute_features(readings), LinearModel.load(lake, NAME))


def _relative_to_level(temperature: Column) -> Column:
    return F.try_divide(temperature, "level") - 1
