"""Unsupervised anomaly scoring based on distance from each device's normal range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.stats import clamp, z_score
from gaugelake.models.evaluation import area_under_roc, save_metrics
from gaugelake.operators.readings import usable
from gaugelake.operators.skew import look_up
from gaugelake.schemas import READING_KEY, SIGNALS
from gaugelake.sources.lake import Lake
from gaugelake.sources.workspace import materialize, store

NAME = "normal_range"
_TRIM_SIGMAS = 3.0
# Regularise the variance with a few pseudo-observations that deviate by 5% of the device's mean.
# This prevents inflated scores for devices with very few readings or a stuck sensor.
_PRIOR_READINGS = 4
_PRIOR_SHARE = 0.05
_MIN_SPREAD = 1e-3
_MAX_SCORE = 1e9
# Quantise scores: finer precision is noise, and equal scores can be aggregated before ranking.
_STEPS_PER_SPREAD = 1024


def fit(usable_df: DataFrame) -> DataFrame:
    """Estimate each signal's mean and standard deviation per device, then refit without outliers.

    `usable_df` must contain only usable readings and is scanned twice.
    """
    inliers = {
        signal: F.when(
            F.abs(_standardise_signal(signal)) <= _TRIM_SIGMAS, F.col(signal)
        )
        for signal in SIGNALS
    }
    return _fit_device_ranges(
        look_up(
            usable_df, materialize(_fit_device_ranges(usable_df)), ["device_id"]
        ).withColumns(inliers)
    )


def score(usable_df: DataFrame, model: DataFrame) -> DataFrame:
    """Score each usable reading by its standardised Euclidean distance from the device's mean.

    Devices missing from the saved `model` score zero.
    """
    squares = (
        clamp(_standardise_signal(signal), _MAX_SCORE) ** 2 for signal in SIGNALS
    )
    distance = F.rint(F.sqrt(sum(squares)) * _STEPS_PER_SPREAD) / _STEPS_PER_SPREAD
    return look_up(usable_df, model, ["device_id"], "left").select(
        *READING_KEY, "injected_anomaly", distance.alias("anomaly_score")
    )


def fit_and_score(readings: DataFrame, lake: Lake) -> DataFrame:
    """Fit and save the model, score all usable readings, and report ROC AUC against the labels."""
    usable_df = store(usable(readings, *SIGNALS, "injected_anomaly"))
    scored_df = score(usable_df, lake.save(NAME, fit(usable_df)))
    save_metrics(
        lake, NAME, area_under_roc(scored_df, "anomaly_score", "injected_anomaly")
    )
    return scored_df


def apply_stored(readings: DataFrame, lake: Lake) -> DataFrame:
    """Score `readings` with the saved model."""
    usable_df = usable(readings, *SIGNALS, "injected_anomaly")
    return score(usable_df, lake.load(NAME, _fit_device_ranges(usable_df).schema))


def _fit_device_ranges(usable_df: DataFrame) -> DataFrame:
    columns = []
    for signal in SIGNALS:
        count, mean = F.count(signal), F.avg(signal)
        prior = _PRIOR_READINGS * (_PRIOR_SHARE * F.abs(mean) + _MIN_SPREAD) ** 2
        stddev = F.sqrt((count * F.var_pop(signal) + prior) / (count + _PRIOR_READINGS))
        columns += [mean.alias(f"{signal}_centre"), stddev.alias(f"{signal}_spread")]
    return usable_df.groupBy("device_id").agg(*columns)


def _standardise_signal(signal: str) -> Column:
    return z_score(signal, f"{signal}_centre", f"{signal}_spread")
