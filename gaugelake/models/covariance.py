"""Per-device covariance models of the three signals, with Mahalanobis distance scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.stats import sample_stddev, exceeds, z_score
from gaugelake.models.evaluation import get_holdout_start
from gaugelake.operators.readings import usable
from gaugelake.operators.series import correlation_columns
from gaugelake.operators.skew import look_up
from gaugelake.schemas import READING_KEY, SIGNAL_BY_PREFIX, SIGNALS
from gaugelake.sources.lake import Lake

NAME = "covariance_models"
MIN_READINGS = 30
MIN_DETERMINANT = 1e-6
# Chi-squared threshold for three signals with the same tail probability as a univariate three-sigma test.
MAX_DISTANCE_SQUARED = 14.16


def fit(readings: DataFrame) -> DataFrame:
    """Compute per-device means, standard deviations and correlations, excluding injected anomalies.

    `is_usable` is false if there are too few readings, or if the signals are constant or collinear.
    """
    normal_df = readings.filter(~F.col("injected_anomaly").eqNullSafe(True))
    models = (
        usable(normal_df, *SIGNALS)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("training_count"),
            *(
                F.avg(signal).alias(f"{prefix}_mean")
                for prefix, signal in SIGNAL_BY_PREFIX.items()
            ),
            *(
                sample_stddev(signal).alias(f"{prefix}_std")
                for prefix, signal in SIGNAL_BY_PREFIX.items()
            ),
            *correlation_columns(),
        )
    )
    is_usable = (
        F.col("training_count") >= MIN_READINGS
    ) & _correlation_determinant().between(MIN_DETERMINANT, 2)
    return models.withColumn("is_usable", F.coalesce(is_usable, F.lit(False)))


def score(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each usable reading's squared Mahalanobis distance, or null if its device has no usable model."""
    temp, vib, pressure = (
        z_score(signal, f"{prefix}_mean", f"{prefix}_std")
        for prefix, signal in SIGNAL_BY_PREFIX.items()
    )
    tv, tp, vp = _correlation_columns()
    # Expand the quadratic form of the inverse correlation matrix using cofactors.
    diagonal = temp**2 * (1 - vp**2) + vib**2 * (1 - tp**2) + pressure**2 * (1 - tv**2)
    cross_terms = temp * vib * (tp * vp - tv) + pressure * (
        temp * (tv * vp - tp) + vib * (tv * tp - vp)
    )
    distance = F.when(
        F.col("is_usable"),
        F.try_divide(diagonal + 2 * cross_terms, _correlation_determinant()),
    )
    return (
        look_up(usable(readings, *SIGNALS), models, ["device_id"], "left")
        .select(
            *READING_KEY,
            F.zeroifnull("training_count").alias("training_count"),
            distance.alias("distance_squared"),
        )
        .withColumn(
            "is_anomaly", exceeds(F.col("distance_squared"), MAX_DISTANCE_SQUARED)
        )
    )


def fit_and_test(readings: DataFrame, lake: Lake) -> DataFrame:
    """Fit on all but the latest day, save the models, and score the holdout day with the saved models."""
    is_train = F.col("event_time") < get_holdout_start(readings)
    return score(
        readings.filter(~is_train), lake.save(NAME, fit(readings.filter(is_train)))
    )


def apply_stored(readings: DataFrame, lake: Lake) -> DataFrame:
    """Score `readings` with the saved models."""
    return score(readings, lake.load(NAME, fit(readings).schema))


def _correlation_columns() -> tuple[Column, Column, Column]:
    return (
        F.col("temp_vib_corr"),
        F.col("temp_pressure_corr"),
        F.col("vib_pressure_corr"),
    )


def _correlation_determinant() -> Column:
    tv, tp, vp = _correlation_columns()
    return 1 + 2 * tv * tp * vp - tv**2 - tp**2 - vp**2
