"""Cluster devices with similar operating ranges using k-means on their signal means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gaugelake.functions.stats import varies
from gaugelake.operators.readings import usable
from gaugelake.schemas import DOUBLE, SIGNAL_BY_PREFIX, SIGNALS, schema
from gaugelake.sources.lake import Lake
from gaugelake.sources.tables import create_literal_df
from gaugelake.sources.workspace import materialize

NAME = "behaviour_clusters"
MEAN_COLUMNS = tuple(f"{prefix}_mean" for prefix in SIGNAL_BY_PREFIX)
_VECTOR = ArrayType(DOUBLE)
CLUSTER_MODEL_SCHEMA = schema(
    offsets=_VECTOR, scales=_VECTOR, centres=ArrayType(_VECTOR)
)
_MAX_ITERATIONS = 200


def compute_device_means(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Compute signal means for each device with at least `min_readings` usable readings."""
    means = (F.avg(signal).alias(name) for signal, name in zip(SIGNALS, MEAN_COLUMNS))
    return (
        usable(readings, *SIGNALS)
        .groupBy("device_id")
        .agg(F.count("*").alias("count"), *means)
        .filter(F.col("count") >= min_readings)
        .drop("count")
    )


def fit(means: DataFrame, num_clusters: int = 4, restarts: int = 3) -> dict:
    """Fit the feature scaling and cluster centres, and return a `CLUSTER_MODEL_SCHEMA` record.

    K-means can converge to a poor local optimum, so the best of several seeded runs is kept.
    """
    stddevs = (
        F.when(varies(name), F.stddev_pop(name)).otherwise(0.0) for name in MEAN_COLUMNS
    )
    device_count, offsets, scales = means.agg(
        F.count("*"), F.array(*map(F.avg, MEAN_COLUMNS)), F.array(*stddevs)
    ).first()
    model = {
        "offsets": offsets,
        "scales": scales,
        "centres": [[0.0] * len(MEAN_COLUMNS)],
    }
    if device_count:
        features_df = means.select(
            array_to_vector(F.array(*_standardise_features(model))).alias("features")
        )
        # The default solver fails if there are fewer distinct points than clusters.
        k_means = KMeans(
            k=num_clusters, maxIter=_MAX_ITERATIONS, tol=1e-9, solver="row"
        )
        candidates = (
            k_means.fit(features_df, {k_means.seed: seed}) for seed in range(restarts)
        )
        best = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
        model["centres"] = sorted(centre.tolist() for centre in best.clusterCenters())
    return model


def assign_clusters(means: DataFrame, model: dict) -> DataFrame:
    """Add the nearest centre's `cluster_id` and the `distance` to it."""
    features = _standardise_features(model)
    candidates = (
        F.struct(
            F.sqrt(
                sum((feature - coord) ** 2 for feature, coord in zip(features, centre))
            ).alias("distance"),
            F.lit(index).alias("cluster_id"),
        )
        for index, centre in enumerate(model["centres"])
    )
    nearest = means.withColumn("nearest", F.array_min(F.array(*candidates)))
    return nearest.select(*means.columns, "nearest.cluster_id", "nearest.distance")


def fit_and_assign(readings: DataFrame, lake: Lake) -> DataFrame:
    """Fit and save the scaling and centres, then assign devices to clusters using the saved model."""
    means = materialize(compute_device_means(readings))
    model_df = lake.save(
        NAME, create_literal_df(lake.spark, [fit(means)], CLUSTER_MODEL_SCHEMA)
    )
    return assign_clusters(means, model_df.first().asDict())


def apply_stored(readings: DataFrame, lake: Lake) -> DataFrame:
    """Assign the devices in `readings` to the saved clusters."""
    return assign_clusters(
        compute_device_means(readings),
        lake.load(NAME, CLUSTER_MODEL_SCHEMA).first().asDict(),
    )


def _standardise_features(model: dict) -> list[Column]:
    return [
        (F.col(name) - offset) / scale if scale else F.lit(0.0)
        for name, offset, scale in zip(MEAN_COLUMNS, model["offsets"], model["scales"])
    ]
