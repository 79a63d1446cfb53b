"""Registry of models by name, used by the CLI."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugelake.models import (
    clusters,
    covariance,
    early_warning,
    forecast,
    normal_range,
    spikes,
)
from gaugelake.sources import datasets
from gaugelake.sources.lake import Lake


@dataclass(frozen=True)
class Model:
    """Entry points for training and saving a model, and for applying the saved model to new readings."""

    train: Callable[[DataFrame, Lake], DataFrame]
    apply: Callable[[DataFrame, Lake], DataFrame]


def _train_early_warning(readings: DataFrame, lake: Lake) -> DataFrame:
    return early_warning.train_and_test(
        readings, datasets.read(lake.spark, lake, "incidents"), lake
    )


MODELS = {
    spikes.NAME: Model(spikes.train_and_test, spikes.apply_stored),
    normal_range.NAME: Model(normal_range.fit_and_score, normal_range.apply_stored),
    covariance.NAME: Model(covariance.fit_and_test, covariance.apply_stored),
    early_warning.NAME: Model(_train_early_warning, early_warning.apply_stored),
    forecast.NAME: Model(forecast.train_and_test, forecast.apply_stored),
    clusters.NAME: Model(clusters.fit_and_assign, clusters.apply_stored),
}
