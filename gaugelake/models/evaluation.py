"""Holdout split and model evaluation metrics."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import MICROS_PER_DAY, timestamp_literal, period_start
from gaugelake.operators.readings import filter_finite
from gaugelake.sources.lake import Lake

log = logging.getLogger(__name__)

# Scores are ranked within bins on a natural log scale, so no single task has to sort them all.
_BINS_PER_LOG_UNIT = 256


def get_holdout_start(readings: DataFrame) -> Column:
    """Return the start of the day of the latest usable reading. Models train only on earlier data."""
    start_micros = (
        filter_finite(readings)
        .agg(F.unix_micros(period_start(F.max("event_time"), MICROS_PER_DAY)))
        .first()[0]
    )
    return timestamp_literal(start_micros)


def area_under_roc(scored_df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return a single row with the exact ROC AUC of a non-negative score.

    Ties get half credit and unlabelled rows are ignored. The AUC is null unless both classes are present.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")

    def count_negatives_below(order_col: str, *partition_cols: str) -> Column:
        preceding = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(negatives).over(preceding)).cast("double")

    totals = [F.sum(name).alias(name) for name in ("positives", "negatives", "wins")]
    return (
        scored_df.groupBy(score_col)
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
        .withColumn("band", F.floor(F.ln(score_col) * _BINS_PER_LOG_UNIT))
        .withColumn(
            "wins",
            positives * (count_negatives_below(score_col, "band") + negatives / 2),
        )
        .groupBy("band")
        .agg(*totals)
        .withColumn("wins", F.col("wins") + positives * count_negatives_below("band"))
        .agg(*totals)
        .select(
            positives,
            negatives,
            F.try_divide("wins", positives.cast("double") * negatives).alias(
                "area_under_roc"
            ),
        )
    )


def save_metrics(lake: Lake, model_name: str, metrics: DataFrame) -> None:
    """Save a single row of metrics to the `<model_name>_metrics` table and log it."""
    saved_metrics = lake.save(f"{model_name}_metrics", metrics)
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", model_name, saved_metrics.first().asDict())
