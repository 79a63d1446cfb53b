"""Predict device incidents a few minutes before they start.

Faults are preceded by signal drift, so the features compare each signal's per-minute median
with the same device's earlier minutes. They never use future data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import MICROS_PER_MINUTE, truncate_to_minute, add_micros
from gaugelake.functions.stats import clamp
from gaugelake.models.evaluation import area_under_roc, get_holdout_start, save_metrics
from gaugelake.models.linear import Features, LinearModel, fit_classifier
from gaugelake.models.spikes import log_level
from gaugelake.operators.medians import compute_minute_medians
from gaugelake.schemas import SIGNAL_BY_PREFIX, SIGNALS, WINDOW_KEY
from gaugelake.sources.lake import Lake
from gaugelake.sources.workspace import materialize

NAME = "early_warning"
HORIZON_MINUTES = 5

# Relative change per unit of drift towards a fault: higher temperature and vibration, lower pressure.
_FAULT_STEP = {"temp": 0.05, "vib": 0.2, "pressure": -0.05}
_BASELINE_MINUTES = 45
_TREND_MINUTES = 6


def build_minute_features(readings: DataFrame) -> DataFrame:
    """Compute each signal's scaled deviation from its baseline and recent average, per device and minute."""
    device_window = Window.partitionBy("device_id").orderBy(
        F.unix_micros("window_start")
    )
    frames = {
        "excess": device_window.rowsBetween(-_BASELINE_MINUTES, -1),
        "trend": device_window.rangeBetween(-_TREND_MINUTES * MICROS_PER_MINUTE, -1),
    }
    log_levels = {
        prefix: log_level(f"{signal}_median")
        for prefix, signal in SIGNAL_BY_PREFIX.items()
    }
    deviations = (
        ((F.col(prefix) - F.avg(prefix).over(frame)) / scale).alias(f"{prefix}_{name}")
        for prefix, scale in _FAULT_STEP.items()
        for name, frame in frames.items()
    )
    return (
        compute_minute_medians(readings, *SIGNALS)
        .withColumns(log_levels)
        .select(*WINDOW_KEY, *deviations)
    )


def features() -> Features:
    """Build piecewise linear features, split at two units to distinguish developing and active faults."""
    columns: dict[str, Column] = {}
    for name in (
        f"{prefix}_{kind}" for prefix in _FAULT_STEP for kind in ("excess", "trend")
    ):
        columns[name] = clamp(F.col(name), 2.0)
        columns[f"{name}_beyond"] = F.greatest(clamp(F.col(name), 5.0) - 2, F.lit(0.0))
    return columns


def with_labels(features_df: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add `incident_follows`: whether one of the device's incidents starts within the horizon."""
    lead_minutes = F.explode(F.sequence(F.lit(1), F.lit(HORIZON_MINUTES))).alias(
        "ahead"
    )
    label_minute = add_micros(
        truncate_to_minute("started_at"), -F.col("ahead") * MICROS_PER_MINUTE
    )
    positive_labels = (
        incidents.select("device_id", "started_at", lead_minutes)
        .select(
            "device_id",
            label_minute.alias("window_start"),
            F.lit(True).alias("incident_follows"),
        )
        .distinct()
    )
    return features_df.join(positive_labels, list(WINDOW_KEY), "left").fillna(
        {"incident_follows": False}
    )


def train_and_test(readings: DataFrame, incidents: DataFrame, lake: Lake) -> DataFrame:
    """Train on all but the latest day, save the model, and score the holdout day with the saved model."""
    holdout_start = get_holdout_start(readings)
    labelled_df = materialize(with_labels(build_minute_features(readings), incidents))

    # Exclude the last minutes before midnight, whose labels would leak incidents from the holdout day.
    train_df = labelled_df.filter(
        add_micros("window_start", HORIZON_MINUTES * MICROS_PER_MINUTE) < holdout_start
    )
    fit_classifier(train_df, features(), "incident_follows").save(lake, NAME)
    holdout_df = labelled_df.filter(F.col("window_start") >= holdout_start)
    scored_df = holdout_df.select(*WINDOW_KEY, "incident_follows", _predict_risk(lake))
    save_metrics(lake, NAME, area_under_roc(scored_df, "risk", "incident_follows"))
    return scored_df


def apply_stored(readings: DataFrame, lake: Lake) -> DataFrame:
    """Predict the `risk` of an upcoming incident per device and minute using the saved model."""
    risk = _predict_risk(lake)
    return build_minute_features(readings).select(*WINDOW_KEY, risk)


def _predict_risk(lake: Lake) -> Column:
    return LinearModel.load(lake, NAME).probability(features()).alias("risk")
