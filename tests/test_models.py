"""Tests for the ML models, covering accuracy on a held-out day and data leakage."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugelake.models import clusters, early_warning, forecast, normal_range
from gaugelake.models.catalog import MODELS
from gaugelake.models.evaluation import area_under_roc
from gaugelake.plans import learning
from gaugelake.schemas import BOOLEAN, DOUBLE, SIGNALS, schema
from gaugelake.sources import datasets
from tests.awkward import DAY
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    group_rows,
    truncate_to_minute,
    collect_rows,
    read_usable_rows,
)

# HELD_OUT is the start of the last day in the edge-case dataset; CUT falls midway through that day's readings.
HELD_OUT, CUT = at(2 * DAY), at(3 * DAY - 8)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def compute_roc_auc(scored_rows: list[tuple]) -> float:
    positives, negatives = (
        np.sort([score for score, label in scored_rows if label is target])
        for target in (True, False)
    )
    u_statistic = (
        sum(
            np.searchsorted(negatives, positives, side).sum()
            for side in ("left", "right")
        )
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


def read_stored_metrics(spark, lake, model_name: str):
    return spark.read.parquet(
        lake.settings.path(f"{model_name}_metrics"), recursiveFileLookup=True
    ).first()


def shift_signals_after(readings_df, cutoff):
    should_shift = F.col("event_time") >= F.lit(cutoff)
    return readings_df.withColumns(
        {name: F.col(name) + F.when(should_shift, 9).otherwise(0) for name in SIGNALS}
    )


def test_roc_auc_counts_ties_as_half(spark):
    rng = random.Random(2)
    scores = [0.0, 1e-9, 0.5, 0.5001, 0.5002, 7.0, 1e9]
    scored_rows = [
        (rng.choice(scores), rng.choice([True, False, None])) for _ in range(300)
    ]
    auc_df = area_under_roc(
        make_df(spark, scored_rows, schema(score=DOUBLE, label=BOOLEAN)),
        "score",
        "label",
    )
    assert auc_df.first().area_under_roc == pytest.approx(compute_roc_auc(scored_rows))


def test_anomaly_scores_meet_auc_threshold(spark, data_dirs, lake):
    scored_df = normal_range.fit_and_score(
        datasets.read(spark, data_dirs["fleet"], "sensor_readings"), lake
    )
    auc = compute_roc_auc(collect_rows(scored_df, "anomaly_score", "injected_anomaly"))
    assert auc >= 0.95
    assert read_stored_metrics(
        spark, lake, normal_range.NAME
    ).area_under_roc == pytest.approx(auc)


def test_anomaly_scores_are_finite_and_independent_of_labels(
    data_dirs, awkward_table, lake
):
    readings_df = awkward_table("sensor_readings")
    unlabelled_df = readings_df.withColumn(
        "injected_anomaly", F.lit(None).cast("boolean")
    )
    labelled_scores, unlabelled_scores = (
        collect_rows(normal_range.fit_and_score(df, lake).drop("injected_anomaly"))
        for df in (readings_df, unlabelled_df)
    )
    assert sorted(row[:2] for row in labelled_scores) == [
        row[:2] for row in read_usable_rows(data_dirs["awkward"])
    ]
    assert all(math.isfinite(row[2]) for row in labelled_scores)
    assert_rows_equal(labelled_scores, unlabelled_scores)


@pytest.mark.parametrize("kind", ["fleet", "awkward"])
def test_squared_mahalanobis_distances_match_numpy(spark, data_dirs, kind):
    rows = read_usable_rows(data_dirs[kind])
    holdout_date = max(row[1] for row in rows).date()
    expected = []
    for device, device_rows in group_rows(rows, lambda row: row[0]).items():
        train_features = np.array(
            [
                row[2:5]
                for row in device_rows
                if row[1].date() < holdout_date and not row[5]
            ]
        )
        is_trainable = (
            len(train_features) >= 30 and np.ptp(train_features, axis=0).all()
        )
        has_model = (
            is_trainable and np.linalg.det(np.corrcoef(train_features.T)) >= 1e-6
        )
        if has_model:
            mean = train_features.mean(axis=0)
            inv_cov = np.linalg.inv(np.cov(train_features.T))
        for row in (row for row in device_rows if row[1].date() == holdout_date):
            distance = (
                float((row[2:5] - mean) @ inv_cov @ (row[2:5] - mean))
                if has_model
                else None
            )
            expected.append(
                (
                    device,
                    row[1],
                    len(train_features),
                    distance,
                    bool(has_model) and distance > 14.16,
                )
            )
    assert_rows_equal(
        learning.multivariate_baseline_model(spark, data_dirs[kind]), expected
    )


def test_early_warning_meets_auc_threshold(spark, large_dir, lake):
    readings_df, incidents_df = (
        datasets.read(spark, large_dir, name)
        for name in ("sensor_readings", "incidents")
    )
    predictions = collect_rows(
        early_warning.train_and_test(readings_df, incidents_df, lake)
    )
    incident_starts = group_rows(
        collect_rows(incidents_df.select("device_id", "started_at").dropna()),
        lambda row: row[0],
    )
    for device, minute, label, risk in predictions:
        lead_times = [
            (start - minute).total_seconds()
            for _, start in incident_starts.get(device, [])
        ]
        assert (
            label == any(60 <= lead_time < 360 for lead_time in lead_times)
            and 0 <= risk <= 1
        )

    auc = compute_roc_auc([(risk, label) for *_, label, risk in predictions])
    assert auc >= 0.7
    assert read_stored_metrics(
        spark, lake, early_warning.NAME
    ).area_under_roc == pytest.approx(auc)


def test_early_warning_does_not_leak_future_readings_or_holdout_labels(
    awkward_table, lake
):
    readings_df = awkward_table("sensor_readings")
    incidents_df = awkward_table("incidents")
    train_incidents_df = incidents_df.filter(F.col("started_at") < F.lit(HELD_OUT))
    original_df, perturbed_df = (
        early_warning.train_and_test(*inputs, lake).filter(
            F.col("window_start") < F.lit(CUT)
        )
        for inputs in (
            (readings_df, incidents_df),
            (shift_signals_after(readings_df, CUT), train_incidents_df),
        )
    )
    expected = collect_rows(original_df.drop("incident_follows"))
    assert len({row[2] for row in expected}) > 10
    assert_rows_equal(perturbed_df.drop("incident_follows"), expected)


def test_forecast_outperforms_naive_baseline(spark, large_dir, lake):
    forecasts_df = forecast.train_and_test(
        datasets.read(spark, large_dir, "sensor_readings"), lake
    )
    actual, baseline, predicted = np.array(
        collect_rows(forecasts_df, "temp_mean", "previous_mean", "forecast")
    ).T
    rmses = [
        np.sqrt(np.mean((y_pred - actual) ** 2)) for y_pred in (predicted, baseline)
    ]
    assert len(actual) >= 5000 and rmses[0] <= 0.95 * rmses[1]
    assert list(read_stored_metrics(spark, lake, forecast.NAME)) == pytest.approx(rmses)


def test_forecast_does_not_leak_target_minute(data_dirs, awkward_table, lake):
    readings_df = awkward_table("sensor_readings")
    original_rows, perturbed_rows = (
        collect_rows(forecast.train_and_test(df, lake))
        for df in (readings_df, shift_signals_after(readings_df, CUT))
    )
    assert_rows_equal(
        *(
            [(*row[:2], row[4]) for row in rows if row[1] <= CUT]
            for rows in (original_rows, perturbed_rows)
        )
    )

    rows_by_window = group_rows(
        read_usable_rows(data_dirs["awkward"]),
        lambda row: (row[0], truncate_to_minute(row[1])),
    )
    means = {
        key: np.mean([row[2] for row in rows]) for key, rows in rows_by_window.items()
    }
    one_minute = at(1) - at(0)
    expected = [
        (device, minute, mean, means[device, minute - one_minute])
        for (device, minute), mean in means.items()
        if minute >= HELD_OUT and (device, minute - one_minute) in means
    ]
    assert_rows_equal([row[:4] for row in original_rows], expected)


@pytest.mark.parametrize("size", ["large", "awkward"])
def test_devices_are_assigned_to_nearest_centroid(spark, data_dirs, large_dir, size):
    rows = collect_rows(
        learning.device_behaviour_clusters(spark, data_dirs.get(size, large_dir))
    )
    means, cluster_ids, distances = (
        np.array([row[1:4] for row in rows]),
        *np.array([row[4:] for row in rows]).T,
    )
    points = (means - means.mean(axis=0)) / means.std(axis=0)
    centroids = {
        cluster_id: points[cluster_ids == cluster_id].mean(axis=0)
        for cluster_id in set(cluster_ids)
    }

    assert set(centroids) <= {0, 1, 2, 3}
    for point, cluster_id, distance in zip(points, cluster_ids, distances):
        assert distance == pytest.approx(
            np.linalg.norm(point - centroids[cluster_id]), abs=1e-9
        )
        assert (
            distance
            <= min(np.linalg.norm(point - centroid) for centroid in centroids.values())
            + 1e-9
        )
    assert np.mean(distances**2) <= 1


def test_clustering_handles_single_device(awkward_table, lake):
    assignments_df = clusters.fit_and_assign(
        awkward_table("sensor_readings").filter("device_id = 'a'"), lake
    )
    assert collect_rows(assignments_df, "device_id", "cluster_id", "distance") == [
        ("a", 0, 0.0)
    ]


@pytest.mark.parametrize("name", MODELS)
def test_saved_model_reproduces_training_run_predictions(
    data_dirs, awkward_table, lake, name
):
    lake = lake.with_settings(
        incidents_path=f"{data_dirs['awkward']}/incidents.parquet"
    )
    readings_df = awkward_table("sensor_readings")
    with pytest.raises(FileNotFoundError, match=name):
        MODELS[name].apply(readings_df, lake)
    train_output_df = MODELS[name].train(readings_df, lake)
    scored_df = MODELS[name].apply(readings_df, lake)
    join_keys = [
        key
        for key in ("device_id", "event_time", "window_start")
        if key in scored_df.columns
    ]
    assert not train_output_df.isEmpty()
    assert_rows_equal(
        scored_df.join(train_output_df.select(*join_keys), join_keys, "semi"),
        collect_rows(train_output_df, *scored_df.columns),
    )


@pytest.mark.parametrize(
    "plan",
    [
        learning.spike_classifier,
        learning.unsupervised_anomaly_scores,
        learning.multivariate_baseline_model,
        learning.incident_early_warning,
        learning.temperature_forecast,
        learning.device_behaviour_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, data_dirs, plan):
    assert plan(spark, data_dirs["empty"]).isEmpty()
