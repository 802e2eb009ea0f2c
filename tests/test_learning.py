"""Tests for the ML models: holdout accuracy, data leakage, and behaviour with insufficient training data."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_same_rows
from tests.support.rows import create_df
from wardworks.functions.dates import timestamp_ntz_lit
from wardworks.inputs import read_raw
from wardworks.learning import (
    area_clusters,
    duplicates,
    forecast,
    queries,
    resolution_time,
)
from wardworks.models.staging import current_requests


@pytest.fixture(scope="module")
def requests(spark, sample_dir):
    return current_requests(read_raw(spark, sample_dir)).checkpoint()


def is_held_out():
    return col("created_date") >= timestamp_ntz_lit(queries.CUTOFF)


def test_resolution_model_beats_median_baseline_on_holdout(spark, sample_dir, requests):
    scored_df = queries.predict_resolution_time(spark, sample_dir)
    assert (
        scored_df.filter("predicted_hours >= 0").count()
        == requests.filter(is_held_out()).count()
    )
    metrics = resolution_time.evaluate(
        scored_df, resolution_time.build_training_examples(requests, queries.CUTOFF)
    ).first()
    assert metrics.model_error < 0.6 * metrics.baseline_error


def test_saved_resolution_model_scores_without_target_leakage(requests, tmp_path):
    model = resolution_time.train(
        resolution_time.build_training_examples(requests, queries.CUTOFF)
    )
    model.save(str(tmp_path / "model"))
    holdout_df = requests.filter(is_held_out())
    intake_df = holdout_df.withColumns(
        {
            "status": lit("OPEN"),
            "closed_date": timestamp_ntz_lit(None),
            "last_modified_date": timestamp_ntz_lit(None),
        }
    )
    assert_same_rows(
        resolution_time.score(
            PipelineModel.load(str(tmp_path / "model")), intake_df
        ).drop("actual_hours"),
        resolution_time.score(model, holdout_df).drop("actual_hours"),
    )


def test_duplicate_classifier_exceeds_auc_threshold_on_holdout(
    spark, sample_dir, requests
):
    scored_df = queries.predict_duplicate(spark, sample_dir)
    scores, labels = (
        np.array(values)
        for values in zip(*scored_df.drop("sr_number").collect(), strict=True)
    )
    assert len(scores) == requests.filter(is_held_out()).count()
    auc = (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
    assert auc > 0.85
    assert duplicates.area_under_curve(scored_df) == pytest.approx(auc)


def test_duplicate_features_do_not_leak_future_data(requests):
    assert_same_rows(
        duplicates.build_intake_features(requests.filter(~is_held_out())),
        duplicates.build_intake_features(requests).filter(~is_held_out()),
    )


def test_models_predict_constants_for_empty_or_single_class_training_data(requests):
    untrained_model = resolution_time.train(
        resolution_time.build_training_examples(requests.limit(0), queries.CUTOFF)
    )
    assert_same_rows(
        resolution_time.score(untrained_model, requests)
        .select("predicted_hours")
        .distinct(),
        [(0.0,)],
    )
    features_df = duplicates.build_intake_features(requests).checkpoint()
    single_class_model = duplicates.train(features_df.filter("is_duplicate"))
    assert_same_rows(
        duplicates.score(single_class_model, features_df)
        .select("duplicate_score")
        .distinct(),
        [(1.0,)],
    )


def test_forecast_beats_prior_year_baseline_without_leakage(
    spark, sample_dir, requests
):
    forecast_df = queries.forecast_monthly_volume(spark, sample_dir)
    metrics = forecast.evaluate(forecast_df).first()
    assert metrics.model_error < 0.9 * metrics.baseline_error
    train_only_forecast_df = forecast.forecast_year(
        requests.filter(~is_held_out()), 2018, 2025
    )
    assert_same_rows(
        train_only_forecast_df.drop("actual_requests"),
        forecast_df.drop("actual_requests"),
    )


def build_area_profiles(requests_df):
    counts_by_area = defaultdict(Counter)
    for area, sr_type in (
        requests_df.select("community_area_id", "sr_type").dropna().collect()
    ):
        counts_by_area[area][sr_type] += 1
    sr_types = sorted(
        {sr_type for counts in counts_by_area.values() for sr_type in counts}
    )
    eligible = {
        area: counts
        for area, counts in counts_by_area.items()
        if area > 0 and counts.total() >= 10
    }
    return {
        area: np.array([counts[sr_type] for sr_type in sr_types]) / counts.total()
        for area, counts in eligible.items()
    }


def test_each_area_is_assigned_to_nearest_centroid(requests):
    profiles = build_area_profiles(requests)
    clusters = area_clusters.cluster_areas(requests, starts=2)
    rows = clusters.areas.collect()
    members = defaultdict(list)
    for row in rows:
        members[row.cluster_id].append(row.community_area_id)
    centroids = {
        label: np.mean([profiles[area] for area in areas], axis=0)
        for label, areas in members.items()
    }

    assert sorted(row.community_area_id for row in rows) == sorted(profiles)
    assert [min(areas) == label for label, areas in members.items()] == [True] * 5
    for row in rows:
        distances = {
            label: np.linalg.norm(profiles[row.community_area_id] - mean)
            for label, mean in centroids.items()
        }
        assert (
            row.distance
            == pytest.approx(distances[row.cluster_id])
            == min(distances.values())
        )
    assert_same_rows(
        clusters.profiles.groupBy("cluster_id").sum("mean_share"),
        [(label, 1.0) for label in centroids],
    )


@pytest.mark.parametrize("clusters", [3, 5])
def test_clustering_matches_brute_force_optimum_on_small_input(spark, clusters):
    rng = random.Random(3)
    requests_df = create_df(
        spark,
        [(area, rng.choice("abcd")) for area in range(1, 9) for _ in range(20)],
        "community_area_id int, sr_type string",
    )
    points = np.array(list(build_area_profiles(requests_df).values()))

    def compute_inertia(labels):
        groups = [points[np.array(labels) == label] for label in set(labels)]
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assignments = product(*(range(min(n + 1, clusters)) for n in range(len(points))))
    inertia = sum(
        row.distance**2
        for row in area_clusters.cluster_areas(requests_df, clusters).areas.collect()
    )
    assert inertia == pytest.approx(min(map(compute_inertia, assignments)))


def test_clustering_handles_areas_with_unique_service_types_in_large_input(spark):
    rng = random.Random(4)
    rows = [
        (area, rng.choice("abcdef") if area > 4 else f"own {area}")
        for area in range(1, 1205)
        for _ in range(12)
    ]
    areas_df = area_clusters.cluster_areas(
        create_df(spark, rows, "community_area_id int, sr_type string"), starts=2
    ).areas
    assert (areas_df.count(), areas_df.select("cluster_id").distinct().count()) == (
        1204,
        5,
    )


def test_identical_profiles_are_assigned_to_same_cluster(spark):
    rows = (
        [(1, "a")] * 10
        + [(2, "a")] * 30
        + [(3, "b")] * 10
        + [(4, "c")] * 9
        + [(-1, "c")] * 10
    )
    clusters = area_clusters.cluster_areas(
        create_df(spark, rows, "community_area_id int, sr_type string")
    )
    assert_same_rows(
        clusters.areas, [(1, 10, 1, 0.0), (2, 30, 1, 0.0), (3, 10, 3, 0.0)]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_resolution_time,
        queries.predict_duplicate,
        queries.forecast_monthly_volume,
        queries.cluster_area_profiles,
    ],
    ids=lambda query: query.__name__,
)
def test_estimates_are_finite_for_edge_cases_and_empty_for_empty_input(
    spark, awkward_dir, empty_dir, query
):
    df = query(spark, awkward_dir)
    estimates = np.array(
        df.select(*(name for name, dtype in df.dtypes if dtype == "double")).collect(),
        float,
    )
    assert estimates.size and np.isfinite(estimates).all() and (estimates >= 0).all()
    assert query(spark, empty_dir).isEmpty()
