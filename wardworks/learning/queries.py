"""Queries that train each model on the earlier requests in a data directory and evaluate it on the later ones.

Models and their evaluation metrics are saved to scratch space, and the metrics are logged.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wardworks.functions.dates import timestamp_ntz_lit
from wardworks.inputs import read_requests
from wardworks.learning import area_clusters, duplicates, forecast, resolution_time
from wardworks.models.calendar import FIRST_DAY
from wardworks.operators.frames import literal_rows, run_concurrently
from wardworks.storage.scratch import checkpoint, create_scratch_dir
from wardworks.storage.tables import Table, overwrite_table

_log = logging.getLogger(__name__)

# Train/test split: train only on data known before this time, and evaluate on requests created at or after it.
CUTOFF = datetime(2025, 1, 1)


def _is_held_out() -> Column:
    return col("created_date") >= timestamp_ntz_lit(CUTOFF)


def _report_accuracy(metrics_df: DataFrame, output_dir: str) -> None:
    _log.info(
        "Accuracy of %s: %s",
        output_dir,
        overwrite_table(metrics_df, f"{output_dir}/accuracy").first().asDict(),
    )


def predict_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual hours to complete each request created since the cutoff."""
    output_dir = create_scratch_dir(spark, "resolution_time_model")
    requests_df = checkpoint(
        read_requests(spark, data_dir, *resolution_time.INPUT_COLUMNS)
    )
    train_df = resolution_time.build_training_examples(requests_df, CUTOFF)
    model = resolution_time.train(train_df)
    scored_df = resolution_time.score(model, requests_df.filter(_is_held_out()))
    run_concurrently(
        spark,
        lambda: model.save(f"{output_dir}/model"),
        lambda: _report_accuracy(
            resolution_time.evaluate(scored_df, train_df), output_dir
        ),
    )
    return scored_df


def predict_duplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate probability and the source's flag for each request created since the cutoff."""
    output_dir = create_scratch_dir(spark, "duplicate_model")
    features_df = checkpoint(
        duplicates.build_intake_features(
            read_requests(spark, data_dir, *duplicates.INPUT_COLUMNS)
        )
    )
    model = duplicates.train(features_df.filter(~_is_held_out()))
    scored_df = duplicates.score(model, features_df.filter(_is_held_out()))
    _, auc = run_concurrently(
        spark,
        lambda: model.save(f"{output_dir}/model"),
        lambda: duplicates.area_under_curve(scored_df),
    )
    _report_accuracy(
        literal_rows(spark, [(auc,)], "area_under_curve double"), output_dir
    )
    return scored_df


def forecast_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast, actual and prior-year monthly demand per service type for the year starting at the cutoff."""
    forecast_df = forecast.forecast_year(
        read_requests(spark, data_dir, "sr_type"), FIRST_DAY.year, CUTOFF.year
    )
    _report_accuracy(
        forecast.evaluate(forecast_df), create_scratch_dir(spark, "forecast")
    )
    return forecast_df


def cluster_area_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group community areas into five clusters with similar service type distributions."""
    clusters = area_clusters.cluster_areas(
        read_requests(spark, data_dir, "community_area_id", "sr_type")
    )
    Table(spark, create_scratch_dir(spark, "cluster_profiles")).replace(
        clusters.profiles
    )
    return clusters.areas
