"""Predict a request's resolution time at intake.

Durations span orders of magnitude, so the model is additive in ln(1 + hours): type, area, channel and
timing each have a multiplicative effect on the duration.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    month,
    percentile_approx,
)

from wardworks.analyses.resolution import completion_hours, get_completed_requests
from wardworks.functions.dates import timestamp_ntz_lit, day_of_week
from wardworks.learning.categorical import constant_model, fit_on_categories
from wardworks.operators.frames import scalar
from wardworks.schemas import REQUEST_KEY
from wardworks.storage.scratch import checkpoint

INPUT_COLUMNS = (
    "sr_number",
    "sr_type",
    "community_area_id",
    "origin",
    "created_date",
    "status",
    "closed_date",
)
FEATURES = ("sr_type", "community_area_id", "origin", "month", "weekday")


def _with_features(requests_df: DataFrame) -> DataFrame:
    return requests_df.withColumns(
        {"month": month("created_date"), "weekday": day_of_week(col("created_date"))}
    )


def build_training_examples(requests_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the features and `hours` of the requests completed before the cutoff."""
    completed_df = get_completed_requests(requests_df).filter(
        col("closed_date") < timestamp_ntz_lit(cutoff)
    )
    return _with_features(completed_df).select(*FEATURES, "hours")


def train(train_df: DataFrame) -> PipelineModel:
    """Fit the model. Rows with identical features are aggregated so iteration cost does not grow with request count."""
    weighted_df = checkpoint(
        train_df.groupBy(*FEATURES).agg(
            avg(log1p("hours")).alias("label"), count("*").alias("weight")
        )
    )
    min_label, max_label = weighted_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return constant_model(min_label or 0.0)
    regression = LinearRegression(
        weightCol="weight", regParam=0.01, maxIter=50, tol=1e-5
    )
    return fit_on_categories(regression, weighted_df, FEATURES)


def score(model: PipelineModel, requests_df: DataFrame) -> DataFrame:
    """Return each request's `predicted_hours`, and its `actual_hours` if it is completed."""
    return model.transform(_with_features(requests_df)).select(
        REQUEST_KEY,
        expm1(greatest("prediction", lit(0.0))).alias("predicted_hours"),
        completion_hours().alias("actual_hours"),
    )


def evaluate(scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error in ln(1 + hours) for the model and for a training-median baseline."""
    median = scalar(train_df, percentile_approx("hours", 0.5)) or 0.0

    def compute_log_mae(predicted_hours: Column) -> Column:
        return avg(F.abs(log1p(predicted_hours) - log1p("actual_hours")))

    return scored_df.agg(
        count("actual_hours").alias("requests"),
        compute_log_mae(col("predicted_hours")).alias("model_error"),
        compute_log_mae(lit(median)).alias("baseline_error"),
    )
