"""Flag likely duplicate requests at intake.

The main signal is how recently the same service type was requested at the same address or nearby.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    least,
    lit,
    log2,
    posexplode,
    rint,
    upper,
    when,
    xxhash64,
)

from wardworks.analyses.places import POINT, has_coordinates
from wardworks.functions.dates import hours_between
from wardworks.functions.logic import present
from wardworks.learning.categorical import constant_model, fit_on_categories
from wardworks.operators.frames import scalar
from wardworks.operators.sequences import with_predecessor
from wardworks.schemas import REQUEST_KEY
from wardworks.storage.scratch import checkpoint

INPUT_COLUMNS = (
    "sr_number",
    "created_date",
    "sr_type",
    "origin",
    "street_address",
    *POINT,
    "is_duplicate",
)
FEATURES = ("sr_type", "origin", "address_gap", "nearby_gap")

# Two points within this distance share a cell in at least one of three diagonally offset grids with cells 3x as wide.
_NEARBY_FEET = 300
_GRIDS = 3

# Time gaps are bucketed by log2 of their hours. The last bucket means 'over half a year, or no previous request'.
_MAX_GAP_BUCKET = 12


def _location_keys() -> Column:
    """Hash the service type with the address, then with each grid cell. Missing locations get a per-request key."""
    fallback_key = xxhash64(REQUEST_KEY)
    address_key = when(
        col("street_address") != "", xxhash64("sr_type", upper("street_address"))
    )
    cell_keys = [
        when(
            has_coordinates(),
            xxhash64(
                "sr_type",
                *(rint((col(axis) / _NEARBY_FEET + offset) / _GRIDS) for axis in POINT)
            ),
        )
        for offset in range(_GRIDS)
    ]
    return array(*(coalesce(key, fallback_key) for key in [address_key, *cell_keys]))


def build_intake_features(requests_df: DataFrame) -> DataFrame:
    """Build the features and label for each request with a `created_date`. Features never use later requests."""
    passthrough_cols = (
        REQUEST_KEY,
        "created_date",
        "sr_type",
        "origin",
        "is_duplicate",
    )
    locations_df = requests_df.filter(present("created_date")).select(
        *passthrough_cols, posexplode(_location_keys()).alias("scope", "place")
    )
    gap_hours = hours_between(col("previous.created_date"), col("created_date"))
    gap_bucket = least(floor(log2(gap_hours + 1)), lit(_MAX_GAP_BUCKET))
    is_address = col("scope") == 0
    return (
        with_predecessor(
            locations_df, ["scope", "place"], "created_date", REQUEST_KEY, "previous"
        )
        .groupBy(*passthrough_cols)
        .agg(
            F.min(when(is_address, gap_bucket)).alias("address_gap"),
            F.min(when(~is_address, gap_bucket)).alias("nearby_gap"),
        )
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit the model on `build_intake_features` output, aggregated into weighted rows by features and label."""
    label = col("is_duplicate").cast("double").alias("label")
    weighted_df = checkpoint(
        train_df.groupBy(*FEATURES, label).agg(count("*").alias("weight"))
    )
    if scalar(weighted_df, count_distinct("label")) < 2:
        return constant_model(scalar(weighted_df, F.max("label")) or 0.0)
    classifier = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=50, tol=1e-4
    )
    return fit_on_categories(classifier, weighted_df, FEATURES)


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Return each request's `duplicate_score` (0 to 1) and the source's `is_duplicate` flag."""
    predictions_df = model.transform(features_df)
    probability = (
        vector_to_array("probability")[1]
        if "probability" in predictions_df.columns
        else col("prediction")
    )
    return predictions_df.select(
        REQUEST_KEY, probability.alias("duplicate_score"), "is_duplicate"
    )


def area_under_curve(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC of the scored requests, or None if either class is missing."""
    counts_df = checkpoint(
        scored_df.groupBy(
            "duplicate_score", col("is_duplicate").cast("double").alias("label")
        ).count()
    )
    if scalar(counts_df, count_distinct("label")) < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="duplicate_score", weightCol="count", numBins=0
    )
    return evaluator.evaluate(counts_df)
