"""Linear models on categorical features, as Spark ML pipelines."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.sql import DataFrame

# Feature hashing needs no vocabulary, bounds the model size, and gives null and unseen categories no weight.
_HASHED_FEATURES = 1 << 15


def fit_on_categories(
    estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit the estimator on a hashed one-hot encoding of the categorical features."""
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        numFeatures=_HASHED_FEATURES,
        outputCol="features",
    )
    return Pipeline(stages=[hasher, estimator]).fit(train_df)


def constant_model(prediction: float) -> PipelineModel:
    """Create a fallback model with a constant `prediction`, for empty training data or constant labels."""
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {float(prediction)!r}D AS prediction FROM __THIS__"
            )
        ]
    )
