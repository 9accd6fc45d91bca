"""Predict the probability that a request failed from its host and bytes transferred."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.models.logistic import ProbabilityModel
from linemill.plans.traffic import is_failed_request, normalized_host

# Feature hashing gives the model a fixed size and lets it score unseen hosts.
N_FEATURES = 2**16
FEATURE_COLUMNS = ["host_name", "up_size", "down_size"]


def fit_failure_model(records: DataFrame) -> ProbabilityModel:
    """Fit a coefficient for each host and each upload and download size bucket.

    Records with identical features and label are pre-aggregated, so training iterates over far fewer rows.
    """
    example_counts = (
        _with_feature_columns(records)
        .groupBy(*FEATURE_COLUMNS, is_failed_request().alias("label"))
        .count()
    )
    return ProbabilityModel.fit(_with_hashed_features(example_counts))


def score_failures(model: ProbabilityModel, records: DataFrame) -> DataFrame:
    """Add ``score``, the predicted failure probability. The request status is not used as a feature."""
    return model.score(_with_hashed_features(_with_feature_columns(records))).drop(
        *FEATURE_COLUMNS
    )


def _with_feature_columns(records: DataFrame) -> DataFrame:
    def size_bucket(bytes_col: str) -> Column:
        return F.floor(F.log2(F.greatest(bytes_col, F.lit(0)) + 1.0))

    return records.withColumns(
        dict(
            zip(
                FEATURE_COLUMNS,
                [normalized_host(), size_bucket("up_flow"), size_bucket("down_flow")],
            )
        )
    )


def _with_hashed_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=N_FEATURES,
        inputCols=FEATURE_COLUMNS,
        categoricalCols=FEATURE_COLUMNS,
        outputCol="features",
    )
    return hasher.transform(df)
