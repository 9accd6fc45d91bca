"""Logistic regression on count-weighted examples, shared by the models that predict a probability."""

from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.scratch import checkpoint

# Predicted probabilities are clipped so they are never exactly 0 or 1.
MIN_PROBABILITY = 1e-6
MAX_ITERATIONS = 100
TOLERANCE = 1e-4


@dataclass(frozen=True)
class ProbabilityModel:
    """A fitted logistic regression, falling back to a smoothed base rate if the training data lacks either class."""

    regression: LogisticRegressionModel | None
    base_rate: float

    @classmethod
    def fit(
        cls, examples: DataFrame, prior_weight: float = 1.0, **estimator_params: Any
    ) -> "ProbabilityModel":
        """Fit on ``features`` and a boolean ``label``, weighted by ``count``, the number of identical examples.

        All coefficients share a zero-mean Gaussian prior (L2 penalty) with precision ``prior_weight``. It limits
        overfitting on rare features and weakens as the data grows. ``estimator_params`` go to ``LogisticRegression``.
        """
        train_df = checkpoint(
            examples.select("features", F.col("label").cast("double"), "count")
        )
        totals = train_df.agg(
            F.sum(F.col("label") * F.col("count")), F.sum("count")
        ).first()
        n_positive, n_examples = (total or 0 for total in totals)
        base_rate = (n_positive + 1) / (n_examples + 2)
        if n_positive in (0, n_examples):
            return cls(None, base_rate)
        estimator = LogisticRegression(
            weightCol="count",
            regParam=prior_weight / n_examples,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            **estimator_params,
        )
        return cls(estimator.fit(train_df), base_rate)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``score``, a probability strictly between 0 and 1."""
        passthrough_cols = [name for name in df.columns if name != "features"]
        if self.regression is None:
            return df.select(*passthrough_cols, F.lit(self.base_rate).alias("score"))
        probability = vector_to_array(F.col("probability"))[1]
        clipped = F.least(
            F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
        )
        return self.regression.transform(df).select(
            *passthrough_cols, clipped.alias("score")
        )
