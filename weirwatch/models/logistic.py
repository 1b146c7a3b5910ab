"""Logistic regression model backed by a table of weights."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr

from weirwatch.functions.values import apply_threshold
from weirwatch.models.base import MatrixModel, Predictions
from weirwatch.models.numerics import sigmoid
from weirwatch.record import DECLARED_FEATURES, FEATURES
from weirwatch.sources.small import collect_as_arrow, create_small_dataframe
from weirwatch.sources.tables import LINEAR_WEIGHTS

_TERMS = ("intercept", *DECLARED_FEATURES)


@dataclass(frozen=True)
class LogisticModel(MatrixModel):
    """Logistic regression on unscaled features.

    A null feature or NaN margin yields a null probability.
    """

    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "LogisticModel":
        """Load the weights, raising ValueError if the intercept or any feature is missing."""
        table = collect_as_arrow(
            LINEAR_WEIGHTS.read(spark, folder), len(_TERMS)
        ).to_pydict()
        weights = dict(zip(table["term"], table["weight"]))
        if missing := [term for term in _TERMS if weights.get(term) is None]:
            raise ValueError(
                f"The logistic model in {folder} has no weight for {missing}."
            )
        return cls(
            weights["intercept"], tuple(weights[name] for name in DECLARED_FEATURES)
        )

    @classmethod
    def from_classifier(cls, classifier: LogisticRegressionModel) -> "LogisticModel":
        """Build a model from a fitted Spark ML logistic regression."""
        return cls(
            classifier.intercept, tuple(classifier.coefficients.toArray().tolist())
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        rows = zip(_TERMS, (self.intercept, *self.weights))
        weights_df = create_small_dataframe(spark, rows, LINEAR_WEIGHTS.schema)
        weights_df.coalesce(1).write.parquet(LINEAR_WEIGHTS.path(folder))

    def score(self, records: DataFrame) -> DataFrame:
        return self.score_with_margin(records).drop("margin")

    def score_with_margin(self, records: DataFrame) -> DataFrame:
        """Add `margin`, `probability` and `prediction`, all computed in the JVM."""
        products = [
            f"{float(weight)}D * {name}" for weight, name in zip(self.weights, FEATURES)
        ]
        margin_sql = " + ".join([f"{float(self.intercept)}D", *products])
        margin = col("margin")
        return records.withColumn(
            "margin", expr(f"nanvl({margin_sql}, NULL)")
        ).withColumns(
            {
                "probability": 1 / (1 + exp(-margin)),
                "prediction": apply_threshold(margin, threshold=0.0),
            }
        )

    def judge(self, features: np.ndarray) -> Predictions:
        with np.errstate(all="ignore"):
            margin = sum((features * self.weights).T, self.intercept)
        return Predictions(sigmoid(margin), margin > 0)
