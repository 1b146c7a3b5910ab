"""Base classes for all models."""

import math
import warnings
from abc import ABC, abstractmethod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from weirwatch.models.numerics import to_matrix
from weirwatch.record import DEFAULT_SENSORS, Sensors


class DamagedModelWarning(UserWarning):
    """A model is missing parameters, so its predictions differ from those that were evaluated."""


def warn_if_incomplete(model_name: str, num_missing: int) -> None:
    """Warn if any parameters are missing. A warnings filter can turn this into an error."""
    if num_missing:
        warnings.warn(
            f"The model '{model_name}' lacks {num_missing} parameters.",
            DamagedModelWarning,
        )


class Model(ABC):
    """A classifier of sensor records."""

    @property
    def sensors(self) -> Sensors:
        """The model's input features."""
        return DEFAULT_SENSORS

    @classmethod
    @abstractmethod
    def read(cls, spark: SparkSession, folder: str) -> "Model":
        """Load a model from a folder created by `write`."""

    @abstractmethod
    def score(self, records: DataFrame) -> DataFrame:
        """Add the attack `probability` and a `prediction` of 1.0 or 0.0 to a table or stream."""

    @abstractmethod
    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""

    @abstractmethod
    def as_parameters(self, spark: SparkSession) -> "MatrixModel":
        """Convert the model to raw weights or tree nodes for vectorized scoring in tasks."""


class Predictions(NamedTuple):
    """Per-record attack probability (NaN if unavailable) and alarm flag."""

    probability: np.ndarray
    alarm: np.ndarray


class MatrixModel(Model):
    """A model defined by raw parameters that scores a whole feature matrix at a time."""

    null_value = math.nan

    @abstractmethod
    def judge(self, features: np.ndarray) -> Predictions:
        """Return predictions for a feature matrix with nulls encoded as `null_value`."""

    def as_parameters(self, spark: SparkSession) -> "MatrixModel":
        return self

    def reads_as_null(self, values: np.ndarray, feature_index: int) -> np.ndarray:
        """Return a mask of the values the model treats as null for a zero-based feature index."""
        return values == self.null_value

    def score(self, records: DataFrame) -> DataFrame:
        @arrow_udf("probability double, prediction double")
        def predict(*features: pa.Array) -> pa.Array:
            probability, alarm = self.judge(to_matrix(features, self.null_value))
            return pa.StructArray.from_arrays(
                [
                    pa.array(probability, mask=np.isnan(probability)),
                    alarm.astype(float),
                ],
                names=["probability", "prediction"],
            )

        scored_df = records.withColumn("_verdict", predict(*self.sensors.features))
        return scored_df.select("*", "_verdict.*").drop("_verdict")
