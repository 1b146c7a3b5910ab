"""Fitted Spark ML classifiers, saved together with their feature order."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirwatch.functions.values import apply_threshold
from weirwatch.models.base import MatrixModel, Model
from weirwatch.models.logistic import LogisticModel
from weirwatch.models.sensor_names import read_sensors, write_sensors
from weirwatch.models.trees import BoostedTrees, Forest
from weirwatch.record import FEATURES, DEFAULT_SENSORS, Sensors


def build_feature_assembler(sensors: Sensors = DEFAULT_SENSORS) -> VectorAssembler:
    """Build an assembler that vectorizes the features in declared order, with NaN for null."""
    columns = list(sensors.features)
    return VectorAssembler(
        inputCols=columns, outputCol="features", handleInvalid="keep"
    )


@dataclass(frozen=True)
class FittedClassifier(Model):
    """A pipeline of a feature assembler and a classifier. Scoring runs entirely in the JVM.

    Sensors are inferred from the assembler's input columns unless `named` is set.
    """

    fitted: PipelineModel
    named: Sensors | None = None

    def __post_init__(self):
        names = tuple(name.lower() for name in self.feature_names)
        if not self.named and names != FEATURES and set(names) == set(FEATURES):
            raise ValueError(
                f"The model takes {self.feature_names}, not the declared features in their order."
            )

    @cached_property
    def sensors(self) -> Sensors:
        names = tuple(self.feature_names)
        return self.named or (
            DEFAULT_SENSORS
            if tuple(map(str.lower, names)) == FEATURES
            else Sensors(names)
        )

    @property
    def feature_names(self) -> list[str]:
        """The feature column names, as ordered and spelled during training."""
        return self.fitted.stages[0].getInputCols()

    @property
    def classifier(self):
        """The fitted Spark ML classifier."""
        return self.fitted.stages[-1]

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "FittedClassifier":
        """Load a saved model. Reordered default features are rejected without saved sensor names."""
        pipeline_model = PipelineModel.read().session(spark).load(folder)
        # Override the saved setting so that a null never fails a stream or drops a record.
        pipeline_model.stages[0].setHandleInvalid("keep")
        return cls(pipeline_model, read_sensors(spark, folder))

    def write(self, spark: SparkSession, folder: str) -> None:
        self.fitted.write().session(spark).save(folder)
        write_sensors(spark, folder, self.sensors)

    def as_parameters(self, spark: SparkSession) -> MatrixModel:
        if self.sensors != DEFAULT_SENSORS:
            raise ValueError(
                "Tables of weights and nodes are for the plant's sensors only."
            )
        match self.classifier:
            case LogisticRegressionModel():
                return LogisticModel.from_classifier(self.classifier)
            case RandomForestClassificationModel():
                return Forest.from_classifier(spark, self.classifier)
            case GBTClassificationModel():
                return BoostedTrees.from_classifier(spark, self.classifier)
        raise TypeError(f"A {type(self.classifier).__name__} has no plain form.")

    def score(self, records: DataFrame) -> DataFrame:
        column_mapping = dict(zip(self.sensors.features, self.feature_names))
        scored_df = self.fitted.transform(records.withColumnsRenamed(column_mapping))
        attack_probability = vector_to_array(col(self.classifier.getProbabilityCol()))[
            1
        ]
        input_column_exprs = [
            f"`{column_mapping.get(name, name)}` AS `{name}`"
            for name in records.columns
        ]
        return (
            scored_df.withColumn("probability", attack_probability)
            .selectExpr(*input_column_exprs, "nanvl(probability, NULL) AS probability")
            .withColumn("prediction", apply_threshold(col("probability")))
        )
