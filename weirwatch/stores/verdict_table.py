"""The prediction table for archived messages, partially re-scored when the model changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_date, when

from weirwatch.record import MESSAGE_KEY
from weirwatch.stores.partitioned import PartitionedTable

_PREDICTION_COLUMNS = (*MESSAGE_KEY, "model_name", "prediction")
_SCHEMA = (
    "run_id bigint, partition_no bigint, msg_offset bigint, model_name string, prediction double, "
    "old_prediction double, action string, day date"
)


class PredictionStore:
    """A table with one `model_name` and `prediction` per message, partitioned by send date.

    A merge reads and rewrites only the affected date partitions, so its cost doesn't grow with
    the age of the archive.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = PartitionedTable(spark, location, _SCHEMA, "day")

    def merge(self, predictions: DataFrame) -> DataFrame:
        """Upsert predictions, which must include their message's `sent_at`.

        Returns the full table, with the `action` that this merge took on each row and the
        `old_prediction` that it replaced.
        """
        updates = predictions.select(
            *_PREDICTION_COLUMNS, to_date("sent_at").alias("day")
        )
        rewritten, untouched = self.table.merge(updates, _replace)
        unchanged = untouched.withColumns(
            {"old_prediction": lit(None), "action": lit("kept")}
        )
        return rewritten.unionByName(unchanged).drop("day")

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self.table.read().select(*_PREDICTION_COLUMNS)


def _replace(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    prediction_struct = struct("model_name", "prediction", "day")
    old, new = col("old"), col("new")
    joined = stored.select(*MESSAGE_KEY, prediction_struct.alias("old")).join(
        arrived.select(*MESSAGE_KEY, prediction_struct.alias("new")),
        list(MESSAGE_KEY),
        "full",
    )
    action = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    return joined.withColumn("standing", coalesce(new, old)).select(
        *MESSAGE_KEY,
        "standing.*",
        when(new.isNotNull(), old["prediction"]).alias("old_prediction"),
        action.alias("action"),
    )
