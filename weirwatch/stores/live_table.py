"""A merge-on-read table that a stream updates with one upsert per micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from weirwatch.sources.files import HadoopFileSystem
from weirwatch.sources.small import create_small_dataframe

RETAINED_SNAPSHOTS = 2


@dataclass(frozen=True)
class MergeOnReadTable:
    """A keyed table with one `batch=<id>` folder per upsert. Reads return the latest row per key.

    An upsert writes only the changed rows, so its cost doesn't grow with the table. Every
    `snapshot_every` batches, a full snapshot starts a new `since=<id>` folder, and readers need
    only the latest one. A job deletes a snapshot it created only once two newer ones exist, so
    in-flight reads keep their files. The table's owner must clean up snapshots from earlier runs.
    """

    location: str
    keys: tuple[str, ...]
    snapshot_every: int = 100
    _discarders: list[Callable] = field(default_factory=list, init=False, compare=False)

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert rows by key. Replaying a committed batch leaves the table unchanged."""
        spark = updates.sparkSession
        snapshot_id = batch_id - batch_id % self.snapshot_every
        if 0 < batch_id == snapshot_id:
            stored = self.read(spark, updates.schema).withColumn("batch", lit(-1))
            updates = self._newest(
                stored.unionByName(updates.withColumn("batch", lit(batch_id)))
            )
        fs = HadoopFileSystem(spark)
        snapshot_path = f"{self.location}/since={snapshot_id}"
        # Compute retried batches too: Spark commits streaming state only as a batch is consumed.
        with fs.staging(self.location) as staging_path:
            updates.write.parquet(staging_path)
            if delete_snapshot := fs.claim(snapshot_path):
                self._discarders.append(delete_snapshot)
            fs.move_unless_present(staging_path, f"{snapshot_path}/batch={batch_id}")
        while len(self._discarders) > RETAINED_SNAPSHOTS:
            self._discarders.pop(0)()

    def exists(self, spark: SparkSession) -> bool:
        """Return whether any batch has been committed."""
        return self._current_folder(spark) is not None

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Return the latest row for each key."""
        folder = self._current_folder(spark)
        if folder is None:
            return create_small_dataframe(spark, [], schema)
        df = spark.read.schema(schema).parquet(folder)
        has_deltas = len(HadoopFileSystem(spark).names(folder)) > 1
        return (self._newest(df) if has_deltas else df).select(df.drop("batch").columns)

    def _current_folder(self, spark: SparkSession) -> str | None:
        """Return the latest snapshot folder, skipping empty ones whose commit is still pending."""
        fs = HadoopFileSystem(spark)
        names = [name for name in fs.names(self.location) if name.startswith("since=")]
        names.sort(key=lambda name: int(name.removeprefix("since=")), reverse=True)
        return next(
            filter(fs.names, (f"{self.location}/{name}" for name in names)), None
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*self.keys, "batch")
        ]
        return df.groupBy(*self.keys).agg(
            *(max_by(name, "batch").alias(name) for name in value_columns)
        )
