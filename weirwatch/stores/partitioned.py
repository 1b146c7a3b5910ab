"""A versioned table in which a merge rewrites only the affected partitions."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from weirwatch.session import truncate_lineage
from weirwatch.sources.small import collect_as_arrow, create_small_dataframe
from weirwatch.sources.versions import get_current_partitions, is_published, publish

# Enough for one partition per day from year 1 to year 9999.
MAX_PARTITIONS = 4_000_000


class MergeResult(NamedTuple):
    """The rows of the rewritten and untouched partitions after a merge."""

    rewritten: DataFrame
    untouched: DataFrame


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by `partition`, a non-null date or integer column of `schema`."""

    spark: SparkSession
    location: str
    schema: str
    partition: str

    def exists(self) -> bool:
        """Return whether any merge has been committed."""
        return is_published(self.spark, self.location)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._read(get_current_partitions(self.spark, self.location).values())

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> MergeResult:
        """Overwrite the partitions present in `updates` with `merge_fn(stored, updates)`."""
        paths = get_current_partitions(self.spark, self.location)
        affected_paths = []
        if paths:
            updates = truncate_lineage(updates)
            values = collect_as_arrow(
                updates.select(self.partition).distinct(), MAX_PARTITIONS
            )
            names = [
                f"{self.partition}={value}" for value in values.column(0).to_pylist()
            ]
            affected_paths = [paths.pop(name) for name in names if name in paths]
        # Rebalance to split large partitions across tasks and write each small one as one file.
        df = merge_fn(self._read(affected_paths), updates).hint(
            "rebalance", self.partition
        )
        new_path = publish(
            self.spark, self.location, df.write.partitionBy(self.partition).parquet
        )
        return MergeResult(self._read([new_path]), self._read(paths.values()))

    def _read(self, paths: Iterable[str]) -> DataFrame:
        """Read `paths` and parse their partition values, which Spark can't infer across versions."""
        if not (paths := list(paths)):
            return create_small_dataframe(self.spark, [], self.schema)
        schema = StructType.fromDDL(self.schema)
        df = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        path_suffix = substring_index("_metadata.file_path", f"/{self.partition}=", -1)
        value = substring_index(path_suffix, "/", 1).cast(
            schema[self.partition].dataType
        )
        return df.withColumn(self.partition, value)
