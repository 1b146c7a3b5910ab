"""Sinks that write each routed record as JSON to a per-route directory or topic (see `kafka`)."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from weirwatch.functions.payloads import to_json_payload
from weirwatch.record import DECLARED_FIELDS, MESSAGE_KEY
from weirwatch.sources.files import HadoopFileSystem
from weirwatch.sources.small import create_small_dataframe

# Union of the fields written by all detectors. Each record contains only those that apply to it.
RECORD_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in MESSAGE_KEY),
        *(f"{name} double" for name in DECLARED_FIELDS),
        "probability double, prediction double, model_name string, defaulted boolean",
        "payload_sha256 string, reason string, payload binary, route string",
    ]
)


class Sink(Protocol):
    """An output with one destination for each value of the `route` column."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write each record to its route's destination in a single pass over the batch."""

    def is_used(self, spark: SparkSession) -> bool:
        """Return whether the sink has batch IDs that a job with a new checkpoint would reuse."""


@dataclass(frozen=True)
class FolderSink:
    """Exactly-once sink that writes JSON Lines to `<path>/route=<route>/batch=<id>`.

    Each batch is written to a staging directory and then renamed into each route's directory. If
    the job fails between renames, the retry skips the committed routes and commits the rest.
    """

    path: str
    compression: str = "none"

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        fs = HadoopFileSystem(batch_df.sparkSession)
        json_df = batch_df.select(
            "route", to_json_payload(batch_df.drop("route").columns)
        )
        with fs.staging(self.path) as staging_dir:
            json_df.write.partitionBy("route").text(
                staging_dir, compression=self.compression
            )
            for name in fs.names(staging_dir):
                if name.startswith("route="):
                    self.deliver(
                        fs,
                        f"{staging_dir}/{name}",
                        f"{self.path}/{name}/batch={batch_id}",
                    )

    def deliver(
        self, fs: HadoopFileSystem, staging_path: str, target_path: str
    ) -> None:
        """Commit one route partition of a batch, unless an earlier attempt already did."""
        fs.move_unless_present(staging_path, target_path)

    def is_used(self, spark: SparkSession) -> bool:
        return any(
            name.startswith("route=")
            for name in HadoopFileSystem(spark).names(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the committed records, including the `route` partition column."""
        if self.is_used(spark):
            records_df = spark.read.schema(RECORD_SCHEMA).json(self.path).drop("batch")
        else:
            records_df = create_small_dataframe(spark, [], RECORD_SCHEMA)
        return records_df.toDF(*(name.lower() for name in records_df.columns))
