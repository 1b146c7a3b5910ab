"""Base class for streaming jobs, each with a source, a dedicated checkpoint and a trigger."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirwatch.defaults import TRIGGER_SECONDS
from weirwatch.session import fallback_settings
from weirwatch.streaming.sources import Source, is_first_start

STOP_POLL_SECONDS = 0.5
# Default streaming configuration. Session settings take precedence.
STREAM_SETTINGS = {
    # State may never expire, so keep it on disk in RocksDB rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let each task keep one writer open per route to avoid sorting its records by route.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Batches pass explicit file paths, so a parallel file listing job is unnecessary.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def get_checkpoint_path(base_dir: str) -> str:
    """Return the checkpoint path for a job that keeps all its files under `base_dir`."""
    return f"{base_dir}/checkpoint"


@dataclass(frozen=True, kw_only=True)
class StreamJob(ABC):
    """A streaming job with idempotent writes keyed by batch ID.

    Batch errors are never caught: the job stops without committing the batch to the checkpoint,
    and the batch is retried on restart.
    """

    source: Source
    checkpoint: str
    trigger_seconds: float = TRIGGER_SECONDS

    output_mode = "append"

    @property
    def trigger_ms(self) -> int:
        """The trigger interval in milliseconds."""
        return int(self.trigger_seconds * 1000)

    def start(self, spark: SparkSession, drain: bool = False) -> StreamingQuery:
        """Start or resume the query. With `drain`, process the data available now, then stop."""
        if is_first_start(spark, self.checkpoint) and self._has_output(spark):
            raise ValueError(
                f"The output holds batches that the checkpoint {self.checkpoint} doesn't know. "
                "New batches would be taken for their retries, so choose a new output."
            )
        stream_df = self._stream(spark)
        writer = stream_df.writeStream.outputMode(self.output_mode).foreachBatch(
            self._store
        )
        if drain:
            writer.trigger(availableNow=True)
        else:
            writer.trigger(processingTime=f"{self.trigger_ms} milliseconds")
        # State store partitions are never coalesced, and each adds a commit to every batch.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with fallback_settings(spark, STREAM_SETTINGS | shuffle_settings):
            return writer.start(checkpointLocation=self.checkpoint)

    def run(
        self, spark: SparkSession, drain: bool = False, stop: Event | None = None
    ) -> None:
        """Block until the source is drained or `stop` is set, propagating any batch failure.

        A batch interrupted by `stop` is reprocessed on restart.
        """
        query = self.start(spark, drain)
        try:
            while not query.awaitTermination(STOP_POLL_SECONDS):
                if stop and stop.is_set():
                    break
        finally:
            query.stop()

    @abstractmethod
    def _stream(self, spark: SparkSession) -> DataFrame:
        """Build the streaming DataFrame to write."""

    @abstractmethod
    def _store(self, df: DataFrame, trigger_id: int) -> None:
        """Write the rows from one trigger."""

    @abstractmethod
    def _has_output(self, spark: SparkSession) -> bool:
        """Return whether any batch has been written."""
