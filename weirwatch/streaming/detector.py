"""Streaming anomaly detector that scores and routes messages and logs micro-batch metrics."""

import logging
import time
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from weirwatch.functions.values import ANOMALY, NORMAL
from weirwatch.sources.metric_log import BatchCounts, MetricLog
from weirwatch.streaming.job import StreamJob, get_checkpoint_path
from weirwatch.streaming.sinks import FolderSink, Sink
from weirwatch.streaming.sources import Source

type Routing = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StatefulRouting:
    """A routing transform that keeps state across micro-batches.

    `sift` deduplicates messages by `key` on the stream, where Spark manages its state. It must not
    shuffle after the stateful operator. `route` then runs on each batch, like a stateless routing.
    """

    sift: Routing
    key: tuple[str, ...]
    route: Routing

    def __call__(self, messages: DataFrame) -> DataFrame:
        return self.route(self.sift(messages))


@dataclass(frozen=True, kw_only=True)
class Detector(StreamJob):
    """A streaming job that routes messages to a sink and logs per-batch metrics.

    `routing` transforms messages into records with a `route`; see `weirwatch.streaming.routing`.
    Counts are observed during the write, so each batch is computed once without caching.
    """

    routing: Routing
    sink: Sink
    metric_log: MetricLog

    @classmethod
    def in_folder(cls, base_dir: str, source: Source, routing: Routing) -> "Detector":
        """Create a detector with a compressed sink, metric log and checkpoint under `base_dir`."""
        return cls(
            source=source,
            routing=routing,
            sink=FolderSink(f"{base_dir}/records", compression="lz4"),
            metric_log=MetricLog(f"{base_dir}/metrics.csv"),
            checkpoint=get_checkpoint_path(base_dir),
        )

    def deliver(
        self, transform: Routing, messages: DataFrame, batch_id: int
    ) -> tuple[BatchCounts, int]:
        """Route, write and log one batch. Return its counts and latency in milliseconds."""
        start_time = time.monotonic()
        observation = Observation()
        observed_df = transform(messages).observe(
            observation,
            count("*").alias("total_rows"),
            count_if(col("route") == NORMAL).alias("normal_rows"),
            count_if(col("route") == ANOMALY).alias("anomaly_rows"),
        )
        self.sink.write(observed_df, batch_id)
        counts = BatchCounts(**observation.get)
        latency_ms = int((time.monotonic() - start_time) * 1000)
        spark = messages.sparkSession
        log.info(
            self.metric_log.append(spark, batch_id, counts, latency_ms, self.trigger_ms)
        )
        return counts, latency_ms

    def _stream(self, spark: SparkSession) -> DataFrame:
        if isinstance(self.routing, StatefulRouting):
            return self.routing.sift(self.source.open(spark, self.checkpoint))
        return self.source.arrivals(spark, self.checkpoint)

    def _store(self, df: DataFrame, trigger_id: int) -> None:
        spark, transform = df.sparkSession, self.routing
        if isinstance(transform, StatefulRouting):
            self.source.verify(spark, self.checkpoint, trigger_id)
            batches = self.source.recut(df, transform.key, self.checkpoint, trigger_id)
            transform = transform.route
        else:
            batches = self.source.batches(df, self.checkpoint, trigger_id)
        with closing(batches):
            for batch_id, messages, is_retry in batches:
                # The log is written after the sink, so batches before the last logged one are
                # fully delivered and can be skipped on retry.
                if not (is_retry and batch_id < self.metric_log.last_batch_id(spark)):
                    self.deliver(transform, messages, batch_id)

    def _has_output(self, spark: SparkSession) -> bool:
        return self.sink.is_used(spark)
