"""Kafka source and sink for detectors, and a Kafka target for load tests.

All three require Spark's Kafka connector on the classpath.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    when,
)

from weirwatch.defaults import ACKS, BATCH_KB, LINGER_MS, MAX_BATCH_MESSAGES
from weirwatch.functions.payloads import to_json_payload
from weirwatch.functions.times import on_utc_clock
from weirwatch.record import MESSAGE_KEY
from weirwatch.streaming.sources import Batch, StartPosition

CONNECTOR = "kafka"


@dataclass(frozen=True)
class KafkaSource:
    """A source that reads one run's Kafka topic.

    The connector enforces `max_messages`, so each trigger produces exactly one batch.
    """

    servers: str
    topic: str
    run_id: int = 0
    max_messages: int = MAX_BATCH_MESSAGES
    start: StartPosition = "latest"
    fail_on_data_loss: bool = False
    min_partitions: int | None = None

    def options(self) -> dict[str, str]:
        """Return the Kafka reader options."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.start,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "maxOffsetsPerTrigger": str(self.max_messages),
        }
        if self.min_partitions:
            options["minPartitions"] = str(self.min_partitions)
        return options

    def as_messages(self, records: DataFrame) -> DataFrame:
        """Map Kafka records to this library's message schema."""
        return records.select(
            lit(self.run_id).cast("bigint").alias("run_id"),
            col("partition").cast("bigint").alias("partition_no"),
            col("offset").alias("msg_offset"),
            on_utc_clock("timestamp").alias("sent_at"),
            col("value").alias("payload"),
        )

    def open(
        self, spark: SparkSession, checkpoint: str, on_all_cores: bool = False
    ) -> DataFrame:
        return self.as_messages(
            spark.readStream.format(CONNECTOR).options(**self.options()).load()
        )

    def verify(self, spark: SparkSession, checkpoint: str, trigger_id: int) -> None:
        """No-op: the connector detects missing offsets on read."""

    def recut(
        self, df: DataFrame, key_cols: Sequence[str], checkpoint: str, trigger_id: int
    ) -> Iterator[Batch]:
        yield Batch(trigger_id, df)

    def arrivals(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return self.open(spark, checkpoint)

    def batches(
        self, df: DataFrame, checkpoint: str, trigger_id: int
    ) -> Iterator[Batch]:
        yield Batch(trigger_id, df)


@dataclass(frozen=True)
class KafkaSink:
    """A sink that writes each route to its configured Kafka topic.

    Spark's Kafka writes are at-least-once, so a retried batch can produce duplicates. Records are
    keyed by run, partition and offset so that consumers or log compaction can deduplicate them.
    """

    servers: str
    topics: Mapping[str, str]

    def as_records(self, batch_df: DataFrame) -> DataFrame:
        """Build the Kafka topic, key and value columns. A route without a topic fails the batch."""
        route = col("route")
        topic = coalesce(
            *(
                when(route == route_name, topic_name)
                for route_name, topic_name in self.topics.items()
            ),
            raise_error(concat(lit("No topic is set for the route "), route)),
        )
        return batch_df.select(
            topic.alias("topic"),
            concat_ws(":", *MESSAGE_KEY).alias("key"),
            to_json_payload(batch_df.drop("route").columns).alias("value"),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        writer = self.as_records(batch_df).write.format(CONNECTOR)
        writer.option("kafka.bootstrap.servers", self.servers).save(mode="append")

    def is_used(self, spark: SparkSession) -> bool:
        return False


@dataclass(frozen=True)
class KafkaTarget:
    """A load test topic with producer batching and ack settings. An `acks` of -1 means "all"."""

    servers: str
    topic: str
    linger_ms: int = LINGER_MS
    batch_kb: int = BATCH_KB
    acks: str = ACKS

    def options(self) -> dict[str, str]:
        """Return the Kafka writer options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.linger.ms": str(self.linger_ms),
            "kafka.batch.size": str(self.batch_kb * 1024),
            "kafka.acks": "all" if str(self.acks) == "-1" else str(self.acks),
        }

    def send(self, messages: DataFrame) -> None:
        values_df = messages.select(col("payload").alias("value"))
        values_df.write.format(CONNECTOR).options(**self.options()).save(mode="append")
