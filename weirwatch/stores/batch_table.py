"""The micro-batch metrics table, populated by upserts from metric logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct, when

from weirwatch.operators.batches import BATCH_COLUMNS, DEDUP_ORDER_COLUMNS, is_complete
from weirwatch.record import BATCH_KEY
from weirwatch.sources.metric_log import parse_lines
from weirwatch.sources.tables import BATCH_LOGS
from weirwatch.sources.versions import read_current_table, publish_table
from weirwatch.stores.partitioned import PartitionedTable

# Stored rows are looked up by their run's bucket, so the bucket count must never change.
RUN_BUCKETS = 32

_SCHEMA = f"{BATCH_LOGS.schema}, action string, bucket int"


class BatchStore:
    """A table with one row per micro-batch, deduplicated across retries.

    The table is partitioned by a hash of `run_id`, so merging one run's log rewrites one bucket.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = PartitionedTable(spark, f"{location}/batches", _SCHEMA, "bucket")
        self._invalid = f"{location}/invalid"

    def merge_rows(self, logs: DataFrame) -> DataFrame:
        """Upsert complete log rows and return the table with the `action` taken on each batch.

        The latest attempt of each batch is kept. On a tie, the stored row is left unchanged.
        """
        bucket = pmod(F.hash("run_id"), lit(RUN_BUCKETS)).alias("bucket")
        updates = logs.filter(is_complete()).select(*BATCH_COLUMNS, bucket)
        rewritten, untouched = self.table.merge(updates, _merge_latest_attempts)
        return rewritten.unionByName(untouched.withColumn("action", lit("kept"))).drop(
            "bucket"
        )

    def merge(self, lines: DataFrame) -> DataFrame:
        """Parse CSV metric log lines, quarantine invalid ones and pass the rest to `merge_rows`."""
        parsed = parse_lines(lines)
        publish_table(parsed.filter("NOT valid").select(lines.columns), self._invalid)
        return self.merge_rows(parsed.filter("valid"))

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self.table.read().select(*BATCH_COLUMNS)

    def invalid_lines(self) -> DataFrame:
        """Return the lines quarantined by the last call to `merge`."""
        return read_current_table(self.table.spark, self._invalid)


def _merge_latest_attempts(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    stored_attempts = stored.withColumn("stored", lit(True)).drop("action")
    latest = F.max(struct(*DEDUP_ORDER_COLUMNS, "stored"))
    action = (
        when(latest["stored"], "kept")
        .when(F.max("stored"), "updated")
        .otherwise("inserted")
    )
    return (
        stored_attempts.unionByName(arrived.withColumn("stored", lit(False)))
        .groupBy(*BATCH_KEY, "bucket")
        .agg(latest.alias("winner"), action.alias("action"))
        .select(*BATCH_KEY, "winner.*", "action", "bucket")
        .drop("stored")
    )
