"""Schemas for the plant's Parquet tables, each stored as a `<name>.parquet` file or folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weirwatch.record import FIELDS, LINE_KEY, MESSAGE_KEY


@dataclass(frozen=True)
class Table:
    """A table's name, schema and optional primary key."""

    name: str
    schema: str
    key: tuple[str, ...] = ()

    def path(self, folder: str) -> str:
        """Return the table's path within a data folder."""
        return f"{folder}/{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(folder))

    def read_spread(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table, repartitioning if needed, for jobs that parse or score every row."""
        return spread(self.read(spark, folder), *self.key)


def spread(rows: DataFrame, *key: str, like: DataFrame | None = None) -> DataFrame:
    """Repartition across all cores if the input partitions would leave at least half of them idle.

    Large tables are never shuffled. For a stream, the partition count is taken from the equivalent
    batch DataFrame passed as `like`.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if like is None else like).rdd.getNumPartitions()
    return (
        rows.repartition(num_cores, *key)
        if 0 < 2 * num_partitions <= num_cores
        else rows
    )


MESSAGES = Table(
    "sensor_messages",
    "run_id bigint, partition_no bigint, msg_offset bigint, sent_at timestamp_ntz, payload binary",
    MESSAGE_KEY,
)
READINGS = Table(
    "sensor_readings",
    "reading_id bigint, " + ", ".join(f"{name} double" for name in FIELDS),
    ("reading_id",),
)
DATASET_LINES = Table(
    "dataset_lines", "file_id bigint, line_no bigint, line string", LINE_KEY
)
RUNS = Table(
    "load_runs",
    "run_id bigint, started_at timestamp_ntz, model_name string, producers int, linger_ms int, "
    "batch_kb int, acks string, max_offsets int, cores int",
    ("run_id",),
)
BATCH_LOGS = Table(
    "batch_logs",
    "run_id bigint, batch_id bigint, logged_at timestamp_ntz, total_rows bigint, "
    "normal_rows bigint, anomaly_rows bigint, latency_ms bigint",
)
BATCH_LOG_LINES = Table(
    "batch_log_lines",
    "run_id bigint, line_no bigint, line string",
    ("run_id", "line_no"),
)
RESOURCE_SAMPLES = Table(
    "resource_samples",
    "run_id bigint, sampled_at timestamp_ntz, process_cpu_percent double, rss_bytes bigint, "
    "vms_bytes bigint",
)
LINEAR_WEIGHTS = Table("linear_weights", "term string, weight double", ("term",))
TREE_NODES = Table(
    "tree_nodes",
    "model_name string, tree_no bigint, node_no bigint, tree_weight double, feature_pos int, "
    "threshold double, left_no bigint, right_no bigint, leaf_value double",
    ("model_name", "tree_no", "node_no"),
)
NETWORK_UNITS = Table(
    "network_units",
    "layer_no bigint, unit_no bigint, weights array<float>, bias float, gamma float, beta float, "
    "moving_mean float, moving_var float",
    ("layer_no", "unit_no"),
)
NETWORK_FILES = Table(
    "network_files", "file_name string, content binary", ("file_name",)
)
