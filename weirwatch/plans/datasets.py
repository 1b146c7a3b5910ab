"""Queries over the training CSV files."""

from pyspark.sql import DataFrame, SparkSession

from weirwatch.operators import datasets
from weirwatch.session import create_workspace
from weirwatch.sources.tables import DATASET_LINES
from weirwatch.sources.versions import publish_table
from weirwatch.stores.training_table import TrainingStore
from weirwatch.streaming.orderly_stop import simulate_graceful_shutdown
from weirwatch.streaming.producer import FolderTarget, run_load_test


def csv_read_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records with the declared schema, skipping headers and mapping columns by position."""
    return datasets.read_by_position(DATASET_LINES.read_spread(spark, data_dir))


def csv_read_by_name(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Read records, mapping columns by each file's header, and report files with missing fields."""
    lines = DATASET_LINES.read_spread(spark, data_dir)
    headers = datasets.read_headers(lines)
    workspace = workspace or create_workspace(spark, "incomplete-headers")
    publish_table(datasets.find_incomplete_headers(headers), workspace)
    return datasets.read_by_name(lines, headers)


def csv_binding_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per file that a trainer would misread by mapping columns by position."""
    lines = DATASET_LINES.read_spread(spark, data_dir)
    return datasets.count_binding_mismatches(lines, datasets.read_headers(lines))


def csv_infer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types and feature list, as a reader without a schema would."""
    lines = DATASET_LINES.read_spread(spark, data_dir)
    return datasets.infer_columns(lines, datasets.read_headers(lines))


def csv_load_validated(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Load the training table, quarantine untrainable rows, and return all validation results."""
    store = TrainingStore(spark, workspace or create_workspace(spark, "training-table"))
    store.load(DATASET_LINES.read_spread(spark, data_dir))
    return store.verdicts()


def replay_load_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the files as JSON messages from two producers into a detector input directory."""
    target = FolderTarget(create_workspace(spark, "load-test"))
    return run_load_test(spark, DATASET_LINES.path(data_dir), target, wait=False)


def replay_orderly_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load test and reconcile each producer's reports with the delivered messages."""
    return simulate_graceful_shutdown(
        spark, DATASET_LINES.path(data_dir), create_workspace(spark, "orderly-stop")
    )
