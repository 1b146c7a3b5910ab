"""Queries over the load test logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirwatch.models.store import MODEL_NAMES
from weirwatch.operators import batches, load_tests, quality, resources
from weirwatch.plans.scoring import confusion_matrix
from weirwatch.session import create_workspace
from weirwatch.sources import metric_log
from weirwatch.sources.small import (
    materialize_small,
    create_small_dataframe,
    write_report,
)
from weirwatch.sources.tables import BATCH_LOG_LINES, BATCH_LOGS, RESOURCE_SAMPLES, RUNS
from weirwatch.stores.batch_table import BatchStore


def batch_log_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV metric logs with their schema and flag malformed lines."""
    return metric_log.parse_lines(BATCH_LOG_LINES.read(spark, data_dir)).drop("line")


def batch_log_upsert(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Upsert new metric log lines into the batch table, deduplicating retries."""
    store = BatchStore(spark, workspace or create_workspace(spark, "batch-table"))
    if not store.table.exists():
        store.merge_rows(BATCH_LOGS.read(spark, data_dir))
    return store.merge(BATCH_LOG_LINES.read(spark, data_dir))


def batch_rates(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute input and processing rates per batch and export each run's CSV log."""
    records = batches.with_logged_rates(
        batches.deduplicate_batches(BATCH_LOGS.read(spark, data_dir))
    )
    metric_log.export_logs(records, workspace or create_workspace(spark, "metric-logs"))
    return records.withColumns(
        {
            name: col(name).cast(data_type)
            for name, data_type in metric_log.COLUMNS.items()
        }
    )


def batch_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run for missing batches, retries, and batches with records in neither sink."""
    return batches.audit_batch_logs(BATCH_LOGS.read(spark, data_dir))


def run_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, latency and throughput per run."""
    return batches.summarize_runs(_read_non_empty_batches(spark, data_dir))


def trigger_overrun_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of batches that exceeded the trigger interval, causing the detector to lag."""
    return batches.find_overrun_streaks(BATCH_LOGS.read(spark, data_dir))


def offset_cap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize throughput and latency for each cap on messages per batch."""
    return load_tests.summarize_by_offset_cap(
        _read_non_empty_batches(spark, data_dir), RUNS.read(spark, data_dir)
    )


def producer_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the detector's input rate and latency for each producer configuration."""
    return load_tests.summarize_by_producer_config(
        _read_non_empty_batches(spark, data_dir), RUNS.read(spark, data_dir)
    )


def latency_cost_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fixed latency, per-row latency and sustainable rate by model and machine size."""
    timed_batches = _read_non_empty_batches(spark, data_dir).filter(
        col("latency_ms") > 0
    )
    return load_tests.fit_latency_cost(timed_batches, RUNS.read(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batch latency percentiles per model across all runs."""
    return load_tests.compute_latency_percentiles(
        _read_non_empty_batches(spark, data_dir), RUNS.read(spark, data_dir)
    )


def resource_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the process samples with CPU normalized by core count and memory in MB."""
    return resources.resource_log(
        RESOURCE_SAMPLES.read(spark, data_dir), RUNS.read(spark, data_dir)
    )


def run_resource_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize CPU and memory usage per run."""
    samples = RESOURCE_SAMPLES.read(spark, data_dir)
    return resources.summarize_runs(samples, RUNS.read(spark, data_dir))


def batch_resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU and memory usage during each batch."""
    samples = RESOURCE_SAMPLES.read(spark, data_dir)
    return resources.compute_usage_per_batch(BATCH_LOGS.read(spark, data_dir), samples)


def memory_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's memory growth rate to help identify memory leaks."""
    return resources.compute_memory_growth(RESOURCE_SAMPLES.read(spark, data_dir))


def model_results_table(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compare the four models' accuracy, throughput, latency, CPU and memory; write a report."""
    metrics = quality.build_classification_report(
        confusion_matrix(spark, data_dir), "model_name"
    )
    costs = load_tests.compute_serving_costs(
        _read_non_empty_batches(spark, data_dir),
        RESOURCE_SAMPLES.read(spark, data_dir),
        RUNS.read(spark, data_dir),
    )
    results = materialize_small(
        create_small_dataframe(spark, zip(MODEL_NAMES), "model_name string")
        .join(metrics.select("model_name", "accuracy"), "model_name", "left")
        .join(costs, "model_name", "left")
        .fillna(0, ["runs"])
    )
    write_report(
        spark, workspace or create_workspace(spark, "model-results"), results=results
    )
    return results


def _read_non_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.get_non_empty_batches(BATCH_LOGS.read(spark, data_dir))
