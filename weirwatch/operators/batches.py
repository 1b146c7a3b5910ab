"""Transformations for the detector's metric logs, which have one row per micro-batch attempt."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, lit, struct, when

from weirwatch.defaults import TRIGGER_SECONDS
from weirwatch.functions.rates import rounded_rate, processing_rate
from weirwatch.operators.ordered import (
    compute_block_boundaries,
    count_before,
    with_running_aggregates,
)
from weirwatch.record import BATCH_KEY

TRIGGER_MS = TRIGGER_SECONDS * 1000
METRIC_COLUMNS = ("total_rows", "normal_rows", "anomaly_rows", "latency_ms")
BATCH_COLUMNS = (*BATCH_KEY, "logged_at", *METRIC_COLUMNS)
# Deduplication keeps the row that sorts last by these columns within each batch.
DEDUP_ORDER_COLUMNS = (
    "logged_at",
    "latency_ms",
    "total_rows",
    "normal_rows",
    "anomaly_rows",
)


def is_complete() -> Column:
    """Return whether all four metric columns of a log row are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in METRIC_COLUMNS))


def deduplicate_batches(logs: DataFrame) -> DataFrame:
    """Keep the latest complete row per batch, so retries and duplicates are counted once."""
    latest = F.max(struct(*DEDUP_ORDER_COLUMNS)).alias("standing")
    per_batch = logs.filter(is_complete()).groupBy(*BATCH_KEY).agg(latest)
    return per_batch.select(*BATCH_KEY, "standing.*").select(*BATCH_COLUMNS)


def get_non_empty_batches(logs: DataFrame) -> DataFrame:
    """Return the deduplicated batches that contained at least one record."""
    return deduplicate_batches(logs).filter(col("total_rows") > 0)


def with_logged_rates(batches: DataFrame) -> DataFrame:
    """Add the input rate (over the nominal trigger interval) and processing rate as decimals."""
    total_rows = col("total_rows")
    return batches.withColumns(
        {
            "input_rows_per_s": rounded_rate(total_rows, lit(TRIGGER_MS)),
            "processed_rows_per_s": rounded_rate(total_rows, col("latency_ms")),
        }
    )


def summarize_runs(batches: DataFrame) -> DataFrame:
    """Aggregate batch volume, latency and throughput per run.

    Batches are pre-aggregated by latency, and the exact median is derived from the cumulative
    count. Latency has low cardinality: a run would need two months to reach 100,000 distinct values.
    """
    sums = [
        F.sum(name).alias(name)
        for name in ("total_rows", "normal_rows", "anomaly_rows")
    ]
    by_latency = batches.groupBy("run_id", "latency_ms").agg(
        F.count("*").alias("batches"),
        *sums,
        F.sum(processing_rate()).alias("rate_sum"),
        F.max(processing_rate()).alias("peak_rate"),
    )
    count = col("batches")
    latency = col("latency_ms").cast("double")
    total_rows = F.sum("total_rows")
    busy_ms = F.sum(latency * count)
    num_batches = F.sum(count)
    run_window = Window.partitionBy("run_id")
    running_count = num_batches.over(run_window.orderBy("latency_ms"))
    ranked = by_latency.withColumn(
        "is_middle",
        (num_batches.over(run_window) / 2).between(
            running_count - count, running_count
        ),
    )
    return ranked.groupBy("run_id").agg(
        num_batches.alias("batches"),
        *sums,
        (busy_ms / num_batches).alias("mean_latency_ms"),
        avg(when(col("is_middle"), latency)).alias("median_latency_ms"),
        F.min("latency_ms").alias("min_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        (F.sum("rate_sum") / num_batches).alias("mean_rows_per_s"),
        F.max("peak_rate").alias("peak_rows_per_s"),
        when(busy_ms > 0, total_rows * 1000.0 / busy_ms)
        .otherwise(0.0)
        .alias("busy_rows_per_s"),
        (total_rows / num_batches / TRIGGER_SECONDS).alias("mean_input_rows_per_s"),
    )


def find_overrun_streaks(logs: DataFrame, trigger_ms: int = TRIGGER_MS) -> DataFrame:
    """Find each run's streaks of consecutive batches that exceeded the trigger interval.

    Uses gaps-and-islands grouping: batches in a streak share the count of earlier on-time batches.
    """
    excess_ms = col("latency_ms") - trigger_ms
    is_overrun = col("latency_ms") > trigger_ms
    boundaries = compute_block_boundaries(logs, "batch_id")
    with_streak_id = with_running_aggregates(
        deduplicate_batches(logs),
        ["run_id"],
        "batch_id",
        boundaries,
        streak=count_before(~is_overrun),
    )
    return (
        with_streak_id.filter(is_overrun)
        .groupBy("run_id", "streak")
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            F.count("*").alias("batches"),
            F.sum("total_rows").alias("total_rows"),
            F.sum(excess_ms).alias("excess_ms"),
        )
        .drop("streak")
    )


def audit_batch_logs(logs: DataFrame) -> DataFrame:
    """Count duplicate rows and missing, retried, incomplete and unbalanced batches per run."""
    distinct_rows = logs.groupBy(*BATCH_COLUMNS).count()
    per_batch = distinct_rows.groupBy(*BATCH_KEY).agg(
        F.sum("count").alias("log_rows"),
        F.count("*").alias("attempts"),
        F.max(when(is_complete(), struct(*DEDUP_ORDER_COLUMNS))).alias("standing"),
    )
    latest = col("standing")
    routed_rows = latest["normal_rows"].cast("decimal(20, 0)") + latest["anomaly_rows"]
    return per_batch.groupBy("run_id").agg(
        F.sum("log_rows").alias("log_rows"),
        F.sum(col("log_rows") - col("attempts")).alias("copies"),
        F.count("*").alias("batches"),
        (F.max("batch_id") - F.min("batch_id") - (F.count("*") - 1)).alias(
            "missing_batches"
        ),
        count_if(col("attempts") > 1).alias("retried_batches"),
        count_if(latest.isNull()).alias("incomplete_batches"),
        count_if(latest["total_rows"] != routed_rows).alias("unbalanced_batches"),
    )
