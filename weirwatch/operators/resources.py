"""CPU and memory metrics for the detector process, sampled about once per second.

A sample is sometimes stored twice, so every operator drops exact duplicates.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from weirwatch.functions.rates import normalize_cpu_percent, to_megabytes
from weirwatch.functions.statistics import slope
from weirwatch.functions.times import (
    MICROS_PER_SECOND,
    batch_start_micros,
    epoch_micros,
    micros_between,
)
from weirwatch.functions.values import finite
from weirwatch.operators.batches import deduplicate_batches
from weirwatch.operators.lookup import attach
from weirwatch.record import BATCH_KEY

MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
# Time bucket sizes for the batch-to-sample range join, in log2 microseconds: about a second, a
# minute, an hour, and so on. Each batch uses the smallest size at which it spans at most 65 buckets.
TIME_BUCKET_BITS = (20, 26, 32, 38, 44, 50, 56)


def resource_log(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Convert samples to log units: CPU normalized by the run's core count, memory in MB."""
    return attach(
        samples.distinct(), runs.select("run_id", "cores"), ["run_id"], "left"
    ).select(
        "run_id",
        "sampled_at",
        "process_cpu_percent",
        normalize_cpu_percent("process_cpu_percent").alias("system_relative_cpu"),
        to_megabytes(col("rss_bytes")).alias("ram_rss_mb"),
        to_megabytes(col("vms_bytes")).alias("ram_vms_mb"),
    )


def summarize_runs(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute mean and peak CPU and memory usage per run."""
    cpu = finite("process_cpu_percent")
    memory_aggs = {
        "mean_rss_mb": avg("rss_bytes"),
        "min_rss_mb": F.min("rss_bytes"),
        "peak_rss_mb": F.max("rss_bytes"),
        "mean_vms_mb": avg("vms_bytes"),
    }
    run_stats = (
        samples.distinct()
        .groupBy("run_id")
        .agg(
            count("*").alias("samples"),
            avg(cpu).alias("mean_cpu_percent"),
            F.max(cpu).alias("peak_cpu_percent"),
            *(to_megabytes(expr).alias(name) for name, expr in memory_aggs.items()),
        )
    )
    return run_stats.join(runs, "run_id", "left").select(
        "run_id",
        "samples",
        "mean_cpu_percent",
        "peak_cpu_percent",
        normalize_cpu_percent("mean_cpu_percent").alias("mean_system_cpu"),
        *memory_aggs,
    )


def compute_memory_growth(samples: DataFrame) -> DataFrame:
    """Compute the least-squares slope of resident memory for each run, in MB per minute.

    Time is relative to the run's first sample to preserve microsecond precision in a double.
    """
    rss_samples = samples.filter(isnotnull("rss_bytes"))
    start_times = rss_samples.groupBy("run_id").agg(
        F.min("sampled_at").alias("first_at")
    )
    elapsed_minutes = (
        micros_between(col("first_at"), col("sampled_at")) / MICROS_PER_MINUTE
    )
    points = attach(rss_samples.distinct(), start_times, ["run_id"]).withColumn(
        "minute", elapsed_minutes
    )
    return points.groupBy("run_id").agg(
        count("*").alias("samples"),
        F.max("minute").alias("minutes"),
        to_megabytes(slope("rss_bytes", "minute")).alias("growth_mb_per_min"),
    )


def compute_usage_per_batch(logs: DataFrame, samples: DataFrame) -> DataFrame:
    """Aggregate CPU and memory usage over the samples that overlap each batch.

    A sample covers the second before its timestamp. Joining on run and time bucket distributes
    a long run across many tasks and compares each batch only with nearby samples.
    """
    intervals = deduplicate_batches(logs).select(
        *BATCH_KEY,
        _time_bucket_bits().alias("bits"),
        batch_start_micros().alias("after"),
        (epoch_micros("logged_at") + MICROS_PER_SECOND).alias("before"),
    )
    bucket_ids = F.expr("sequence(least(after, before) >> bits, before >> bits)")
    batch_buckets = intervals.withColumn("cell", explode(bucket_ids))
    exploded_samples = explode_samples_by_bucket_size(
        samples, intervals
    ).withColumnRenamed("run_id", "sample_run_id")
    join_condition = F.expr(
        "run_id = sample_run_id AND bits = sample_bits AND cell = at >> sample_bits "
        "AND at > after AND at < before"
    )
    return (
        batch_buckets.join(exploded_samples, join_condition, "left")
        .groupBy(*BATCH_KEY)
        .agg(
            count("at").alias("samples"),
            avg(finite("process_cpu_percent")).alias("mean_cpu_percent"),
            to_megabytes(F.max("rss_bytes")).alias("peak_rss_mb"),
        )
    )


def explode_samples_by_bucket_size(
    samples: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return one row per distinct sample and bucket size used by its run's batches."""
    bucket_sizes = intervals.groupBy("run_id").agg(
        collect_set("bits").alias("sample_bits")
    )
    timestamped = samples.distinct().withColumn("at", epoch_micros("sampled_at"))
    return attach(timestamped, bucket_sizes, ["run_id"]).withColumn(
        "sample_bits", explode("sample_bits")
    )


def _time_bucket_bits() -> Column:
    """Choose a batch's bucket size so the bucket count stays small even for extreme latencies."""
    candidates = (
        when(col("latency_ms") < (2**next_bits - MICROS_PER_SECOND) // 1000, bits)
        for bits, next_bits in pairwise(TIME_BUCKET_BITS)
    )
    return coalesce(*candidates, lit(TIME_BUCKET_BITS[-1]))
