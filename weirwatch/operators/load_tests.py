"""Compare load tests by aggregating batch metrics and resource samples by run configuration.

Additive metrics are pre-aggregated per run before joining to the runs table, which keeps the join
one-to-one regardless of run length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lower,
    trim,
    try_divide,
    when,
)

from weirwatch.defaults import ACKS, BATCH_KB, LINGER_MS, TRIGGER_SECONDS
from weirwatch.functions.rates import (
    input_rate,
    normalize_cpu_percent,
    to_megabytes,
    processing_rate,
)
from weirwatch.functions.statistics import quantiles, slope
from weirwatch.functions.values import finite
from weirwatch.operators.batches import TRIGGER_MS
from weirwatch.operators.lookup import attach

LATENCY_PERCENTILES = (50, 95, 99)


def normalize_model_name() -> Column:
    """Trim and lowercase a run's manually entered `model_name`."""
    return lower(trim("model_name"))


def summarize_by_offset_cap(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize capped batch counts, latency and throughput per `max_offsets` batch limit."""
    offset_caps = runs.select("run_id", "max_offsets").dropna()
    return (
        attach(batches, offset_caps, ["run_id"])
        .groupBy("max_offsets")
        .agg(
            count_distinct("run_id").alias("runs"),
            count("*").alias("batches"),
            count_if(col("total_rows") >= col("max_offsets")).alias("capped_batches"),
            avg("latency_ms").alias("mean_latency_ms"),
            avg(processing_rate()).alias("mean_rows_per_s"),
            F.max(processing_rate()).alias("peak_rows_per_s"),
        )
    )


def summarize_by_producer_config(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize the detector's input rate and latency by producer count and configuration.

    The three producer settings are all-or-nothing, so a run missing any of them used all defaults.
    """
    defaults = {"linger_ms": LINGER_MS, "batch_kb": BATCH_KB, "acks": ACKS}
    has_all_settings = expr(" AND ".join(f"{name} IS NOT NULL" for name in defaults))
    settings = (
        runs.filter(isnotnull("producers"))
        .withColumns(
            {
                k: when(has_all_settings, col(k)).otherwise(v)
                for k, v in defaults.items()
            }
        )
        .replace("-1", "all", "acks")
    )
    per_run = _aggregate_batch_totals(batches).join(settings, "run_id")
    return per_run.groupBy("producers", *defaults).agg(
        count("*").alias("runs"),
        F.sum("batches").alias("batches"),
        _pooled_mean("input_rate_sum", "batches").alias("mean_input_rows_per_s"),
        F.max("peak_input_rate").alias("peak_input_rows_per_s"),
        _pooled_mean("latency_sum", "batches").alias("mean_latency_ms"),
    )


def fit_latency_cost(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit latency as a fixed overhead plus a per-row cost for each model and core count.

    `sustainable_rows_per_s` is the input rate at which batch latency equals the trigger interval.
    """
    run_configs = (
        _normalize_named_runs(runs)
        .filter(col("cores") > 0)
        .select("run_id", "model_name", "cores")
    )
    latency_slope = slope("latency_ms", "total_rows")
    linear_fits = (
        attach(batches, run_configs, ["run_id"])
        .groupBy("model_name", "cores")
        .agg(
            count("*").alias("batches"),
            (avg("latency_ms") - latency_slope * avg("total_rows")).alias("fixed_ms"),
            latency_slope.alias("ms_per_row"),
        )
    )
    headroom_ms = TRIGGER_MS - col("fixed_ms")
    ms_per_row = col("ms_per_row")
    sustainable_rate = when(
        (ms_per_row > 0) & (headroom_ms > 0), headroom_ms / ms_per_row / TRIGGER_SECONDS
    )
    return linear_fits.withColumn("sustainable_rows_per_s", sustainable_rate)


def compute_latency_percentiles(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute approximate median and tail batch latency per model."""
    models = _normalize_named_runs(runs).select("run_id", "model_name")
    per_model = (
        attach(batches, models, ["run_id"])
        .groupBy("model_name")
        .agg(
            count("*").alias("batches"),
            quantiles(
                "latency_ms", [percent / 100 for percent in LATENCY_PERCENTILES]
            ).alias("found"),
        )
    )
    percentile_cols = {
        f"p{percent}_ms": col("found")[i]
        for i, percent in enumerate(LATENCY_PERCENTILES)
    }
    return per_model.withColumns(percentile_cols).drop("found")


def compute_serving_costs(
    batches: DataFrame, samples: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute mean throughput, latency, CPU and memory per model, pooling rows across its runs."""
    cpu = finite("process_cpu_percent")
    usage = (
        samples.distinct()
        .groupBy("run_id")
        .agg(
            F.sum(cpu).alias("cpu_sum"),
            count(cpu).alias("cpu_samples"),
            F.sum(to_megabytes(col("rss_bytes"))).alias("rss_sum"),
            count("rss_bytes").alias("rss_samples"),
        )
    )
    per_run = (
        _normalize_named_runs(runs)
        .join(_aggregate_batch_totals(batches), "run_id", "left")
        .join(usage, "run_id", "left")
        .withColumn("cpu_sum", normalize_cpu_percent("cpu_sum"))
    )
    return per_run.groupBy("model_name").agg(
        count("*").alias("runs"),
        _pooled_mean("rate_sum", "batches").alias("mean_rows_per_s"),
        _pooled_mean("latency_sum", "batches").alias("mean_latency_ms"),
        _pooled_mean("cpu_sum", "cpu_samples").alias("mean_cpu_percent"),
        _pooled_mean("rss_sum", "rss_samples").alias("mean_rss_mb"),
    )


def _normalize_named_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(isnotnull("model_name")).withColumn(
        "model_name", normalize_model_name()
    )


def _aggregate_batch_totals(batches: DataFrame) -> DataFrame:
    return batches.groupBy("run_id").agg(
        count("*").alias("batches"),
        F.sum(col("latency_ms").cast("double")).alias("latency_sum"),
        F.sum(processing_rate()).alias("rate_sum"),
        F.sum(input_rate()).alias("input_rate_sum"),
        F.max(input_rate()).alias("peak_input_rate"),
    )


def _pooled_mean(sum_col: str, count_col: str) -> Column:
    """Compute the pooled mean from per-run sums and counts, excluding runs with a null sum."""
    return try_divide(F.sum(sum_col), F.sum(when(isnotnull(sum_col), col(count_col))))
