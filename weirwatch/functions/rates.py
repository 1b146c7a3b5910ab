"""Rate calculations and unit conversions for the metric and resource logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from weirwatch.defaults import TRIGGER_SECONDS
from weirwatch.functions.values import finite

BYTES_PER_MB = 1_048_576


def input_rate(count_column: str = "total_rows") -> Column:
    """Compute rows per second over the nominal trigger interval, not the measured one."""
    return col(count_column) / TRIGGER_SECONDS


def processing_rate(
    count_column: str = "total_rows", latency_column: str = "latency_ms"
) -> Column:
    """Compute rows per second of processing time, or 0 if the latency is not positive."""
    latency_ms = col(latency_column)
    return when(latency_ms > 0, col(count_column) * 1000.0 / latency_ms).otherwise(0.0)


def rounded_rate(row_count: Column, duration_ms: Column) -> Column:
    """Compute rows per second as logged: the exact quotient rounded half up to two decimals."""
    rate = row_count.cast("decimal(19, 0)") * 1000 / duration_ms.cast("decimal(19, 0)")
    return when(duration_ms > 0, F.round(rate, 2)).otherwise(0).cast("decimal(25, 2)")


def to_megabytes(size_bytes: Column) -> Column:
    """Convert bytes to megabytes."""
    return size_bytes / BYTES_PER_MB


def normalize_cpu_percent(process_cpu_percent: Column | str) -> Column:
    """Divide CPU usage by the `cores` column, returning null if either is missing or invalid."""
    cores = col("cores")
    return when(cores > 0, finite(process_cpu_percent) / cores)
