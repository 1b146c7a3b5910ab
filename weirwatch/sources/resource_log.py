"""Read the CSV resource log written by a process monitor running alongside a detector."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from weirwatch.functions.rates import BYTES_PER_MB
from weirwatch.functions.times import MICROS_PER_SECOND, from_epoch_micros

# The log's five columns. The timestamp is in Unix epoch seconds.
SCHEMA = (
    "timestamp double, process_cpu_percent double, system_relative_cpu double, "
    "ram_rss_mb double, ram_vms_mb double"
)


def read_samples(spark: SparkSession, location: str, run_id: int = 0) -> DataFrame:
    """Read one run's log as resource samples, dropping headers and rows without a timestamp."""

    def scale_to_bigint(column: str, factor: int) -> Column:
        return F.round(col(column) * factor).try_cast("bigint")

    samples = (
        spark.read.schema(SCHEMA)
        .csv(location)
        .select(
            lit(run_id).cast("bigint").alias("run_id"),
            from_epoch_micros(scale_to_bigint("timestamp", MICROS_PER_SECOND)).alias(
                "sampled_at"
            ),
            "process_cpu_percent",
            scale_to_bigint("ram_rss_mb", BYTES_PER_MB).alias("rss_bytes"),
            scale_to_bigint("ram_vms_mb", BYTES_PER_MB).alias("vms_bytes"),
        )
    )
    return samples.filter(isnotnull("sampled_at"))
