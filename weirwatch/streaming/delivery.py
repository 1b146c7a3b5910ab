"""Reconciliation checks for lost, duplicate or unlogged records in a detector's output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from weirwatch.functions.values import ANOMALY, NORMAL
from weirwatch.record import MESSAGE_KEY, PARTITION_KEY


def summarize_delivered_offsets(records: DataFrame) -> DataFrame:
    """Return the record count, distinct offset count and offset range per partition and route."""
    return records.groupBy(*PARTITION_KEY, "route").agg(
        count("*").alias("messages"),
        count_distinct("msg_offset").alias("distinct_offsets"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def compute_route_totals(records: DataFrame, logged_batches: DataFrame) -> DataFrame:
    """Return delivered, distinct and logged message counts for the normal and anomaly routes."""
    delivered_df = records.groupBy("route").agg(
        count("*").alias("messages"),
        count_distinct(*MESSAGE_KEY).alias("distinct_messages"),
    )
    totals_df = logged_batches.agg(
        *(F.sum(f"{route}_rows").alias(route) for route in (NORMAL, ANOMALY))
    )
    logged_df = totals_df.unpivot([], [NORMAL, ANOMALY], "route", "logged_rows")
    return delivered_df.join(logged_df, "route", "right").fillna(0)


def build_backlog_report(start_offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Report each partition's 'latest' starting offset and skipped, scored and anomaly counts."""
    counts_df = records.groupBy(*PARTITION_KEY).agg(
        count("*").alias("scored"), count_if(col("route") == ANOMALY).alias("anomalies")
    )
    joined_df = start_offsets.drop("next_offset").join(
        counts_df, list(PARTITION_KEY), "full"
    )
    return joined_df.fillna(0, ["skipped", "scored", "anomalies"])
