"""Sessionize alert spans into episodes, the incidents that an operator acts on."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, to_date, when


def sessionize(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge consecutive spans within each run that are at most `gap` apart.

    Spans must be at most `gap` long and must not overlap. The first pass partitions by run and day.
    The second merges only episodes near midnight across days, so that a long run is never processed
    by a single task.
    """
    start = col("first_alert_at")
    end = col("last_alert_at")
    day, padding = to_date(start), lit(2 * gap)
    is_within_day = to_date(start - padding) == to_date(end + padding)
    return _sessionize_partition(
        _sessionize_partition(spans, gap, day), gap, when(is_within_day, day)
    )


def _sessionize_partition(
    spans: DataFrame, gap: timedelta, partition_key: Column
) -> DataFrame:
    window = Window.partitionBy("run_id", "part").orderBy("first_alert_at")
    time_since_previous = col("first_alert_at") - lag("last_alert_at").over(window)
    return (
        spans.withColumn("part", partition_key)
        .withColumn("is_new", time_since_previous > lit(gap))
        .withColumn("episode", count_if("is_new").over(window))
        .groupBy("run_id", "part", "episode")
        .agg(
            F.min("first_alert_at").alias("first_alert_at"),
            F.max("last_alert_at").alias("last_alert_at"),
            F.sum("alerts").alias("alerts"),
            F.sum("confirmed").alias("confirmed"),
            F.max("peak_probability").alias("peak_probability"),
        )
        .drop("part", "episode")
    )
