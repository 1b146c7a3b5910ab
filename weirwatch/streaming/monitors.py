"""Streaming aggregations over messages, each upserted into a metrics table.

State is kept per run, scenario or time window, never per message, and each task pre-aggregates
its partition before the shuffle.

Messages can arrive hours late. By default there is no watermark, so late data is counted and
windows never close. With a `max_lateness` such as "6 hours", older windows are evicted from state
and their stored results become final.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    struct,
    try_divide,
    window,
)

from weirwatch.defaults import TRIGGER_SECONDS
from weirwatch.functions.times import as_instant, on_utc_clock
from weirwatch.functions.values import is_labelled, scenario_key
from weirwatch.models.base import Model
from weirwatch.operators import episodes, features, quality
from weirwatch.operators.columns import filter_no_pushdown
from weirwatch.operators.messages import decode
from weirwatch.operators.scoring import score_side_by_side
from weirwatch.record import MESSAGE_KEY
from weirwatch.sources.small import create_small_dataframe
from weirwatch.sources.tables import MESSAGES
from weirwatch.stores.live_table import MergeOnReadTable
from weirwatch.streaming.job import StreamJob

EPISODE_GAP_SECONDS = 5


@dataclass(frozen=True)
class MetricSpec:
    """A metric definition: `aggregate` groups messages by `keys`; `present` is applied on read."""

    keys: tuple[str, ...]
    aggregate: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame] = lambda df: df


@dataclass(frozen=True, kw_only=True)
class Monitor(StreamJob):
    """A streaming job that upserts each batch's updated metrics into the table at `location`."""

    figures: MetricSpec
    location: str

    output_mode = "update"

    @cached_property
    def table(self) -> MergeOnReadTable:
        """The table that stores the metrics."""
        return MergeOnReadTable(self.location, self.figures.keys)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the metrics as of the last written batch. Safe to call while the job runs."""
        schema = self.figures.aggregate(
            create_small_dataframe(spark, [], MESSAGES.schema)
        ).schema
        return self.figures.present(self.table.read(spark, schema))

    def _stream(self, spark: SparkSession) -> DataFrame:
        return self.figures.aggregate(
            self.source.open(spark, self.checkpoint, on_all_cores=True)
        )

    def _store(self, df: DataFrame, trigger_id: int) -> None:
        self.source.verify(df.sparkSession, self.checkpoint, trigger_id)
        self.table.upsert(df, trigger_id)

    def _has_output(self, spark: SparkSession) -> bool:
        return self.table.exists(spark)


@dataclass(frozen=True)
class TimeWindowSpec:
    """Event-time windows over `sent_at` in UTC: sliding if `slide` is set, otherwise tumbling."""

    length: str
    slide: str | None = None
    max_lateness: str | None = None

    def aggregate(
        self, records: DataFrame, keys: Sequence[str], **figures: Column
    ) -> DataFrame:
        """Compute the aggregates in `figures` per key and `window_start`."""
        events_df = records.withColumn("instant", as_instant("sent_at"))
        if self.max_lateness:
            events_df = events_df.withWatermark("instant", self.max_lateness)
        return (
            events_df.groupBy(*keys, window("instant", self.length, self.slide))
            .agg(*(agg_expr.alias(name) for name, agg_expr in figures.items()))
            .select(*keys, on_utc_clock("window.start").alias("window_start"), *figures)
        )


def rate_series(
    model: Model, seconds: int = TRIGGER_SECONDS, max_lateness: str | None = None
) -> MetricSpec:
    """Track counts by prediction, message rate and anomaly share per run and event-time window."""
    window_spec = TimeWindowSpec(f"{seconds} seconds", max_lateness=max_lateness)

    def aggregate(messages: DataFrame) -> DataFrame:
        total_count = count("*")
        anomaly_count = count_if(col("prediction") == 1)
        return window_spec.aggregate(
            model.score(decode(messages, model.sensors)),
            ["run_id"],
            total_rows=total_count,
            normal_rows=total_count - anomaly_count,
            anomaly_rows=anomaly_count,
            input_rows_per_s=total_count / seconds,
            anomaly_share=anomaly_count / total_count,
        )

    return MetricSpec(("run_id", "window_start"), aggregate)


def live_confusion(model: Model) -> MetricSpec:
    """Track the confusion matrix and accuracy per run, using the labels in the messages."""

    def aggregate(messages: DataFrame) -> DataFrame:
        return (
            model.score(decode(messages, model.sensors))
            .groupBy("run_id")
            .agg(
                *quality.count_outcomes(), count_if(~is_labelled()).alias("unlabelled")
            )
            .withColumn("accuracy", quality.accuracy())
        )

    return MetricSpec(("run_id",), aggregate)


def shadow_quality(
    deployed: Model,
    shadow: Model,
    names: tuple[str, str] = ("deployed", "shadow"),
    length: str = "1 hour",
    slide: str = "15 minutes",
    max_lateness: str | None = None,
) -> MetricSpec:
    """Track two models' disagreements and `<name>_accuracy` per sliding window across all runs."""
    window_spec = TimeWindowSpec(length, slide, max_lateness)
    models = dict(zip(names, (deployed, shadow)))

    def aggregate(messages: DataFrame) -> DataFrame:
        deployed_pred, shadow_pred = predictions = [
            col(f"{name}_prediction") for name in names
        ]
        labelled_count = count_if(is_labelled())
        accuracies = {
            f"{name}_accuracy": try_divide(
                count_if(prediction == col("label")), labelled_count
            )
            for name, prediction in zip(names, predictions)
        }
        return window_spec.aggregate(
            score_side_by_side(decode(messages), models),
            [],
            messages=count("*"),
            disagreements=count_if(deployed_pred != shadow_pred),
            labelled=labelled_count,
            **accuracies,
        )

    return MetricSpec(("window_start",), aggregate)


def running_scaler() -> MetricSpec:
    """Track finite and missing value counts, mean and standard deviation per feature."""

    def format_feature_stats(moments_df: DataFrame) -> DataFrame:
        return features.for_every_feature(moments_df).drop("position")

    return MetricSpec(
        ("index",),
        lambda messages: features.moments(decode(messages)),
        format_feature_stats,
    )


def scenario_status(model: Model) -> MetricSpec:
    """Track message and anomaly totals and the latest prediction per operating scenario."""

    def aggregate(messages: DataFrame) -> DataFrame:
        records = (
            decode(messages)
            .withColumn("scenario", scenario_key())
            .filter(isnotnull("scenario"))
        )
        status = struct("sent_at", *MESSAGE_KEY, "probability", "prediction")
        return (
            model.score(records)
            .groupBy("scenario")
            .agg(
                count("*").alias("messages"),
                count_if(col("prediction") == 1).alias("anomalies"),
                F.max(status).alias("latest"),
            )
            .select("scenario", "messages", "anomalies", "latest.*")
        )

    return MetricSpec(("scenario",), aggregate)


def alert_episodes(
    model: Model,
    gap_seconds: int = EPISODE_GAP_SECONDS,
    max_lateness: str | None = None,
) -> MetricSpec:
    """Sessionize each run's alerts into episodes, with an inactivity gap of `gap_seconds`.

    Alerts are aggregated into tumbling windows of `gap_seconds`, so all alerts in a window belong
    to the same episode. Windows are sessionized on read, so a late alert can merge two episodes by
    filling the window between them. A session window would send all of a run's alerts to one task.
    """
    window_spec = TimeWindowSpec(f"{gap_seconds} seconds", max_lateness=max_lateness)

    def aggregate(messages: DataFrame) -> DataFrame:
        scored_df = model.score(decode(messages, model.sensors))
        return window_spec.aggregate(
            filter_no_pushdown(scored_df, col("prediction") == 1),
            ["run_id"],
            first_alert_at=F.min("sent_at"),
            last_alert_at=F.max("sent_at"),
            alerts=count("*"),
            confirmed=count_if(col("label") == 1),
            peak_probability=F.max("probability"),
        )

    def sessionize_windows(windows_df: DataFrame) -> DataFrame:
        return episodes.sessionize(windows_df, timedelta(seconds=gap_seconds))

    return MetricSpec(("run_id", "window_start"), aggregate, sessionize_windows)
