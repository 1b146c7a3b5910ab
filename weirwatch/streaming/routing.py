"""Routing strategies that transform a detector's input messages into routed records.

Each factory returns a transform that works on both static tables and micro-batches.
"""

from collections.abc import Mapping
from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    pandas_udf,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from weirwatch.functions.values import has_finite_features, route
from weirwatch.models.base import Model
from weirwatch.operators.load_tests import normalize_model_name
from weirwatch.operators.lookup import attach
from weirwatch.operators.messages import decode
from weirwatch.operators.scoring import as_parameters, predict_with_named
from weirwatch.record import MESSAGE_KEY, DEFAULT_SENSORS, Sensors
from weirwatch.streaming.detector import Routing, StatefulRouting

DEFAULT_MODEL = "forest"


def by_verdict(model: Model) -> Routing:
    """Score and route each message by its prediction. Malformed messages are scored as 17 nulls."""

    def route_messages(messages: DataFrame) -> DataFrame:
        return _select_routed_records(
            model.score(decode(messages, model.sensors)), model.sensors, "probability"
        )

    return route_messages


def with_quarantine(model: Model) -> Routing:
    """Route like `by_verdict`, but quarantine invalid messages with their payload and `reason`."""

    def route_messages(messages: DataFrame) -> DataFrame:
        reason = (
            when(zeroifnull(length("payload")) == 0, "no_payload")
            .when(col("malformed"), "malformed")
            .when(~has_finite_features(model.sensors), "bad_feature")
        )
        is_valid = isnull("reason")
        records = decode(messages, model.sensors).withColumn("reason", reason)
        scored_df = model.score(records).withColumns(
            {
                "payload": when(~is_valid, col("payload")),
                "probability": when(is_valid, col("probability")),
                "prediction": when(is_valid, col("prediction")),
            }
        )
        return _select_routed_records(
            scored_df, model.sensors, "reason", "payload", "probability"
        )

    return route_messages


def route_by_run_model(
    runs: DataFrame, models: Mapping[str, Model], default: str = DEFAULT_MODEL
) -> Routing:
    """Score each message with its run's model from `runs`, falling back to `default`."""
    cached_params = {}

    def route_messages(messages: DataFrame) -> DataFrame:
        run_models_df = runs.select(
            "run_id", normalize_model_name().alias("model_name")
        )
        known_models_df = run_models_df.where(col("model_name").isin(*models))
        assigned_df = attach(
            messages, known_models_df, ["run_id"], "left", few_keys=True
        ).withColumns(
            {
                "defaulted": isnull("model_name"),
                "model_name": coalesce("model_name", lit(default)),
            }
        )
        if not cached_params:
            cached_params.update(as_parameters(messages.sparkSession, models))
        scored_df = predict_with_named(decode(assigned_df), cached_params)
        return _select_routed_records(
            scored_df, DEFAULT_SENSORS, "model_name", "defaulted"
        )

    return route_messages


def first_copies(model: Model) -> Routing:
    """Deduplicate payloads per run across all batches and score the well-formed ones.

    The state holds a 32-byte digest per payload and never expires. Duplicates are dropped before
    parsing, first within each task and then across tasks, so that a heavily repeated payload
    doesn't become a hot key in the shuffle.
    """

    def deduplicate(messages: DataFrame) -> DataFrame:
        @pandas_udf("boolean")
        def is_first_in_arrow_batch(run_id: pd.Series, digest: pd.Series) -> pd.Series:
            return ~pd.DataFrame({"run_id": run_id, "digest": digest}).duplicated()

        return (
            messages.withColumn("digest", unhex(sha2("payload", 256)))
            .where(is_first_in_arrow_batch.asNondeterministic()("run_id", "digest"))
            .dropDuplicates(["run_id", "digest"])
        )

    def route_messages(deduplicated_df: DataFrame) -> DataFrame:
        records = decode(deduplicated_df, model.sensors).where(~col("malformed"))
        scored_df = model.score(records).withColumn(
            "payload_sha256", lower(F.hex("digest"))
        )
        return _select_routed_records(
            scored_df, model.sensors, "payload_sha256", "probability"
        )

    return StatefulRouting(deduplicate, ("run_id", "digest"), route_messages)


def with_alarm_threshold(routing: Routing, threshold: float) -> Routing:
    """Wrap a routing that outputs `probability` to raise alarms at or above `threshold`.

    Records with a null probability raise no alarm, and quarantined records stay quarantined.
    """
    if isinstance(routing, StatefulRouting):
        return replace(routing, route=with_alarm_threshold(routing.route, threshold))

    def route_messages(messages: DataFrame) -> DataFrame:
        alarm = when(col("probability") >= threshold, 1.0).otherwise(0.0)
        prediction = when(isnotnull("prediction"), alarm)
        return (
            routing(messages)
            .withColumn("prediction", prediction)
            .withColumn("route", route())
        )

    return route_messages


def _select_routed_records(
    scored_df: DataFrame, sensors: Sensors, *extra_cols: str
) -> DataFrame:
    columns = (*MESSAGE_KEY, *sensors.fields, *extra_cols, "prediction")
    return scored_df.select(*columns, route().alias("route"))
