"""Imputation strategies for missing sensor values. Any non-finite value is treated as missing."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
)

from weirwatch.functions.values import finite, has_finite_features, is_labelled
from weirwatch.operators import ordered
from weirwatch.record import FEATURES, MESSAGE_KEY, PARTITION_KEY


def apply_fill_rules(records: DataFrame, means: Sequence[float]) -> DataFrame:
    """Return one row per incomplete decoded message and `fill_rule`, with `missing_features`.

    'current' passes missing values to the model unchanged, and 'mean' imputes the feature mean.
    'last' forward-fills within the run and partition with unbounded lookback, falling back to the
    mean. Large partitions are split into blocks and processed in parallel.
    """
    finite_values = list(map(finite, FEATURES))
    forward_fill_cols = {
        f"last_{name}": value for name, value in zip(FEATURES, finite_values)
    }
    has_missing = ~has_finite_features()
    incomplete = ordered.forward_fill(
        records, PARTITION_KEY, "msg_offset", has_missing, **forward_fill_cols
    )

    rules = array(
        _build_filled_struct("current", map(col, FEATURES)),
        _build_filled_struct("mean", map(coalesce, finite_values, map(lit, means))),
        _build_filled_struct("last", map(coalesce, forward_fill_cols, map(lit, means))),
    )
    missing_count = sum(value.isNull().cast("int") for value in finite_values).alias(
        "missing_features"
    )
    return incomplete.select(
        *MESSAGE_KEY, "label", missing_count, explode(rules).alias("way")
    ).select(*MESSAGE_KEY, "way.*", "label", "missing_features")


def evaluate_fill_rules(scored: DataFrame) -> DataFrame:
    """Compute accuracy, false alarms and missed attacks per `fill_rule` on labelled messages."""
    prediction = col("prediction")
    label = col("label")
    by_rule = scored.filter(is_labelled()).groupBy("fill_rule")
    return by_rule.agg(
        count("*").alias("messages"),
        avg((prediction == label).cast("double")).alias("accuracy"),
        count_if(prediction > label).alias("false_alarms"),
        count_if(prediction < label).alias("missed_attacks"),
    ).orderBy("fill_rule")


def _build_filled_struct(rule: str, values: Iterable[Column]) -> Column:
    features = (value.alias(name) for name, value in zip(FEATURES, values))
    return struct(lit(rule).alias("fill_rule"), *features)
