"""Column expressions for validating values and labels, thresholding scores and routing records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, isnan, lit, when

from weirwatch.defaults import DECISION_THRESHOLD
from weirwatch.record import FEATURES, FIELDS, DEFAULT_SENSORS, Sensors

NORMAL = "normal"
ANOMALY = "anomaly"
QUARANTINE = "quarantine"


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(value) < float("inf")


def finite(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def is_labelled() -> Column:
    """Check whether the label is exactly 0 or 1. Never returns null."""
    return expr("(label IN (0, 1)) IS TRUE")


def has_finite_features(sensors: Sensors = DEFAULT_SENSORS) -> Column:
    """Check whether all features are finite. Never returns null."""
    predicate = " AND ".join(
        f"abs({name}) < double('inf')" for name in sensors.features
    )
    return expr(f"({predicate}) IS TRUE")


def is_trainable(sensors: Sensors = DEFAULT_SENSORS) -> Column:
    """Check whether the record has a valid label and finite features. Never returns null."""
    return is_labelled() & has_finite_features(sensors)


def class_name() -> Column:
    """Map label 0 to 'normal', 1 to 'attack' and anything else to 'unlabelled'."""
    return expr(
        "CASE label WHEN 0 THEN 'normal' WHEN 1 THEN 'attack' ELSE 'unlabelled' END"
    )


def scenario_key() -> Column:
    """Return the scenario grouping key, normalizing non-finite values to null and -0.0 to 0.0."""
    return finite("treat_scenarioid") + 0.0


def columns_to_array(columns: Sequence[str] = FEATURES) -> Column:
    """Combine the named columns into an array column."""
    return expr(f"array({', '.join(columns)})")


def name_array(names: Sequence[str]) -> Column:
    """Return the names as an array literal."""
    return lit(list(names))


def field_name(index: Column | str) -> Column:
    """Return the column name of the field at a zero-based index in declaration order."""
    return get(name_array(FIELDS), index)


def apply_threshold(
    probability: Column, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1.0 if the probability exceeds the threshold, else 0.0 (including null and NaN)."""
    return when(~isnan(probability) & (probability > threshold), 1.0).otherwise(0.0)


def route() -> Column:
    """Map the prediction to a sink. Unscored records are quarantined for repair, not dropped."""
    prediction = col("prediction")
    return (
        when(prediction == 1, ANOMALY)
        .when(prediction == 0, NORMAL)
        .otherwise(QUARANTINE)
    )
