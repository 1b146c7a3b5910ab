"""Attribute each alarm to the sensor whose reset to baseline lowers the probability most."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, get

from weirwatch.defaults import DECISION_THRESHOLD
from weirwatch.functions.values import field_name, columns_to_array
from weirwatch.models.base import MatrixModel, Model
from weirwatch.models.numerics import to_matrix
from weirwatch.operators.columns import with_column_no_pushdown
from weirwatch.record import FEATURES

# Absolute tolerance for treating two probabilities as equal.
TOLERANCE = 1e-12


def explain_alarms(
    records: DataFrame, model: Model, normal_values: Mapping[str, float]
) -> DataFrame:
    """Return the records that raise an alarm, with their `probability` and feature attribution.

    Each alarm is rescored with one feature at a time set to its entry in `normal_values`. `feature`
    is the one that gives the lowest probability, with ties broken by feature order. It is returned
    with its `sensor_value`, `normal_value` and `probability_if_normal`; all four are null if no
    feature lowers the probability. `cleared` indicates whether that replacement alone clears the
    alarm. No shuffle is required.
    """
    matrix_model = model.as_parameters(records.sparkSession)
    baseline = np.array([normal_values.get(name, np.nan) for name in FEATURES])

    @arrow_udf(
        "probability double, alarm boolean, index int, normal double, lowest double"
    )
    def explain_batch(*features: pa.Array) -> pa.Array:
        values = to_matrix(features, matrix_model.null_value)
        probability, is_alarm = matrix_model.judge(values)
        index, min_probability = _find_best_replacements(
            matrix_model, values, is_alarm, baseline
        )
        is_unexplained = ~(min_probability < probability - TOLERANCE)
        attribution = {
            "index": index.astype(np.int32),
            "normal": baseline[index],
            "lowest": min_probability,
        }
        attribution = {
            name: pa.array(column, mask=is_unexplained)
            for name, column in attribution.items()
        }
        predictions = {"probability": probability, "alarm": is_alarm}
        return pa.record_batch(predictions | attribution).to_struct_array()

    explanation = col("_why")
    alarms = with_column_no_pushdown(records, "_why", explain_batch(*FEATURES)).filter(
        explanation["alarm"]
    )
    return alarms.select(
        *records.columns,
        explanation["probability"].alias("probability"),
        field_name(explanation["index"]).alias("feature"),
        get(columns_to_array(), explanation["index"]).alias("sensor_value"),
        explanation["normal"].alias("normal_value"),
        explanation["lowest"].alias("probability_if_normal"),
        (explanation["lowest"] <= DECISION_THRESHOLD + TOLERANCE)
        .eqNullSafe(True)
        .alias("cleared"),
    )


def _find_best_replacements(
    model: MatrixModel, values: np.ndarray, is_alarm: np.ndarray, baseline: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the best feature to replace and the resulting probability per record.

    The probability is infinite if the record has no candidate replacement.
    """
    rescored = np.full(values.shape, np.inf)
    for index in np.flatnonzero(np.isfinite(baseline)):
        # Skip rescoring values already at baseline, the common case for pumps and switches.
        needs_rescore = is_alarm & (values[:, index] != baseline[index])
        replaced = values[needs_rescore]
        replaced[:, index] = baseline[index]
        rescored[needs_rescore, index] = np.nan_to_num(
            model.judge(replaced).probability, nan=np.inf
        )
    min_probability = rescored.min(axis=1)
    return (rescored <= min_probability[:, None] + TOLERANCE).argmax(
        axis=1
    ), min_probability
