"""What-if analysis of predictions with fewer trees or a missing sensor.

Both analyses need dozens of predictions per record. Each task aggregates its predictions
locally and returns only the counts to Spark.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weirwatch.functions.values import is_labelled
from weirwatch.models.base import MatrixModel, Model
from weirwatch.models.numerics import to_matrix
from weirwatch.operators.scoring import as_parameters
from weirwatch.operators.tallies import Sums, sum_partition_arrays
from weirwatch.record import FEATURES, FIELDS
from weirwatch.sources.small import create_small_dataframe


def compute_ensemble_size_curve(
    records: DataFrame, ensembles: Mapping[str, Model]
) -> DataFrame:
    """Compute errors and accuracy on labelled records for each ensemble's first 1..n trees."""
    ensembles = as_parameters(records.sparkSession, ensembles)
    sizes = [
        (name, k + 1) for name, model in ensembles.items() for k in range(model.size)
    ]

    def count_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[Sums]:
        for batch in batches:
            *features, label = batch.columns
            values, is_attack = to_matrix(features), label.to_numpy() == 1
            alarms = np.vstack(
                [model.alarms_by_size(values) for model in ensembles.values()]
            )
            yield {
                "errors": (alarms != is_attack).sum(axis=1),
                "readings": batch.num_rows,
            }

    sums = sum_partition_arrays(
        _filter_labelled(records), count_errors, errors=(len(sizes),), readings=()
    )
    rows = [
        (*size, int(errors), _safe_divide(sums["readings"] - errors, sums["readings"]))
        for size, errors in zip(sizes, sums["errors"])
    ]
    schema = "model_name string, trees int, errors bigint, accuracy double"
    return create_small_dataframe(records.sparkSession, rows, schema)


def compute_outage_impact(records: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Measure how nulling each feature changes each model's predictions on labelled records."""
    models = as_parameters(records.sparkSession, models)
    outages = [(name, feature) for name in models for feature in FEATURES]

    def count_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[Sums]:
        for batch in batches:
            changes = [
                row
                for model in models.values()
                for row in _simulate_outages(model, batch)
            ]
            yield {"changes": np.array(changes), "readings": batch.num_rows}

    sums = sum_partition_arrays(
        _filter_labelled(records), count_changes, changes=(len(outages), 4), readings=()
    )
    rows = [
        (
            *outage,
            int(new),
            int(lost),
            *(_safe_divide(count, sums["readings"]) for count in correct_counts),
        )
        for outage, (new, lost, *correct_counts) in zip(outages, sums["changes"])
    ]
    schema = (
        "model_name string, feature string, new_alarms bigint, lost_alarms bigint, "
        "accuracy_before double, accuracy_after double"
    )
    return create_small_dataframe(records.sparkSession, rows, schema)


def _filter_labelled(records: DataFrame) -> DataFrame:
    return records.filter(is_labelled()).select(*FIELDS)


def _safe_divide(numerator: float, denominator: float) -> float | None:
    return numerator / denominator if denominator else None


def _simulate_outages(model: MatrixModel, batch: pa.RecordBatch) -> Iterator[list[int]]:
    """Yield [new alarms, lost alarms, correct before, correct after] for each nulled feature."""
    *features, label = batch.columns
    values = to_matrix(features, model.null_value)
    is_attack = label.to_numpy() == 1
    before = model.judge(values).alarm
    for index in range(len(FEATURES)):
        # Pump and switch values are often equivalent to null, so those rows need no rescoring.
        needs_rescoring = ~model.reads_as_null(values[:, index], index)
        masked_values = values[needs_rescoring]
        after = before.copy()
        masked_values[:, index] = model.null_value
        after[needs_rescoring] = model.judge(masked_values).alarm
        outcomes = (
            after & ~before,
            before & ~after,
            before == is_attack,
            after == is_attack,
        )
        yield list(map(np.count_nonzero, outcomes))
