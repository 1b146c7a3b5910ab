"""Training jobs meet accuracy targets on held-out records and persist the results they report."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests import plant
from tests.compare import assert_rows_equal, collect_sorted_rows
from weirwatch.functions.values import is_trainable
from weirwatch.operators import quality
from weirwatch.operators.messages import decode
from weirwatch.plans import streams
from weirwatch.record import FEATURES, FIELDS, MESSAGE_KEY
from weirwatch.sources.tables import DATASET_LINES, MESSAGES, READINGS
from weirwatch.training import insight


def compute_accuracy_by_group(
    scored_df, *group_cols, prediction_col="prediction"
) -> dict:
    accuracy = avg((col(prediction_col) == col("label")).cast("int"))
    return {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(scored_df.groupBy(*group_cols).agg(accuracy))
    }


def as_arrays(records_df) -> tuple[np.ndarray, np.ndarray]:
    values = (
        records_df.where(is_trainable())
        .select(*FIELDS)
        .toArrow()
        .to_pandas()
        .to_numpy()
    )
    return values[:, :-1], values[:, -1]


def test_trained_forest_scores_every_message(spark, medium_dir):
    predictions_df = streams.train_then_serve(spark, medium_dir)
    decoded_df = decode(MESSAGES.read(spark, medium_dir))
    assert_rows_equal(
        predictions_df.select(*MESSAGE_KEY, "label"),
        decoded_df.select(*MESSAGE_KEY, "label"),
    )
    outcomes_df = predictions_df.select(
        col("probability") > 0.5, "prediction", "route"
    ).distinct()
    assert_rows_equal(outcomes_df, [(False, 0.0, "normal"), (True, 1.0, "anomaly")])
    valid_df = predictions_df.join(
        decoded_df.where(is_trainable()), list(MESSAGE_KEY), "semi"
    )
    assert compute_accuracy_by_group(valid_df)[()] >= 0.90


def test_single_predictive_feature_gets_all_importance(spark):
    readings_df = plant.create_readings_df(
        spark, [plant.NORMAL_RECORD, plant.ATTACK_RECORD] * 20
    )
    importances = insight.compute_feature_importance(readings_df).collect()
    assert tuple(importances[0]) == (1, "dam_chlor_raw", 1.0)
    assert sorted(row.feature for row in importances) == sorted(FEATURES)
