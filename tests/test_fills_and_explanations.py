"""Tests for imputation, medians and alarm explanations against Python reference implementations."""

import math
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests import plant
from tests.compare import assert_rows_equal, collect_sorted_rows
from weirwatch.operators import ordered
from weirwatch.operators.fills import apply_fill_rules
from weirwatch.operators.medians import compute_feature_medians
from weirwatch.plans import messages
from weirwatch.record import FEATURES, FIELDS, MESSAGE_KEY
from weirwatch.sources.small import read_report
from weirwatch.sources.tables import READINGS


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def reference_medians(records_df) -> dict[str, float]:
    columns = records_df.select(*FEATURES).toArrow().to_pydict()
    finite_values = {
        name: list(filter(is_finite, values)) for name, values in columns.items()
    }
    return {
        name: median_low(values) for name, values in finite_values.items() if values
    }


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("size", [0, 2, 40_001])
def test_medians_are_exact_with_ties_nulls_and_infinities(spark, size):
    value_exprs = [
        "xxhash64(id)",
        "id % 2",
        "NULL",
        "if(id % 3 = 0, id, double('inf'))",
    ] * 4
    columns = (f"double({expr}) AS {name}" for name, expr in zip(FEATURES, value_exprs))
    records_df = spark.range(size).selectExpr(*columns)
    assert compute_feature_medians(records_df) == reference_medians(records_df)


def test_alarm_is_attributed_to_sensor_whose_normal_median_minimizes_probability(
    spark, models, data_dir
):
    normal_medians = reference_medians(
        READINGS.read(spark, data_dir).filter("label = 0")
    )
    expected = []
    for record in messages.decode_messages(spark, data_dir).toArrow().to_pylist():
        variants = [
            record,
            *(record | {name: value} for name, value in normal_medians.items()),
        ]
        values = np.array(
            [[variant[name] for name in FEATURES] for variant in variants], float
        )
        probability, *counterfactual_scores = (
            models["forest"].judge(values).probability.tolist()
        )
        explanation, min_score = (None, None, None, None, False), min(
            counterfactual_scores
        )
        if min_score < probability - 1e-12:
            name = next(
                name
                for name, score in zip(normal_medians, counterfactual_scores)
                if score <= min_score + 1e-12
            )
            explanation = (
                name,
                record[name],
                normal_medians[name],
                min_score,
                min_score <= 0.5,
            )
        if probability > 0.5:
            expected.append(
                (*(record[name] for name in MESSAGE_KEY), probability, *explanation)
            )
    assert expected
    assert_rows_equal(messages.alarm_explanations(spark, data_dir), expected)


def test_incomplete_messages_are_scored_under_each_fill_rule(
    spark, models, data_dir, tmp_path
):
    network = models["network"]
    last_values = {}
    expected = []
    decoded_df = messages.decode_messages(spark, data_dir).filter("NOT malformed")
    for row in decoded_df.select(*MESSAGE_KEY, *FIELDS).orderBy(*MESSAGE_KEY).collect():
        key, values, means = row[:3], row[3:-1], network.scaler.means

        def impute(fill_values):
            return [
                value if is_finite(value) else fill
                for value, fill in zip(values, fill_values)
            ]

        last_values[key[:2]] = impute(last_values.get(key[:2], means))
        zero_filled = [0 if value is None else value for value in values]
        if missing_count := len(values) - sum(map(is_finite, values)):
            scores = network.judge(
                np.array([zero_filled, impute(means), last_values[key[:2]]], float)
            )
            for rule, probability in zip(
                ("current", "mean", "last"), scores.probability.tolist()
            ):
                model_output = probability if is_finite(probability) else None, float(
                    probability >= 0.5
                )
                expected.append((*key, rule, row.label, missing_count, *model_output))
    assert expected
    assert_rows_equal(
        messages.fill_rule_comparison(spark, data_dir, str(tmp_path)), expected
    )

    report_df = read_report(spark, str(tmp_path), "rules")
    for rule, *error_counts in collect_sorted_rows(
        report_df.select("fill_rule", "false_alarms", "missed_attacks")
    ):
        outcomes = [(row[4], row[-1]) for row in expected if row[3] == rule]
        assert error_counts == [outcomes.count((0, 1)), outcomes.count((1, 0))]


def test_forward_fill_crosses_blocks_but_not_message_partitions(spark):
    other_columns = (
        f"{plant.NORMAL_RECORD[name]}D AS {name}"
        for name in FIELDS
        if name != "dam_level"
    )
    records_df = spark.range(20_000).selectExpr(
        "1L AS run_id",
        "id % 2 AS partition_no",
        "id DIV 2 AS msg_offset",
        "if(id = 10, 7D, double('NaN')) AS dam_level",
        *other_columns,
    )
    filled_df = apply_fill_rules(records_df, [-1.0] * len(FEATURES)).filter(
        "fill_rule = 'last'"
    )
    actual_df = filled_df.groupBy("partition_no", "dam_level").count()
    assert_rows_equal(actual_df, [(0, -1.0, 5), (0, 7.0, 9_994), (1, -1.0, 10_000)])


def test_forward_fill_parallelism_scales_with_message_count(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1_000, raising=False)
    other_columns = (
        f"{plant.NORMAL_RECORD[name]}D AS {name}"
        for name in FIELDS
        if name != "dam_level"
    )
    records_df = spark.range(30_000).selectExpr(
        "id DIV 10 AS run_id",
        "0L AS partition_no",
        "id % 10 AS msg_offset",
        "if(id % 10 = 0, double(id DIV 10), NULL) AS dam_level",
        *other_columns,
    )
    filled_df = apply_fill_rules(records_df, [-1.0] * len(FEATURES)).filter(
        "fill_rule = 'last'"
    )
    correct_counts_df = filled_df.groupBy(spark_partition_id()).agg(
        F.expr("count_if(dam_level = run_id)")
    )
    rows_per_task = [count for _, count in correct_counts_df.collect()]
    assert sum(rows_per_task) == 27_000
    assert max(rows_per_task) < 1_500
