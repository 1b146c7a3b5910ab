"""Splits and folds have the expected proportions and are independent of data layout."""

import math

import pytest
from weirwatch.plans.readings import split_random, split_stratified


@pytest.fixture
def table(spark):
    label_expr = "get(array(0D, 0D, 0D, 0D, 1D, 1D, 2D, double('NaN')), int(id % 9))"
    return spark.range(9000).selectExpr("id * 1000 AS id", f"{label_expr} AS label")


def assert_test_fraction(splits: list[str]) -> None:
    assert abs(splits.count("test") / len(splits) - 0.2) <= 2 / math.sqrt(len(splits))


@pytest.mark.parametrize("query", [split_random, split_stratified])
def test_split_holds_out_20_percent_per_label_and_id_decile(spark, medium_dir, query):
    rows = query(spark, medium_dir).orderBy("reading_id").collect()
    decile_size = len(rows) // 10
    for start in range(0, 10 * decile_size, decile_size):
        assert_test_fraction([row.split for row in rows[start : start + decile_size]])
    for label in (0, 1):
        assert_test_fraction([row.split for row in rows if row.label == label])
