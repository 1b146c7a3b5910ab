"""Tests that skew-handling operators spread hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, zeroifnull

from tests import plant
from tests.compare import assert_rows_equal
from weirwatch.operators import ordered, resources
from weirwatch.operators.lookup import attach
from weirwatch.sources.small import create_small_dataframe
from weirwatch.sources.tables import BATCH_LOGS, RESOURCE_SAMPLES


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, half sharing one key, with a sparse sort column and extreme outliers."""
    return spark.range(3000).selectExpr(
        "if(id % 2 = 0, 0, id % 97) AS key",
        "if(id % 500 = 1, xxhash64(id), id * id) AS place",
        "if(id % 7 = 0, NULL, hash(id) % 100) AS value",
    )


@pytest.mark.parametrize("cuts", [None, [0.0], [-5.0, 4.0, 16.0, 1e6, 1e30]])
def test_running_aggregates_match_window_for_any_block_boundaries(skewed, cuts):
    value = col("value")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {
            "total": zeroifnull(F.sum(value).over(preceding_window)),
            "rows": count("*").over(preceding_window),
            "most": F.max(value).over(preceding_window),
            "least": F.min(value).over(preceding_window),
        }
    )
    actual_df = ordered.with_running_aggregates(
        skewed,
        ["key"],
        "place",
        cuts or ordered.compute_block_boundaries(skewed, "place"),
        total=ordered.sum_before(value),
        rows=ordered.count_before(),
        most=ordered.max_before(value),
        least=ordered.min_before(value),
    )
    assert_rows_equal(actual_df, expected_df)


def test_blocks_are_balanced_despite_outliers(skewed):
    boundaries = ordered.compute_block_boundaries(skewed, "place")
    block_id = sum((col("place") >= boundary).cast("int") for boundary in boundaries)
    block_sizes = [row["count"] for row in skewed.groupBy(block_id).count().collect()]
    assert len(block_sizes) >= 30
    assert max(block_sizes) <= 2 * 3000 / len(block_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("max_broadcast_bytes", [0, 10_000])
def test_lookup_join_matches_plain_join_above_and_below_broadcast_threshold(
    spark, skewed, how, max_broadcast_bytes
):
    lookup_df = spark.range(0, 120, 2).selectExpr("id AS key", "-id AS found")
    joined_df = attach(
        skewed, lookup_df, ["key"], how, max_broadcast_bytes, rows_per_salt=50
    )
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_tasks(spark, skewed, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_df = attach(
        skewed, spark.range(97).toDF("key"), ["key"], "inner", 0, rows_per_salt=20
    )
    key_partitions = joined_df.select("key", spark_partition_id()).distinct().collect()
    assert sum(key == 0 for key, _ in key_partitions) == 8


@pytest.mark.parametrize(("name_length", "is_broadcast"), [(5, True), (5_000, False)])
def test_broadcast_depends_on_byte_size_not_row_count(
    spark, skewed, settings, plan_of, name_length, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(10).selectExpr(
        "id AS key", f"repeat('x', {name_length}) AS name"
    )
    plan = plan_of(attach(skewed, lookup_df, ["key"], max_broadcast_bytes=10_000))
    assert ("_salt" not in plan) == is_broadcast


def test_large_lookup_is_filtered_to_matching_keys_then_broadcast(
    spark, skewed, plan_of
):
    lookup_df = spark.range(100_000).selectExpr("id AS key", "-id AS found")
    joined_df = attach(
        skewed, lookup_df, ["key"], max_broadcast_bytes=10_000, few_keys=True
    )
    assert "_salt" not in plan_of(joined_df)
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key"))


def test_sample_is_emitted_once_per_distinct_bucket_size_in_its_run(spark):
    samples_df = create_small_dataframe(
        spark, [(1, plant.START), (2, plant.START)], RESOURCE_SAMPLES.schema
    )
    spans_df = create_small_dataframe(
        spark, [(1, 20), (1, 20), (2, 20), (2, 56)], "run_id bigint, bits int"
    )
    exploded_df = resources.explode_samples_by_bucket_size(samples_df, spans_df).select(
        "run_id", "sample_bits"
    )
    assert_rows_equal(exploded_df, [(1, 20), (2, 20), (2, 56)])
