"""Test that shard assignment matches the published jump consistent hash and slots are contiguous."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tests.llm.samples import documents, make_edge_case_rows
from weirwatch.llm.sharding import (
    LCG_MULTIPLIER,
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    write_shards,
)
from weirwatch.sources.small import create_small_dataframe

ROWS = [(doc_id, "same") for doc_id in range(400)] + make_edge_case_rows()


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * LCG_MULTIPLIER + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 40, 1024, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    keys_df = create_small_dataframe(spark, [(key,) for key in keys], "key bigint")
    actual_df = keys_df.select(
        "key", *(jump_hash(col("key"), n).alias(f"of_{n}") for n in shard_counts)
    )
    assert_rows_equal(
        actual_df,
        [(key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys],
    )


def test_adding_shard_reassigns_proportional_share_to_new_shard_only(spark):
    reassigned_rows = find_reassigned_rows(
        spark.range(41_000).toDF("doc_id"), 40, 41
    ).collect()
    assert {row.grown_shard for row in reassigned_rows} == {40}
    assert 900 < len(reassigned_rows) < 1_100
    assert len({row.shard for row in reassigned_rows}) == 40


def test_slots_are_contiguous_and_input_columns_are_preserved(spark):
    docs_df = documents(spark, ROWS)
    sharded_df = assign_shards(docs_df, 5)
    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for row in sharded_df.collect():
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc[row.doc_id].add(row.shard)
    assert sorted(slots_by_shard) == list(range(5))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc.values())
    assert_rows_equal(sharded_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))


def test_assignments_are_independent_of_input_partitioning(spark):
    docs_df = documents(spark, ROWS)
    assert_rows_equal(
        assign_shards(docs_df.repartition(7), 5), assign_shards(docs_df, 5)
    )


def test_written_shards_match_assignments(spark, tmp_path):
    docs_df = documents(spark, ROWS)
    output_dir = str(tmp_path / "shards")
    write_shards(docs_df, output_dir, 4)
    actual = spark.read.parquet(output_dir).select("doc_id", "shard", "slot").collect()
    expected = assign_shards(docs_df, 4).select("doc_id", "shard", "slot").collect()
    assert Counter(actual) == Counter(expected)


def test_empty_input_returns_no_rows_and_zero_shards_is_rejected(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(documents(spark, []), 0)
