"""Joins against lookup tables that grow with the data (one row per file, run or partition)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DatetimeType, NumericType, StructField

from weirwatch.operators.columns import get_hashable_columns
from weirwatch.session import truncate_lineage, get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 << 20
# Each micro-batch rebroadcasts its lookup through the driver, so only tiny lookups skip pruning.
MAX_UNCHECKPOINTED_BYTES = 1 << 20
# Lookup rows are replicated once per salt, so replication adds at most 1% to the shuffled rows.
ROWS_PER_SALT = 100
SALTS_PER_TASK = 8
STREAM_SALTS = 32
MAX_HOT_KEYS = 10_000


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
    few_keys: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup that is cheap to read, using an inner, left, semi or anti join.

    The lookup is broadcast if its estimated size is small enough. With `few_keys` (e.g. for a
    micro-batch), it is first pruned to the join keys in `rows`, unless it is already tiny. A
    lookup that is still too large falls back to a shuffle join with hot keys salted.
    """
    keys = list(keys)
    lookup_bytes = size_in_bytes(lookup)
    if (
        few_keys
        and not rows.isStreaming
        and lookup_bytes > min(max_broadcast_bytes, MAX_UNCHECKPOINTED_BYTES)
    ):
        pruned_lookup = truncate_lineage(
            lookup.join(rows.select(keys).distinct(), keys, "left_semi")
        )
        return attach(
            rows, pruned_lookup, keys, how, max_broadcast_bytes, rows_per_salt
        )
    if lookup_bytes <= max_broadcast_bytes:
        return rows.join(broadcast(lookup), keys, how)
    if rows.isStreaming:
        # Hot keys can't be detected on a streaming DataFrame, so salt all keys uniformly.
        num_salts = lit(min(STREAM_SALTS, get_shuffle_partitions(rows.sparkSession)))
        return _join_on_salt(
            rows, lookup, keys, how, num_salts, xxhash64(*get_hashable_columns(rows))
        )
    return salted_join(rows, lookup, keys, how, rows_per_salt=rows_per_salt)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    count: str | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting hot keys in proportion to row count.

    `count` names a lookup column with precomputed row counts per key, which saves a pass over
    `rows`. The salt hash includes the source partition ID so duplicate rows are distributed too.
    """
    keys = list(keys)
    key_counts = lookup.select(*keys, count) if count else rows.groupBy(keys).count()
    max_salts = SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    # Keys outside the top MAX_HOT_KEYS are too small a fraction to cause skew and stay unsalted.
    hot_keys = key_counts.toDF(*keys, "_rows").filter(col("_rows") > rows_per_salt)
    hot_keys = hot_keys.orderBy(desc("_rows")).limit(MAX_HOT_KEYS)
    hot_keys = hot_keys.select(
        *(col(key).alias(f"_hot_{key}") for key in keys),
        least(ceil(col("_rows") / rows_per_salt), lit(max_salts)).alias("_salts"),
    )
    hot_keys = broadcast(truncate_lineage(hot_keys))
    is_hot_key = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
    row_hash = xxhash64(spark_partition_id(), *get_hashable_columns(rows))
    join_sides = (
        df.join(hot_keys, is_hot_key, "left").drop(*hot_keys.columns[:-1])
        for df in (rows, lookup)
    )
    return _join_on_salt(*join_sides, keys, how, coalesce("_salts", lit(1)), row_hash)


def _join_on_salt(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    num_salts: Column,
    row_hash: Column,
) -> DataFrame:
    """Assign each row a salt, replicate the lookup per salt, and join on the keys and salt."""
    salted = rows.withColumn("_salt", pmod(row_hash, num_salts)).drop("_salts")
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("_salts")
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def size_in_bytes(rows: DataFrame) -> int:
    """Estimate memory size: 8 bytes per row and value, plus the text of variable-width values."""

    def estimate_field_bytes(field: StructField) -> Column:
        if isinstance(field.dataType, NumericType | DatetimeType):
            return lit(8)
        return 8 + zeroifnull(octet_length(col(field.name).cast("string")))

    return rows.agg(
        zeroifnull(F.sum(sum(map(estimate_field_bytes, rows.schema), 8)))
    ).first()[0]
