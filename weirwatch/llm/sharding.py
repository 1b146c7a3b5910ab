"""Sharding by jump consistent hash (Lamping and Veach, 2014), in built-in functions only.

A key seeds a random sequence of jumps to ever higher shard numbers, and lands on the last one that
exists. No table is needed, and an appended shard takes its fair share of rows and moves no other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    lit,
    raise_error,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from weirwatch.operators import ordered
from weirwatch.operators.columns import get_hashable_columns
from weirwatch.session import get_shuffle_partitions

# The multiplier of the published algorithm's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(shards) times. Even among 2^31 shards, fewer than one key in 10^30 needs more
# jumps than this, and such a key would fail the job rather than land in a wrong shard.
MAX_JUMPS = 100
LIMB_BITS = 22


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit key. Results equal those of the published algorithm."""
    if not 1 <= shards < 2**31:
        raise ValueError("The number of shards must be between 1 and 2^31 - 1.")

    def state(seed: Column, shard: Column, target: Column) -> Column:
        parts = {"seed": seed, "shard": shard, "target": target}
        return struct(
            *(value.cast("bigint").alias(name) for name, value in parts.items())
        )

    def jump(now: Column, _: Column) -> Column:
        seed = _next_seed(now["seed"])
        stride = float(1 << 31) / (shiftrightunsigned(seed, 33) + 1)
        moved = state(seed, now["target"], (now["target"] + 1) * stride)
        return when(now["target"] < shards, moved).otherwise(now)

    def landed(now: Column) -> Column:
        unfinished = raise_error(f"A key needs more than {MAX_JUMPS} jumps.")
        return when(now["target"] >= shards, now["shard"].cast("int")).otherwise(
            unfinished
        )

    turns = array_repeat(lit(0), min(shards, MAX_JUMPS))
    return aggregate(turns, state(key, lit(-1), lit(0)), jump, landed)


def shard_for_key(key: Column | str, shards: int) -> Column:
    """The shard of a key of any type, from its 64-bit hash. Null is a key like any other."""
    return jump_hash(xxhash64(key), shards)


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard`, and its `slot` there, gapless from 0 in a shuffled, repeatable order.

    Only the key and the number of shards decide the shard, so rows with the same or a null key
    share one, whatever their texts. Repeated rows get a slot each. Columns named `shard` or `slot`
    are replaced, all others are kept, and an empty table gives no rows. Slots are counted in
    blocks, so that no shard has to pass through a single task.
    """
    others = rows.drop("shard", "slot")
    block_bits = min(
        get_shuffle_partitions(rows.sparkSession), ordered.MAX_BLOCKS
    ).bit_length()
    draw = xxhash64(lit("slot"), *get_hashable_columns(others))
    placed = others.select(
        struct("*").alias("row"),
        shard_for_key(key, shards).alias("shard"),
        draw.alias("draw"),
    )
    placed = placed.withColumn("block", shiftright("draw", 64 - block_bits))
    numbered = ordered.with_running_aggregates_by_block(
        placed, ["shard"], "block", "draw", slot=ordered.count_before()
    )
    return numbered.select("row.*", "shard", "slot")


def write_shards(
    rows: DataFrame, folder: str, shards: int, key: str = "doc_id"
) -> None:
    """Write rows as Parquet into a new folder, with one subfolder per shard."""
    placed = assign_shards(rows, shards, key).repartitionByRange("shard", "slot")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def find_reassigned_rows(
    rows: DataFrame, shards: int, grown: int, key: str = "doc_id"
) -> DataFrame:
    """The rows that change shard when `shards` become `grown`, with `shard` and `grown_shard`."""
    both = rows.withColumns(
        {"shard": shard_for_key(key, shards), "grown_shard": shard_for_key(key, grown)}
    )
    return both.filter(col("shard") != col("grown_shard"))


def _next_seed(seed: Column) -> Column:
    """seed * MULTIPLIER + 1 modulo 2^64, by long multiplication, since ANSI SQL won't overflow."""
    mask = (1 << LIMB_BITS) - 1
    shifts = range(0, 64, LIMB_BITS)
    limbs = [shiftrightunsigned(seed, shift).bitwiseAND(mask) for shift in shifts]
    factors = [LCG_MULTIPLIER >> shift & mask for shift in shifts]
    result, carry = lit(0), lit(1)
    for place, shift in enumerate(shifts):
        total = sum((limbs[k] * factors[place - k] for k in range(place + 1)), carry)
        result = shiftleft(total.bitwiseAND(mask), shift).bitwiseOR(result)
        carry = shiftright(total, LIMB_BITS)
    return result
