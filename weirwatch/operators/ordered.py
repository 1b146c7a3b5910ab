"""Skew-resistant running aggregates that avoid processing an entire key in a single task.

A window that is partitioned by run, or unpartitioned, is bottlenecked by its largest group. This
module instead splits the ordering column into blocks at its quantiles. Each block is aggregated
independently, then merged with the aggregate of preceding blocks from a table with one row per key
and block. Neither step is sensitive to key skew or to the density of the ordering column.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    last,
    lead,
    least,
    lit,
    struct,
    zeroifnull,
)

from weirwatch.session import truncate_lineage, get_shuffle_partitions

BLOCKS_PER_PARTITION = 4
MAX_BLOCKS = 32_768
# Ordering values are integers, so a block of this width holds few rows per key. Narrower blocks
# would fragment short runs and make the per-block table as large as the input.
MIN_BLOCK_WIDTH = 1_024
# Spark sizes tasks by compressed bytes, which is a poor proxy for the memory usage of wide rows.
ROWS_PER_TASK = 250_000


class RunningAggregate(NamedTuple):
    """An input expression, its aggregate function, and a function to merge partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over all preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def count_before(condition: Column | None = None) -> RunningAggregate:
    """Define a running count of preceding rows, optionally filtered by `condition`."""
    return sum_before(lit(1) if condition is None else condition.cast("int"))


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over all preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def min_before(value: Column) -> RunningAggregate:
    """Define a running minimum over all preceding rows, or null if there are none."""
    return RunningAggregate(value, F.min, least)


def compute_block_boundaries(
    rows: DataFrame, order_col: Column | str, num_tasks: int | None = None
) -> list[float]:
    """Return boundaries that split a numeric column into blocks of similar size, a few per task."""
    num_tasks = num_tasks or get_shuffle_partitions(rows.sparkSession)
    num_blocks = min(BLOCKS_PER_PARTITION * num_tasks, MAX_BLOCKS)
    probabilities = [k / num_blocks for k in range(1, num_blocks)]
    values = rows.select(order_col).toDF("value")
    first, *rest = values.approxQuantile("value", probabilities, 0.25 / num_blocks) or [
        0.0
    ]
    boundaries = [first + MIN_BLOCK_WIDTH]
    for value in rest:
        if value - boundaries[-1] >= MIN_BLOCK_WIDTH:
            boundaries.append(value)
    return boundaries


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    boundaries: Sequence[float],
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows with the same keys.

    `order_col` must be numeric, and neither it nor the keys may be null. The result is independent
    of `boundaries`, so they can be computed from a table that is cheaper to read than `rows`.
    """
    with_blocks = _assign_blocks(rows, order_col, boundaries)
    return with_running_aggregates_by_block(
        with_blocks, keys, "_block", order_col, **aggregates
    ).drop("_block")


def with_running_aggregates_by_block(
    rows: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_col: str,
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over preassigned blocks, ordered by `block_col`, then `order_col`."""
    block_keys = [*keys, block_col]

    preceding_blocks = Window.partitionBy(*keys).orderBy(block_col)
    preceding_blocks = preceding_blocks.rowsBetween(Window.unboundedPreceding, -1)
    per_block = rows.groupBy(block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    prefix_aggregates = per_block.withColumns(
        {
            name: agg.aggregate(col(name)).over(preceding_blocks)
            for name, agg in aggregates.items()
        }
    )

    preceding_rows = Window.partitionBy(block_keys).orderBy(order_col)
    preceding_rows = preceding_rows.rowsBetween(Window.unboundedPreceding, -1)
    merged_cols = {
        name: agg.merge(col(name), agg.aggregate(agg.value).over(preceding_rows))
        for name, agg in aggregates.items()
    }
    return (
        rows.join(prefix_aggregates, block_keys)
        .withColumns(merged_cols)
        .select(*rows.columns, *aggregates)
    )


def forward_fill(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    condition: Column,
    /,
    **values: Column,
) -> DataFrame:
    """Forward-fill `values` per key in `order_col` order and return the rows matching `condition`.

    All rows are shuffled once, with the task count scaled to the row count. Only matching rows and
    each block's last row are processed further. `rows` is read three times, so materialize it.
    """
    block_keys = [*keys, "_block"]
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, math.ceil(rows.count() / ROWS_PER_TASK))
    with_blocks = _assign_blocks(
        rows, order_col, compute_block_boundaries(rows, order_col, num_tasks)
    ).repartition(num_tasks, *block_keys)

    block_window = Window.partitionBy(block_keys).orderBy(order_col)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_cols = {
        name: last(value, ignorenulls=True).over(running_window)
        for name, value in values.items()
    }
    block_filled = with_blocks.withColumns(
        filled_cols | {"_is_end": lead("_block").over(block_window).isNull()}
    )
    filtered = truncate_lineage(block_filled.filter(condition | col("_is_end")))

    preceding_blocks = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = preceding_blocks.rowsBetween(Window.unboundedPreceding, -1)
    preceding_cols = (
        last(name, ignorenulls=True).over(preceding_blocks).alias(name)
        for name in values
    )
    block_ends = filtered.filter("_is_end").repartition(num_tasks, *keys)
    preceding_values = block_ends.select(
        *block_keys, struct(*preceding_cols).alias("_before")
    )
    merged_cols = {name: coalesce(name, col("_before")[name]) for name in values}
    joined = (
        filtered.filter(condition)
        .repartition(num_tasks, *block_keys)
        .join(preceding_values, block_keys)
    )
    return joined.withColumns(merged_cols).select(*rows.columns, *values)


def _assign_blocks(
    rows: DataFrame, order_col: str, boundaries: Sequence[float]
) -> DataFrame:
    splits = [-math.inf, *boundaries, math.inf]
    with_blocks = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_block"
    ).transform(rows)
    return with_blocks.withColumn("_block", coalesce(col("_block").cast("int"), lit(0)))
