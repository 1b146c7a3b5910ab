"""Replay a table as a longer, fixed-rate message feed by cycling through its rows."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
)

from weirwatch.functions.statistics import QUANTILE_ACCURACY, quantiles
from weirwatch.functions.times import MICROS_PER_SECOND
from weirwatch.record import LINE_KEY
from weirwatch.session import truncate_lineage
from weirwatch.sources.small import create_small_dataframe

# Default load: the number of parallel producers and the message rate per producer.
PRODUCERS = 2
MESSAGES_PER_SECOND = 5_000
# Maximum array length used when exploding a row into messages.
CYCLES_PER_CHUNK = 1_000
# `monotonically_increasing_id` stores the row index in the low bits and the partition ID above.
_ROW_BITS = 33


def number_rows(rows: DataFrame, *order_cols: str) -> DataFrame:
    """Add a zero-based `position` ordered by `order_cols`, a unique key that may have gaps.

    After a distributed sort, a row's position is its index within its partition plus the sizes of
    all preceding partitions, so only one count per partition is collected and broadcast.
    """
    sorted_rows = truncate_lineage(
        rows.orderBy(*order_cols).withColumn("_id", monotonically_increasing_id())
    )
    sorted_rows = sorted_rows.withColumn("_part", shiftright("_id", _ROW_BITS))
    partition_sizes = dict(sorted(sorted_rows.groupBy("_part").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    partition_offsets = create_small_dataframe(
        rows.sparkSession, offsets, "_part bigint, _start bigint"
    )
    position = col("_start") + col("_id") % 2**_ROW_BITS
    numbered = sorted_rows.join(broadcast(partition_offsets), "_part")
    return numbered.select(*rows.columns, position.alias("position"))


def get_first_lines(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` lines by file_id and line_no, with a zero-based `position`.

    Approximate quantiles estimate the cutoff file and line, so few extra rows are sorted.
    """
    file_id, line_no = map(col, LINE_KEY)
    if (last_file := _estimate_cutoff(lines, "file_id", limit)) is not None:
        lines = lines.filter(file_id <= last_file)
        last_line = _estimate_cutoff(
            lines.filter(file_id == last_file), "line_no", limit
        )
        if last_line is not None:
            lines = lines.filter((file_id < last_file) | (line_no <= last_line))
    return number_rows(lines, *LINE_KEY).filter(col("position") < limit)


def replay(
    numbered: DataFrame,
    num_rows: int,
    total: int,
    num_producers: int = PRODUCERS,
    rate: int = MESSAGES_PER_SECOND,
) -> DataFrame:
    """Generate `total` messages per producer by cycling through `num_rows` numbered rows.

    For each `producer_no`, message `seq` holds the row at position seq mod num_rows in cycle
    `cycle_no`, and is scheduled `due_us` microseconds after the start. Each row is exploded into
    its own messages, so no join or sort is needed.
    """
    if total < 0 or num_producers < 1 or rate < 1:
        raise ValueError(
            "A replay needs a producer, a positive rate and a total of at least 0."
        )
    num_rows = max(num_rows, 1)
    chunk_span = num_rows * CYCLES_PER_CHUNK
    last_seq = lit(total - 1).cast("bigint")
    chunk_start = col("_start")

    source_rows = numbered.filter(col("position") < total)
    chunks = source_rows.withColumn(
        "_start", explode(sequence("position", last_seq, lit(chunk_span)))
    )
    if total > chunk_span:
        # Repartition so a small table's few partitions don't limit parallelism for a long feed.
        parallelism = numbered.sparkSession.sparkContext.defaultParallelism
        chunks = chunks.repartition(parallelism, chunk_start)
    seq_numbers = sequence(
        chunk_start, least(chunk_start + (chunk_span - 1), last_seq), lit(num_rows)
    )
    return (
        chunks.withColumn("seq", explode(seq_numbers))
        .withColumn("producer_no", explode(sequence(lit(1), lit(num_producers))))
        .withColumn("cycle_no", expr(f"int(seq div {num_rows})"))
        .withColumn("due_us", expr(f"seq * {MICROS_PER_SECOND} div {rate}"))
        .drop("position", "_start")
    )


def _estimate_cutoff(rows: DataFrame, column: str, min_rows: int) -> int | None:
    """Return a value with at least `min_rows` rows at or below it, or None if nearly all rows."""
    # The safety margin is ten times the sketch's maximum error.
    fraction = (min_rows + 1) / max(rows.count(), 1) + 10 / QUANTILE_ACCURACY
    return (
        rows.agg(quantiles(column, [fraction])[0]).first()[0] if fraction < 1 else None
    )
