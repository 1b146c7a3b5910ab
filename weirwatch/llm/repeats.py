"""Find all long repeated substrings in a corpus using suffix arrays partitioned by anchor.

The first stage shuffles only fragment hashes (see `fragments`). An anchor that occurs once cannot
contain a repeat, and identical fragments are interchangeable, so only one copy of each remaining
fragment's bytes is added to a suffix array. The results are then joined back to every copy.

Skewed anchors, which have too many distinct fragments (e.g. at the boundary of a passage shared by
many documents), are split by recursively processing their fragments with longer anchors.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    first,
    flatten,
    inline,
    lit,
    struct,
    substring,
    transform,
    when,
)

from weirwatch.llm.arrays import split_batches
from weirwatch.llm.corpus import ROW_KEY_TYPE, row_key, text_bytes
from weirwatch.llm.fragments import (
    TEXT_START,
    extract_fragments,
    group_identical_fragments,
)
from weirwatch.llm.suffix_array import find_repeats_in_fragments
from weirwatch.operators.lookup import attach, salted_join
from weirwatch.session import MaterializeFn, get_shuffle_partitions

FRAGMENT_KEY_COLUMNS = ("anchor", "digest")
BYTES_PER_SUFFIX_ARRAY = 1 << 18


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for finding repeats: substrings of at least `min_length` bytes at multiple offsets.

    `anchor_fragments` limits the distinct fragments per anchor that one task processes. It does
    not affect the results.
    """

    min_length: int = 200
    anchor_fragments: int = 4_096

    def __post_init__(self):
        if self.min_length < 1:
            raise ValueError("A repeat is at least one byte long.")


def find_repeat_ranges(
    docs: DataFrame, config: RepeatConfig, materialize: MaterializeFn
) -> DataFrame:
    """Return the byte ranges covered by repeats for each `key` and distinct fragment.

    `stretches` holds the [`start`, `end`) ranges, and `openings` holds the start offsets of the
    maximal repeats within them.
    """
    texts = docs.select(
        row_key().alias("key"),
        text_bytes(),
        lit(TEXT_START).alias("before"),
        lit(1).cast("bigint").alias("copies"),
    )
    # Power-of-two anchor lengths are cheapest to hash. About a sixth of the window keeps anchors
    # selective without producing too many fragments.
    return _find_ranges_by_anchor(
        texts, 1 << (config.min_length // 12).bit_length(), config, materialize
    )


def _find_ranges_by_anchor(
    texts: DataFrame,
    anchor_length: int,
    config: RepeatConfig,
    materialize: MaterializeFn,
) -> DataFrame:
    fragments = materialize(
        _find_shared_fragments(texts, anchor_length, config, materialize)
    )
    distinct_fragments = materialize(_deduplicate_fragments_with_text(fragments, texts))
    fragment_counts = distinct_fragments.groupBy("anchor").count()
    skewed_anchors = materialize(
        fragment_counts.filter(col("count") > config.anchor_fragments).select("anchor")
    )

    if anchor_length == config.min_length or skewed_anchors.isEmpty():
        repeats = _scan(distinct_fragments, config)
    else:
        fragment_key = struct(*FRAGMENT_KEY_COLUMNS).cast(ROW_KEY_TYPE).alias("key")
        skewed_df = attach(distinct_fragments, skewed_anchors, ["anchor"]).select(
            fragment_key, "text", "before", "copies"
        )
        next_anchor_length = (
            config.min_length - (config.min_length - anchor_length) // 4
        )
        skewed_df = _find_ranges_by_anchor(
            skewed_df, next_anchor_length, config, materialize
        )
        repeats = _scan(
            attach(distinct_fragments, skewed_anchors, ["anchor"], "left_anti"), config
        )
        range_bounds = array_min("stretches.start"), array_max("stretches.end")
        repeats = repeats.union(skewed_df.select("key.*", *range_bounds, "openings"))

    def shift_range(offset: Column) -> Column:
        return struct(
            (offset + col("start")).alias("start"), (offset + col("end")).alias("end")
        )

    def shift_repeat_starts(offset: Column) -> Column:
        return transform("openings", lambda repeat_start: offset + repeat_start)

    occurrences = fragments.select("key", *FRAGMENT_KEY_COLUMNS, "starts")
    return salted_join(
        occurrences, materialize(_merge_fragment_repeats(repeats)), FRAGMENT_KEY_COLUMNS
    ).select(
        "key",
        transform("starts", shift_range).alias("stretches"),
        flatten(transform("starts", shift_repeat_starts)).alias("openings"),
    )


def _merge_fragment_repeats(repeats: DataFrame) -> DataFrame:
    """Merge each fragment's repeats into one row to avoid fan-out when joining to its occurrences.

    Every window of a fragment contains its anchor, so its repeats overlap without gaps.
    """
    return repeats.groupBy(*FRAGMENT_KEY_COLUMNS).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        flatten(collect_list("openings")).alias("openings"),
    )


def _find_shared_fragments(
    texts: DataFrame,
    anchor_length: int,
    config: RepeatConfig,
    materialize: MaterializeFn,
) -> DataFrame:
    def extract_partition_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield group_identical_fragments(
                extract_fragments(batch, config.min_length, anchor_length)
            )

    schema = (
        f"key {ROW_KEY_TYPE}, before int, size int, anchor bigint, digest bigint, "
        "copies bigint, starts array<int>"
    )
    fragments = materialize(texts.mapInArrow(extract_partition_fragments, schema))
    anchor_counts = fragments.groupBy("anchor").agg(F.sum("copies").alias("places"))
    anchor_counts = materialize(anchor_counts.filter("places > 1"))
    return salted_join(
        fragments, anchor_counts, ["anchor"], "left_semi", count="places"
    )


def _deduplicate_fragments_with_text(
    fragments: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return one row per distinct fragment, with its bytes taken from one occurrence."""
    first_aggs = {
        name: first(name) for name in ("id", "content", "start", "size", "before")
    }
    distinct_fragments = fragments.selectExpr(
        "*", "key.*", "starts[0] AS start"
    ).groupBy(*FRAGMENT_KEY_COLUMNS)
    distinct_fragments = distinct_fragments.agg(
        F.sum("copies").alias("copies"),
        *(expr.alias(name) for name, expr in first_aggs.items()),
    )
    fragment_struct = struct(*FRAGMENT_KEY_COLUMNS, "copies", "before", "start", "size")
    fragments_by_key = distinct_fragments.groupBy(struct("id", "content").alias("key"))
    fragments_by_key = fragments_by_key.agg(
        collect_list(fragment_struct).alias("requests")
    )
    joined_df = (
        texts.select("key", "text")
        .dropDuplicates(["key"])
        .join(fragments_by_key, "key")
    )
    fragments_with_text = transform(
        "requests",
        lambda fragment: fragment.withField(
            "text", substring("text", fragment["start"] + 1, fragment["size"])
        ),
    )
    return joined_df.select(inline(fragments_with_text)).drop("start", "size")


def _scan(distinct_fragments: DataFrame, config: RepeatConfig) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in _rebatch_by_anchor(
            split_batches(batches, max_bytes=BYTES_PER_SUFFIX_ARRAY)
        ):
            yield find_repeats_in_fragments(fragments, config.min_length)

    partitioned_df = distinct_fragments.repartition(
        get_shuffle_partitions(distinct_fragments.sparkSession), "anchor"
    )
    schema = (
        "anchor bigint, digest bigint, shift bigint, length bigint, is_maximal boolean"
    )
    repeats = partitioned_df.sortWithinPartitions("anchor").mapInArrow(
        scan_partition, schema
    )
    start = col("shift")
    return repeats.select(
        *FRAGMENT_KEY_COLUMNS,
        start.alias("start"),
        (start + col("length")).alias("end"),
        when(col("is_maximal"), array(start)).alias("openings"),
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by anchor so that no anchor spans two batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        anchors = batch["anchor"].to_numpy()
        last_anchor_start = np.searchsorted(anchors, anchors[-1])
        if last_anchor_start:
            yield batch.slice(0, last_anchor_start)
        pending = [batch.slice(last_anchor_start)]
    yield from pending
