"""Build word shingle sets and group them into candidate neighbourhoods for similarity search.

Unrelated texts share no shingles, so nearly all Jaccard distances are exactly 1 and pivots cannot
separate them. The two filtering steps here prune those pairs without losing any matches.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    sort_array,
    when,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from weirwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    find_run_offsets,
    split_batches,
)
from weirwatch.llm.corpus import ROW_KEY_TYPE
from weirwatch.operators.lookup import salted_join
from weirwatch.session import MaterializeFn

SHINGLES_PER_BUCKET = 1 << 21
BUCKET_SCHEMA = (
    "bucket bigint, single array<int>, single_ids array<bigint>, "
    "repeated array<int>, repeated_ids array<bigint>"
)


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of `shingle_size` words.

    A text with fewer words forms a single shingle, unless it is blank.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    num_shingles = max(1, len(word_hashes) - shingle_size + 1)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(shingle_size, len(word_hashes))):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(hashes.view(np.int64))
    return hashes[find_run_offsets(hashes)[:-1]]


def shingle_sets(texts: pa.Array, shingle_size: int) -> pa.ListArray:
    """Return the `shingle_set` of each binary text."""
    sets = [shingle_set(text, shingle_size) for text in texts.to_pylist()]
    values = np.concatenate([np.empty(0, np.int64), *sets])
    return pa.ListArray.from_arrays(lengths_to_offsets(list(map(len, sets))), values)


def meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Check whether numerator / denominator >= threshold, using integer arithmetic."""
    return numerator * threshold.denominator >= denominator * threshold.numerator


def summarize_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return each row's `key`, `n_shingles` and shingle set `digest`.

    The digest is null for rows that cannot match because they have a null id or no shingles.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = [
                shingle_set(text, shingle_size) for text in batch["text"].to_pylist()
            ]
            sizes = list(map(len, sets))
            digests = list(map(xxh3_128_digest, sets))
            yield pa.record_batch(
                {"key": batch["key"], "n_shingles": sizes, "digest": digests}
            )

    summaries = texts.mapInArrow(
        summarize_partition, f"key {ROW_KEY_TYPE}, n_shingles bigint, digest binary"
    )
    can_match = col("key.id").isNotNull() & (col("n_shingles") > 0)
    return summaries.withColumn("digest", when(can_match, col("digest")))


def count_shared_shingles(
    texts: DataFrame, summaries: DataFrame, shingle_size: int
) -> DataFrame:
    """Return `shared`, an upper bound on the number of shingles each `id` shares with other rows.

    Every shingle of every text is counted. Shingles are shuffled as arrays of 32-bit fingerprints,
    one row per batch and bucket. To avoid skew, shingles are deduplicated within each batch and
    the document ids of repeated shingles are distributed evenly across buckets. Hash collisions
    can only overestimate the count.
    """
    total_shingles = summaries.agg(zeroifnull(F.sum("n_shingles"))).first()[0]
    num_buckets = max(1, math.ceil(total_shingles / SHINGLES_PER_BUCKET))

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], shingle_size)
            ids = np.repeat(batch["id"].to_numpy(), sets.value_lengths().to_numpy())
            yield _build_bucket_rows(sets.flatten().to_numpy(), ids, num_buckets)

    texts_with_ids = texts.select("key.id", "text").filter(col("id").isNotNull())
    bucket_groups = texts_with_ids.mapInArrow(bucket_shingles, BUCKET_SCHEMA).groupBy(
        "bucket"
    )
    matched_ids = bucket_groups.applyInArrow(
        _find_ids_with_shared_shingles, "ids array<bigint>"
    )
    return (
        matched_ids.select(explode("ids").alias("id"))
        .groupBy("id")
        .count()
        .toDF("id", "shared")
    )


def compute_neighbourhoods(
    sets: DataFrame, threshold: Fraction, materialize: MaterializeFn
) -> DataFrame:
    """Return the sorted `neighbourhoods` of each `set_no`. Matching sets share at least one.

    Uses prefix filtering: with shingles ordered by ascending frequency, matching sets share a
    shingle in the first (1 - threshold) fraction of each set. That shingle maps both to the same
    `leader`, the lowest-numbered set containing it. Mapping each leader to its own minimum leader
    then groups near-duplicates into a few neighbourhoods instead of one per shingle.
    """
    size = array_size("shingles").cast("bigint").alias("size")
    postings = sets.select("set_no", size, explode("shingles").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("set_no").alias("leader")
    )
    shared_postings = salted_join(
        postings,
        materialize(shingle_counts.filter("holders > 1")),
        ["shingle"],
        count="holders",
    )
    posting_counts = shared_postings.groupBy(
        "set_no", "size", "holders", "leader"
    ).count()
    frequency_window = Window.partitionBy("set_no").orderBy(
        desc("holders"), desc("leader")
    )
    in_prefix = meets_threshold(
        F.sum("count").over(frequency_window), col("size"), threshold
    )
    prefix_leaders = posting_counts.withColumn("in_prefix", in_prefix).filter(
        "in_prefix"
    )
    prefix_leaders = materialize(prefix_leaders.select("set_no", "leader").distinct())

    min_leaders = (
        prefix_leaders.groupBy("set_no").agg(F.min("leader")).toDF("leader", "home")
    )
    neighbourhoods = sort_array(collect_set(coalesce("home", "leader"))).alias(
        "neighbourhoods"
    )
    return (
        salted_join(prefix_leaders, min_leaders, ["leader"], "left")
        .groupBy("set_no")
        .agg(neighbourhoods)
    )


def _build_bucket_rows(
    hashes: np.ndarray, ids: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    hash_order = np.argsort(hashes)
    run_offsets = find_run_offsets(hashes[hash_order])
    # Preserve document order so that equal ids stay in runs, which compress well.
    counts = np.zeros(len(hashes), np.int64)
    counts[hash_order[run_offsets[:-1]]] = np.diff(run_offsets)
    repeated_ids = ids[counts != 1]
    bucket = ((hashes >> 32) % num_buckets).astype(np.min_scalar_type(num_buckets))
    bucket_order = np.argsort(bucket, kind="stable")
    bucket = bucket[bucket_order]
    counts = counts[bucket_order]
    run_offsets = find_run_offsets(bucket)

    def collect_by_bucket(values: np.ndarray, mask: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            lengths_to_offsets(mask)[run_offsets], values[bucket_order[mask]]
        )

    fingerprints = hashes.astype(np.int32)
    repeated_id_offsets = run_offsets * len(repeated_ids) // max(1, len(hashes))
    return pa.record_batch(
        {
            "bucket": bucket[run_offsets[:-1]].astype(np.int64),
            "single": collect_by_bucket(fingerprints, counts == 1),
            "single_ids": collect_by_bucket(ids, counts == 1),
            "repeated": collect_by_bucket(fingerprints, counts > 1),
            "repeated_ids": pa.ListArray.from_arrays(repeated_id_offsets, repeated_ids),
        }
    )


def _find_ids_with_shared_shingles(bucket: pa.Table) -> pa.Table:
    """Return a single row that lists each document's id once per shared shingle."""

    def flatten_column(column: str) -> np.ndarray:
        return bucket[column].combine_chunks().flatten().to_numpy()

    fingerprints = np.concatenate(
        [flatten_column("single"), flatten_column("repeated")]
    ).astype(np.int64)
    packed_entries = np.sort(fingerprints << 32 | np.arange(len(fingerprints)))
    counts = np.diff(find_run_offsets(packed_entries >> 32))
    ids = flatten_column("single_ids")
    shared_indices = np.sort(packed_entries[np.repeat(counts > 1, counts)] & 0xFFFFFFFF)
    matched_ids = np.concatenate(
        [ids[shared_indices[shared_indices < len(ids)]], flatten_column("repeated_ids")]
    )
    return pa.table(
        {"ids": pa.ListArray.from_arrays([0, len(matched_ids)], matched_ids)}
    )
