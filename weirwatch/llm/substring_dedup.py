"""Exact substring deduplication: find and remove passages that occur more than once in a corpus.

Text is processed as UTF-8 bytes, with null treated as empty. A repeat never crosses a document
boundary, but its occurrences may be in the same document and may overlap. Every row counts as a
document regardless of its id, so duplicate rows are repeats of each other. Text is never
truncated, and empty input returns no rows.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    md5,
    octet_length,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)
from xxhash import xxh3_128_hexdigest

from weirwatch.llm.corpus import wrap_with_key, row_key, text_bytes
from weirwatch.llm.repeats import RepeatConfig, find_repeat_ranges
from weirwatch.llm.suffix_array import TEXT_START_FLAG, Suffix, iter_repeat_intervals
from weirwatch.operators.columns import with_column_no_pushdown
from weirwatch.operators.lookup import salted_join
from weirwatch.session import truncate_lineage, scratch_tables

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
ROWS_PER_BATCH = 10_000


def find_repeated_spans(
    docs: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, repeated `spans` and remaining bytes (`kept`).

    Spans are the maximal [`start`, `end`) byte ranges covered by repeats. Every occurrence of a
    repeat counts, including the first. Other input columns are ignored.
    """
    texts = _with_spans(docs.select(row_key().alias("key"), text_bytes()), docs, config)
    return texts.select(
        col("key.id").alias("doc_id"),
        octet_length("text").cast("bigint").alias("n_bytes"),
        "spans",
        _remove_spans(col("spans")).alias("kept"),
    )


def remove_repeats(docs: DataFrame, config: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Remove repeated spans (see `find_repeated_spans`) from `text`, preserving other columns.

    Characters partially covered by a span are also removed. Documents left blank by the removal
    are dropped. Documents without repeats are unchanged, even if their text is null or empty.
    """
    docs_with_spans = _with_spans(wrap_with_key(docs), docs, config).withColumn(
        "text", text_bytes("row.text")
    )
    aligned_spans = transform("spans", _align_to_utf8_boundaries)
    deduped_text = when(
        array_size("spans") > 0, _remove_spans(aligned_spans).cast("string")
    )
    deduped_df = with_column_no_pushdown(docs_with_spans, "cut", deduped_text)
    deduped_df = deduped_df.filter(col("cut").isNull() | col("cut").rlike(r"\S"))
    row = col("row").withField("text", coalesce("cut", "row.text"))
    return deduped_df.select(row.alias("row")).select("row.*")


def find_maximal_repeats(
    docs: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Find all occurrences of every maximal repeat.

    A repeat is maximal if its occurrences cannot all be extended by the same byte.

    Returns `repeat_id`, `length`, `n_occurrences`, and the occurrence's `doc_id` and `start`. Rows
    with the same id and text are all counted but listed once. Only suffixes that start with a
    maximal repeat are sorted here, each truncated at the end of its span. A text that repeats one
    string n times has about n maximal repeats with up to n occurrences each, so filter out such
    degenerate documents first.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        suffixes = materialize(
            _get_repeat_start_suffixes(
                docs, find_repeat_ranges(docs, config, materialize)
            )
        )
        suffix_counts = suffixes.groupBy("member", "suffix", "before").count()
        prefix = substring("suffix", 1, config.min_length)
        sorted_suffixes = suffix_counts.repartition(prefix).sortWithinPartitions(
            "suffix", "member"
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            subtrees = groupby(rows, lambda row: row["suffix"][: config.min_length])
            repeat_rows = chain.from_iterable(
                _iter_repeat_occurrences(subtree, config) for _, subtree in subtrees
            )
            for chunk in batched(repeat_rows, ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(chunk)

        schema = "member binary, repeat_id string, length bigint, n_occurrences bigint"
        repeats = sorted_suffixes.mapInArrow(scan_partition, schema)
        occurrences = salted_join(
            suffixes.select("member", "doc_id", "start"), repeats, ["member"]
        )
        columns = ("repeat_id", "length", "n_occurrences", "doc_id", "start")
        return truncate_lineage(occurrences.select(*columns))


def _with_spans(df: DataFrame, docs: DataFrame, config: RepeatConfig) -> DataFrame:
    """Join the repeated `spans` found in `docs` to `df` on `key`."""
    with scratch_tables(docs.sparkSession) as materialize:
        spans = truncate_lineage(
            find_repeat_ranges(docs, config, materialize)
            .groupBy("key")
            .agg(_merge_spans())
        )
    empty_spans = array().cast(SPANS_TYPE)
    return salted_join(df, spans, ["key"], "left").withColumn(
        "spans", coalesce("spans", empty_spans)
    )


def _merge_spans() -> Column:
    """Return an aggregate expression that merges a document's overlapping or adjacent ranges."""

    def merge_span(spans: Column, span: Column) -> Column:
        last_span = try_element_at(spans, lit(-1))
        extended_span = last_span.withField(
            "end", greatest(last_span["end"], span["end"])
        )
        merged = array_append(F.slice(spans, 1, array_size(spans) - 1), extended_span)
        appended = array_append(spans, span)
        return when(span["start"] <= last_span["end"], merged).otherwise(appended)

    sorted_spans = sort_array(flatten(collect_set("stretches")))
    return aggregate(sorted_spans, array().cast(SPANS_TYPE), merge_span).alias("spans")


def _remove_spans(spans: Column) -> Column:
    """Return the bytes of `text` that are not covered by any span."""

    def append_gap(acc: Column, span: Column) -> Column:
        gap = substring("text", acc["end"] + 1, span["start"] - acc["end"])
        return struct(concat(acc["kept"], gap).alias("kept"), span["end"].alias("end"))

    def append_remainder(acc: Column) -> Column:
        return concat(acc["kept"], substr("text", acc["end"] + 1))

    initial_acc = struct(lit(b"").alias("kept"), lit(0).cast("bigint").alias("end"))
    return aggregate(spans, initial_acc, append_gap, append_remainder)


def _align_to_utf8_boundaries(span: Column) -> Column:
    """Expand a span of `text` so that both ends fall on UTF-8 character boundaries."""

    def find_boundary(offset: Column, step: int) -> Column:
        def boundary_or_null(candidate: Column) -> Column:
            return when(
                ~substring("text", candidate + 1, 1).between(b"\x80", b"\xbf"),
                candidate,
            )

        return coalesce(
            *(boundary_or_null(offset + step * k) for k in range(4)), offset
        )

    start = greatest(find_boundary(span["start"], -1), lit(0))
    return struct(start.alias("start"), find_boundary(span["end"], 1).alias("end"))


def _get_repeat_start_suffixes(docs: DataFrame, repeat_ranges: DataFrame) -> DataFrame:
    """Return the `suffix` at each maximal repeat start, its preceding byte and a digest of both."""
    starts = array_distinct(flatten(collect_set("openings"))).alias("starts")
    repeats_by_key = repeat_ranges.groupBy("key").agg(starts, _merge_spans())
    texts = docs.select(row_key().alias("key"), text_bytes()).dropDuplicates(["key"])
    start = col("start")
    span_end = F.filter("spans", lambda span: span["end"] > start)[0]["end"]
    suffixes = texts.join(repeats_by_key, "key").withColumn("start", explode("starts"))
    suffixes = suffixes.select(
        col("key.id").alias("doc_id"),
        "start",
        substring("text", start + 1, span_end - start).alias("suffix"),
        substring("text", start, least(start, lit(1))).alias("before"),
    )
    return suffixes.withColumn("member", concat(unhex(md5("suffix")), "before"))


def _iter_repeat_occurrences(
    subtree: Iterable[dict], config: RepeatConfig
) -> Iterator[dict]:
    """Scan sorted suffixes and yield one row per maximal repeat and suffix that starts with it."""
    suffix_keys = []

    def iter_suffixes() -> Iterator[Suffix]:
        for row in subtree:
            suffix_keys.append(row["member"])
            left_mask = 1 << row["before"][0] if row["before"] else TEXT_START_FLAG
            yield Suffix(row["suffix"], left_mask, row["count"])

    for interval in iter_repeat_intervals(iter_suffixes(), config.min_length):
        if interval.is_left_diverse:
            repeat_id = xxh3_128_hexdigest(suffix_keys[interval.first], interval.length)
            repeat = {
                "repeat_id": repeat_id,
                "length": interval.length,
                "n_occurrences": interval.copies,
            }
            for suffix_key in suffix_keys[interval.first : interval.end]:
                yield {"member": suffix_key} | repeat
