"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Collapse documents with identical shingle sets into one node.
2. Prune nodes that share too few shingles to meet the threshold, and group the rest into
   neighbourhoods (`shingles`).
3. Treat each neighbourhood as a region of a metric-space join: pivots partition it into Voronoi
   cells with overlapping windows, across tasks (`regions`) and then within them (`voronoi`).
4. Compute connected components from the links (`duplicates`).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    min_by,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
)

from weirwatch.llm import shingles
from weirwatch.llm.arrays import split_batches
from weirwatch.llm.corpus import ROW_KEY_TYPE, wrap_with_key, row_key, text_bytes
from weirwatch.llm.duplicates import group_exact_duplicates, label_duplicates
from weirwatch.llm.regions import join_regions
from weirwatch.operators.columns import get_hashable_columns
from weirwatch.operators.lookup import salted_join
from weirwatch.session import truncate_lineage, scratch_tables


@dataclass(frozen=True)
class SimilarityConfig:
    """Link criteria: Jaccard similarity of `width`-word shingle sets of at least `threshold`.

    `task_load` roughly caps the shingles a task holds at once; it never affects the result.
    """

    width: int = 5
    threshold: float = 0.8
    task_load: int = 1 << 20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and a threshold above 0 and up to 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicate_documents(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for every row.

    `component_id` is the smallest id in the connected component, and `n_links` counts the other
    rows linked directly. Words are split on ASCII whitespace, and A to Z are lowercased. A text
    shorter than the shingle width forms one shingle, and long texts are never truncated. Shingles
    are compared by 64-bit hash.

    A row with no words, a null text or a null id is never linked. Rows with a duplicate id are
    treated as separate documents, so duplicate rows link to each other. Other columns are ignored,
    and empty input returns no rows.
    """
    return _label_near_duplicates(docs, config).select(
        col("key.id").alias("doc_id"),
        "n_shingles",
        col("component.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all columns, per component of `find_near_duplicate_documents`.

    The row with the smallest id is kept. If several rows share an id and text, only one is kept.
    """
    canonical_keys = (
        _label_near_duplicates(docs, config)
        .filter("key = component")
        .select("key")
        .distinct()
    )
    tiebreaker = xxhash64(*get_hashable_columns(docs)).alias("tie")
    deduplicated = (
        wrap_with_key(docs, tiebreaker)
        .groupBy("key")
        .agg(min_by("row", "tie").alias("row"))
    )
    return deduplicated.join(canonical_keys, "key").select("row.*")


def _label_near_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(row_key().alias("key"), text_bytes())
    width, threshold = config.width, config.ratio
    with scratch_tables(docs.sparkSession) as materialize:
        summaries = materialize(shingles.summarize_shingle_sets(texts, width))
        exact_groups = materialize(
            group_exact_duplicates(summaries, first("n_shingles").alias("n_shingles"))
        )

        shared_counts = shingles.count_shared_shingles(texts, summaries, width)
        candidates = salted_join(
            exact_groups.withColumn("id", col("node.id")), shared_counts, ["id"]
        )
        candidates = candidates.filter(
            shingles.meets_threshold(col("shared"), col("n_shingles"), threshold)
        )
        shingle_sets = materialize(
            _sets(texts, materialize(candidates.select("node", "copies")), width)
        )

        with_neighbourhoods = shingle_sets.join(
            shingles.compute_neighbourhoods(shingle_sets, threshold, materialize),
            "set_no",
        )
        members = with_neighbourhoods.select(
            "*", posexplode("neighbourhoods").alias("earlier", "region")
        )
        # Tag sets with their earlier neighbourhoods so a pair is compared only in the first shared one.
        earlier_neighbourhoods = F.slice("neighbourhoods", 1, col("earlier"))
        members = members.withColumns(
            {"region": col("region").cast("string"), "marks": earlier_neighbourhoods}
        )
        link_stats = join_regions(members, threshold, config.task_load, materialize)
        return truncate_lineage(
            label_duplicates(summaries, exact_groups, link_stats, materialize).drop(
                "digest"
            )
        )


def _sets(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Add `shingles` and a unique `set_no` to each node."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = shingles.shingle_sets(batch["text"], width)
            yield batch.select(["node", "copies"]).append_column(
                "shingles", shingle_sets
            )

    node_texts = texts.toDF("node", "text").dropDuplicates(["node"]).join(nodes, "node")
    shingle_sets = node_texts.mapInArrow(
        add_shingles, f"node {ROW_KEY_TYPE}, copies bigint, shingles array<bigint>"
    )
    return shingle_sets.withColumn("set_no", monotonically_increasing_id())
