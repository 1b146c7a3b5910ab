"""Build duplicate clusters from per-task links without materializing the pairs.

Exact duplicates are collapsed into one node with a row count and compared once. A task emits one
row per linked node, with the number of rows linked to it and the smallest node reachable within
the task. A group of n near duplicates therefore produces about n rows per task, not n squared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from weirwatch.llm.components import connected_components
from weirwatch.llm.corpus import ROW_KEY_TYPE
from weirwatch.operators.lookup import salted_join
from weirwatch.session import MaterializeFn

LINK_STATS_SCHEMA = f"node {ROW_KEY_TYPE}, n_links bigint, root {ROW_KEY_TYPE}"


class LinkAccumulator:
    """Link counts and union-find roots for one task's members, which have `node` and `copies`."""

    def __init__(self, members: pa.Table):
        nodes = members["node"].combine_chunks()
        order = np.lexsort([nodes.field(name).to_numpy() for name in ("content", "id")])
        self._nodes = nodes.take(order)
        self._copies = members["copies"].to_numpy()[order]
        self._rank = np.argsort(order)
        self._links = np.zeros(len(order), np.int64)
        self._root = np.arange(len(order))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record pairs of linked members by row index. Each pair must be added only once."""
        left, right = self._rank[left], self._rank[right]
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._root[left] != self._root[right]).any():
            left = self._root[left[roots_differ]]
            right = self._root[right[roots_differ]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def findings(self) -> pa.Table:
        """Return one `LINK_STATS_SCHEMA` row for each member with at least one link."""
        linked = np.flatnonzero(self._links)
        nodes = self._nodes.take(linked)
        roots = self._nodes.take(self._root[linked])
        return pa.table({"node": nodes, "n_links": self._links[linked], "root": roots})


def group_exact_duplicates(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Group by non-null `digest`, with the minimum `key` as `node` and the count as `copies`."""
    by_digest = members.filter(col("digest").isNotNull()).groupBy("digest")
    return by_digest.agg(
        F.min("key").alias("node"), count("*").alias("copies"), *extra_aggs
    )


def label_duplicates(
    members: DataFrame,
    exact_groups: DataFrame,
    link_stats: DataFrame,
    materialize: MaterializeFn,
) -> DataFrame:
    """Add `n_links` and `component`, the smallest key in the connected component, to each member.

    `exact_groups` is the output of `group_exact_duplicates` for `members`. A member with a null
    digest forms its own component.
    """
    link_stats = materialize(link_stats)
    link_counts = link_stats.groupBy("node").agg(F.sum("n_links").alias("partners"))
    components = connected_components(link_stats.select("node", "root"), materialize)
    labels = exact_groups.join(link_counts, "node", "left").join(
        components, "node", "left"
    )
    labels = labels.select(
        "digest",
        (col("copies") - 1 + zeroifnull("partners")).alias("n_links"),
        coalesce("component", "node").alias("component"),
    )
    labelled = salted_join(members, labels.filter("n_links > 0"), ["digest"], "left")
    return labelled.withColumns(
        {"n_links": zeroifnull("n_links"), "component": coalesce("component", "key")}
    )
