"""Partition the regions of a metric-space join across the cluster until each fits in one task.

An oversized region is split recursively into the Voronoi cells of pivots sampled from it, using
the same rule that `voronoi` then applies within a task. A region that pivots can't split is
usually a dense cluster of near-duplicates. Members within half the link radius of its consensus
set (the core) all link to each other by the triangle inequality, so they are counted without
comparisons. The rest (the fringe) are hashed into blocks, and each block pair becomes a region.

Each member has `region`, `node`, `copies`, `shingles` and `marks` columns. Two members that share
a mark also co-occur in another region, and are compared or counted there.
"""

from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    arrays_overlap,
    ceil,
    col,
    concat_ws,
    count_if,
    element_at,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from weirwatch.llm import voronoi
from weirwatch.llm.arrays import lengths_to_offsets
from weirwatch.llm.duplicates import LINK_STATS_SCHEMA, LinkAccumulator
from weirwatch.operators.lookup import attach, salted_join
from weirwatch.session import MaterializeFn, get_shuffle_partitions

# Per-set overhead on top of its shingles, so regions with many small sets also count as oversized.
LOAD_PER_SET = 256
# Marks for the two sides of a block pair, and for first-level replicas outside their home cell.
LOWER_SIDE, UPPER_SIDE, FIRST_GUESTS = -1, -2, -3
MEMBER_COLUMNS = ("region", "node", "copies", "shingles", "marks")


def join_regions(
    members: DataFrame, threshold: Fraction, task_load: int, materialize: MaterializeFn
) -> DataFrame:
    """Return `LINK_STATS_SCHEMA` rows for all regions.

    Each task holds about `task_load` shingles at a time.
    """
    bounded_regions, core_stats = [], []
    for level in count():
        members = materialize(members.select(*MEMBER_COLUMNS))
        block_counts = members.groupBy("region").agg(
            _count_blocks(task_load).alias("blocks")
        )
        oversized_regions = materialize(block_counts.filter("blocks > 1"))
        if oversized_regions.isEmpty():
            bounded_regions.append(members)
            break
        bounded_regions.append(
            attach(members, oversized_regions, ["region"], "left_anti")
        )
        members_to_split = attach(members, oversized_regions, ["region"])
        assigned = materialize(
            _assign_cells(members_to_split, float(1 - threshold), level)
        )
        splittable = materialize(_find_splittable_regions(assigned))
        unsplittable = _with_block_counts(
            attach(assigned, splittable, ["region"], "left_anti"),
            task_load,
            materialize,
        )
        bounded_regions.append(_generate_block_pairs(unsplittable))
        core_stats.append(
            _compute_core_link_stats(unsplittable.filter("in_core"), materialize)
        )
        members = _split_regions(
            attach(assigned, splittable, ["region"], "left_semi"), level
        )

    def join_region(region: pa.Table) -> pa.Table:
        links = LinkAccumulator(region)
        sets, marks = (region[name].combine_chunks() for name in ("shingles", "marks"))
        for left, right in voronoi.Region(sets, marks, threshold).links():
            links.add(left, right)
        return links.findings()

    regions = reduce(DataFrame.unionByName, bounded_regions)
    regions = regions.repartition(
        get_shuffle_partitions(members.sparkSession), "region"
    )
    return reduce(
        DataFrame.union,
        core_stats,
        regions.groupBy("region").applyInArrow(join_region, LINK_STATS_SCHEMA),
    )


def _count_blocks(block_load: int, condition: Column | None = None) -> Column:
    """Count the blocks needed for a region's matching members, capped at one block per member."""
    member_load = array_size("shingles") + LOAD_PER_SET
    member_load = member_load if condition is None else when(condition, member_load)
    return least(ceil(F.sum(member_load) / block_load), F.count(member_load))


def _assign_cells(members: DataFrame, radius: float, level: int) -> DataFrame:
    """Add each member's assigned `cells` (home cell last) and its `in_core` flag."""
    node_hash = xxhash64("node", lit(level))
    slots = members.groupBy(
        "region", "blocks", pmod(node_hash, lit(voronoi.NUM_PIVOTS)).alias("slot")
    )
    sampled = slots.agg(min_by("shingles", node_hash).alias("pivot"))
    block_ids = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    sampled = sampled.select(
        col("region").alias("of_region"), block_ids, "slot", "pivot"
    )
    bucketed = members.select(
        *MEMBER_COLUMNS, pmod(xxhash64("node"), "blocks").alias("block")
    )

    def assign_block_cells(block: pa.Table, candidates: pa.Table) -> pa.Table:
        sets = block["shingles"].combine_chunks()
        candidates = candidates.sort_by("slot")["pivot"].combine_chunks()
        pivots = voronoi.select_pivots(candidates, radius)
        _, cell_mask = voronoi.cells(
            voronoi.compute_jaccard_distances(sets, pivots), radius
        )
        cells = pa.ListArray.from_arrays(
            lengths_to_offsets(cell_mask.sum(axis=1)), np.nonzero(cell_mask)[1]
        )
        consensus_distances = voronoi.compute_jaccard_distances(
            sets, voronoi.compute_consensus_set(candidates)
        )[:, 0]
        in_core = pa.array(
            consensus_distances <= radius / 2 - voronoi.ROUNDING_TOLERANCE
        )
        return block.append_column("cells", cells).append_column("in_core", in_core)

    schema = f"{bucketed.schema.toDDL()}, cells array<bigint>, in_core boolean"
    cogrouped = bucketed.groupBy("region", "block").cogroup(
        sampled.groupBy("of_region", "block")
    )
    return cogrouped.applyInArrow(assign_block_cells, schema).drop("block")


def _find_splittable_regions(members: DataFrame) -> DataFrame:
    """Return the regions where splitting into cells substantially reduces comparisons."""
    assignments = members.select("region", posexplode("cells").alias("nth", "cell"))
    cell_counts = assignments.groupBy("region", "cell").agg(
        F.count("*").alias("members"), count_if(col("nth") == 0).alias("first_visits")
    )
    cost_ratio = F.sum(col("members") ** 2) / F.sum("first_visits") ** 2
    cost_ratios = cell_counts.groupBy("region").agg(cost_ratio.alias("share"))
    return cost_ratios.filter(col("share") <= voronoi.MAX_SPLIT_COST_RATIO).select(
        "region"
    )


def _split_regions(members: DataFrame, level: int) -> DataFrame:
    assignments = members.withColumn("cell", explode("cells"))
    is_replica = col("cell") != element_at("cells", -1)
    return assignments.withColumns(
        {
            "region": concat_ws("/", "region", "cell"),
            "marks": _add_mark_if(is_replica, lit(FIRST_GUESTS - level)),
        }
    )


def _with_block_counts(
    members: DataFrame, task_load: int, materialize: MaterializeFn
) -> DataFrame:
    """Add each region's `fringe` and `core` block counts, and its core's `root` node."""
    in_core = col("in_core")
    block_load = max(1, task_load // 2)
    block_counts = members.groupBy("region").agg(
        _count_blocks(block_load, ~in_core).alias("fringe"),
        _count_blocks(block_load, in_core).alias("core"),
        F.min(when(in_core, col("node"))).alias("root"),
    )
    return attach(members, materialize(block_counts), ["region"])


def _compute_core_link_stats(core: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Return `LINK_STATS_SCHEMA` rows for links between core members that share no mark.

    Members with identical marks have the same neighbours, so only distinct mark lists are paired.
    """
    mark_groups = materialize(
        core.groupBy("region", "marks").agg(F.sum("copies").alias("copies"))
    )
    other_groups = mark_groups.withColumnRenamed("marks", "other_marks")
    pairs = salted_join(mark_groups.drop("copies"), other_groups, ["region"])
    disjoint_pairs = pairs.filter(~arrays_overlap("marks", "other_marks"))
    link_counts = materialize(
        disjoint_pairs.groupBy("region", "marks").agg(F.sum("copies").alias("partners"))
    )
    # Only members without marks match themselves; exclude those self-links.
    self_links = when(array_size("marks") == 0, col("copies")).otherwise(0)
    n_links = (col("partners") - self_links).alias("n_links")
    return attach(core, link_counts, ["region", "marks"]).select(
        "node", n_links, "root"
    )


def _generate_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each fringe block with itself and every other block. Core-core pairs are not needed."""
    in_core = col("in_core")
    n_fringe = col("fringe")
    node_hash = xxhash64("node")
    block = when(in_core, n_fringe + pmod(node_hash, "core")).otherwise(
        pmod(node_hash, n_fringe)
    )
    n_pairs = when(in_core, n_fringe).otherwise(n_fringe + col("core"))
    paired = members.filter(n_fringe > 0).select(
        *MEMBER_COLUMNS,
        block.alias("own"),
        explode(sequence(lit(0), n_pairs - 1)).alias("other"),
    )
    own_block = col("own")
    other_block = col("other")
    side = when(own_block < other_block, LOWER_SIDE).otherwise(UPPER_SIDE)
    updated_columns = {
        "region": concat_ws(
            ":",
            "region",
            least(own_block, other_block),
            greatest(own_block, other_block),
        ),
        "marks": _add_mark_if(own_block != other_block, side),
    }
    return paired.withColumns(updated_columns).select(*MEMBER_COLUMNS)


def _add_mark_if(condition: Column, mark: Column) -> Column:
    updated_marks = array_append("marks", mark.cast("bigint"))
    return when(condition, updated_marks).otherwise(col("marks"))
