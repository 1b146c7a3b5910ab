"""Exact near-duplicate detection for embeddings, using tiled comparison along principal axes.

Distinct vectors are range-partitioned into equal-sized panels along the first principal axis. Each
vector is replicated only to panels within the link radius on that axis, and each task compares two
panels (see `cosine_tiles`). There are no false negatives. The trade-off is that cost is quadratic
in the number of distinct vectors, with a small constant if a few axes explain most of the variance.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from weirwatch.llm import cosine_tiles
from weirwatch.llm.corpus import row_key
from weirwatch.llm.cosine_tiles import (
    PrincipalAxes,
    Panel,
    to_scaled_matrix,
    normalize_rows,
)
from weirwatch.llm.duplicates import (
    LINK_STATS_SCHEMA,
    LinkAccumulator,
    group_exact_duplicates,
    label_duplicates,
)
from weirwatch.operators.tallies import sum_partition_arrays
from weirwatch.session import (
    MaterializeFn,
    truncate_lineage,
    scratch_tables,
    get_shuffle_partitions,
)
from weirwatch.sources.small import collect_as_arrow, create_small_dataframe

MAX_VECTOR_LENGTHS = 10_000
# Added to the leading coordinate so that ties can be split across panels.
JITTER = cosine_tiles.ROUNDING_TOLERANCE / 100


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, panel_rows: int = 8_192
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity is at least `threshold`, in double precision.

    For every row, returns `vec_id`, `n_links` (the number of other rows linked directly),
    `component_id` (the smallest id in its connected component) and `kept` (whether the row has
    that id). A task holds about twice `panel_rows` vectors.

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or has
    no id. Vectors of different lengths are not linked. Rows with a duplicate id are treated as
    separate vectors, so duplicate rows link to each other. Other columns are ignored, and empty
    input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    spark = vectors.sparkSession
    members = vectors.select(
        row_key("vec_id", "embedding").alias("key"), _vector_digest(), "embedding"
    )
    with scratch_tables(spark) as materialize:
        exact_groups = materialize(
            group_exact_duplicates(members, first("embedding").alias("embedding"))
        )
        size = array_size("embedding").alias("size")
        size_counts = collect_as_arrow(
            exact_groups.groupBy(size).count().filter("count > 1"), MAX_VECTOR_LENGTHS
        )
        link_stats = create_small_dataframe(spark, [], LINK_STATS_SCHEMA)
        for row in size_counts.to_pylist():
            same_size_vectors = exact_groups.filter(size == row["size"]).drop("digest")
            axes = _fit_principal_axes(same_size_vectors, row["size"], threshold)
            n_panels = math.ceil(row["count"] / panel_rows)
            cells = _assign_panel_pairs(
                same_size_vectors, axes, threshold, n_panels, materialize
            )
            link_stats = link_stats.union(_compute_link_stats(cells, axes, threshold))
        labelled = label_duplicates(
            materialize(members.drop("embedding")),
            exact_groups,
            link_stats,
            materialize,
        )
        result = labelled.select(
            col("key.id").alias("vec_id"),
            "n_links",
            col("component.id").alias("component_id"),
            col("key.id").eqNullSafe(col("component.id")).alias("kept"),
        )
        return truncate_lineage(result)


def _vector_digest() -> Column:
    """Return a 128-bit hash of the vector, or null if it cannot be linked."""
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    digest = struct(*(xxhash64(lit(salt), "embedding").alias(salt) for salt in "ab"))
    return when(col("vec_id").isNotNull() & is_finite & is_nonzero, digest).alias(
        "digest"
    )


def _fit_principal_axes(
    vectors: DataFrame, size: int, threshold: float
) -> PrincipalAxes:
    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            normalized = normalize_rows(to_scaled_matrix(batch["embedding"], size))
            yield {
                "count": len(normalized),
                "first": normalized.sum(axis=0),
                "second": normalized.T @ normalized,
            }

    sums = sum_partition_arrays(
        vectors.select("embedding"),
        compute_moments,
        count=(),
        first=(size,),
        second=(size, size),
    )
    mean = sums["first"] / sums["count"]
    covariance = sums["second"] / sums["count"] - np.outer(mean, mean)
    return cosine_tiles.compute_principal_axes(covariance, threshold)


def _assign_panel_pairs(
    vectors: DataFrame,
    axes: PrincipalAxes,
    threshold: float,
    n_panels: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Replicate each vector per `cell`: its own `panel` paired with one within the link radius."""
    first_axis = axes.rotation[:, 0]

    @arrow_udf("double")
    def project_onto_first_axis(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            normalize_rows(to_scaled_matrix(embeddings, len(first_axis))) @ first_axis
        )

    jitter = xxhash64("node") * (JITTER / 2**63)
    projected = materialize(
        vectors.withColumn("lead", project_onto_first_axis("embedding") + jitter)
    )
    _, *boundaries = projected.approxQuantile(
        "lead", [k / n_panels for k in range(n_panels)], 0.05 / n_panels
    )

    @arrow_udf("bigint")
    def get_panel_id(projections: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, projections.to_numpy()))

    projection = col("lead")
    radius = cosine_tiles.cosine_to_distance(threshold)
    candidate_panels = sequence(
        get_panel_id(projection - radius), get_panel_id(projection + radius)
    )
    projected = projected.withColumns(
        {"panel": get_panel_id(projection), "others": candidate_panels}
    )
    paired = projected.select(
        *vectors.columns, "panel", explode("others").alias("other")
    )
    cell = least("panel", "other") * n_panels + greatest("panel", "other")
    return paired.withColumn("cell", cell).drop("other")


def _compute_link_stats(
    cells: DataFrame, axes: PrincipalAxes, threshold: float
) -> DataFrame:
    def compare_panels(members: pa.Table) -> pa.Table:
        matrix = to_scaled_matrix(
            members["embedding"].combine_chunks(), len(axes.rotation)
        )
        panel_ids = members["panel"].to_numpy()
        rows_by_panel = [
            np.flatnonzero(panel_ids == panel_id) for panel_id in np.unique(panel_ids)
        ]
        links = LinkAccumulator(members)
        for left, right in Panel(matrix, axes, threshold).links(*rows_by_panel):
            links.add(left, right)
        return links.findings()

    # Fix the partition count, because a cell takes far more compute than its size suggests to Spark.
    repartitioned = cells.repartition(
        get_shuffle_partitions(cells.sparkSession), "cell"
    )
    return repartitioned.groupBy("cell").applyInArrow(compare_panels, LINK_STATS_SCHEMA)
