"""Exact Jaccard similarity self-join within a single task, using Voronoi partitioning.

Each set's primary cell is that of its nearest pivot. By the triangle inequality, a set can match
one in another cell only if that cell's pivot is at most twice the join radius farther away than
its own. Sets within this margin are replicated to the other cell if it has the lower index. A pair
is compared only in a cell that is primary for at least one of the two, so it is compared once.
Cells are split recursively as long as that reduces the number of comparisons.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirwatch.llm.arrays import lengths_to_segment_ids

NUM_PIVOTS = 16
LEAF_SETS = 32
TILE_SETS = 512
MATRIX_CELLS = 1 << 22
# Split a cell only if its subcells need at most this fraction of the original comparisons.
MAX_SPLIT_COST_RATIO = 0.8
ROUNDING_TOLERANCE = 1e-9
REPLICA_MASK_BITS = 64


def compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of every pair of sets by multiplying incidence matrices.

    Only elements that can appear in an intersection get a column. When `left is right`, these are
    the elements found in at least two sets, so the diagonal of the result is not meaningful.
    """
    if left is right:
        shared_elements = _find_frequent_elements(left, 2)
    else:
        shared_elements = pc.unique(
            left.flatten().filter(pc.is_in(left.flatten(), right.flatten()))
        )
    counts = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, MATRIX_CELLS // (len(left) + len(right)))
    for left_matrix, right_matrix in zip(
        _iter_incidence_matrices(left, shared_elements, chunk_size),
        _iter_incidence_matrices(right, shared_elements, chunk_size),
    ):
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def compute_jaccard_distances(sets: pa.ListArray, pivots: pa.ListArray) -> np.ndarray:
    """Compute the Jaccard distance from every set to every pivot. The sets must be non-empty."""
    intersection_sizes = compute_intersection_sizes(sets, pivots)
    return 1 - intersection_sizes / _compute_union_sizes(
        sets, pivots, intersection_sizes
    )


def select_pivots(candidates: pa.ListArray, radius: float) -> pa.ListArray:
    """Greedily select pivots more than `2 * radius` apart; closer ones would only add replicas."""
    is_separated = compute_jaccard_distances(candidates, candidates) > 2 * radius
    selected = [0]
    for candidate in range(1, len(candidates)):
        if is_separated[candidate, selected].all():
            selected.append(candidate)
    return candidates.take(selected)


def compute_consensus_set(sets: pa.ListArray) -> pa.ListArray:
    """Return the set of elements found in most sets, which estimates near-duplicates' original."""
    elements = _find_frequent_elements(sets, len(sets) // 2 + 1)
    return pa.ListArray.from_arrays([0, len(elements)], elements)


def cells(pivot_distances: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's primary cell and a set-by-cell membership mask that includes replicas."""
    primary_cells = pivot_distances.argmin(axis=1)
    within_margin = (
        pivot_distances - pivot_distances.min(axis=1, keepdims=True)
        <= 2 * radius + ROUNDING_TOLERANCE
    )
    return primary_cells, within_margin & (
        np.arange(pivot_distances.shape[1]) <= primary_cells[:, None]
    )


class Region:
    """A group of sets to self-join. Pairs with overlapping `marks` are compared elsewhere."""

    def __init__(self, sets: pa.ListArray, marks: pa.ListArray, threshold: Fraction):
        self._sets = sets
        self._marks = marks
        self._threshold = threshold
        self._radius = float(1 - threshold)

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of unique row index pairs whose similarity is at least the threshold."""
        all_indices = np.arange(len(self._sets))
        return self._join(all_indices, np.zeros(len(all_indices), np.uint64), 0)

    def _join(
        self, members: np.ndarray, replica_masks: np.ndarray, depth: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join a cell recursively. Bit d of a member's mask is set if it was replicated at depth d."""
        if len(members) > LEAF_SETS and depth < REPLICA_MASK_BITS:
            sampled_indices = np.random.default_rng(depth).choice(
                members, NUM_PIVOTS, replace=False
            )
            pivots = select_pivots(self._sets.take(sampled_indices), self._radius)
            primary_cells, membership = cells(
                compute_jaccard_distances(self._sets.take(members), pivots),
                self._radius,
            )
            if (membership.sum(axis=0) ** 2).sum() <= MAX_SPLIT_COST_RATIO * len(
                members
            ) ** 2:
                for cell, in_cell in enumerate(membership.T):
                    replica_bits = (primary_cells[in_cell] != cell).astype(
                        np.uint64
                    ) << depth
                    yield from self._join(
                        members[in_cell],
                        replica_masks[in_cell] | replica_bits,
                        depth + 1,
                    )
                return
        tiles = [
            slice(start, start + TILE_SETS)
            for start in range(0, len(members), TILE_SETS)
        ]
        for tile_index, rows in enumerate(tiles):
            for columns in tiles[tile_index:]:
                is_candidate = replica_masks[rows, None] & replica_masks[columns] == 0
                yield self._compare(members[rows], members[columns], is_candidate)

    def _compare(
        self, rows: np.ndarray, columns: np.ndarray, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        def get_join_sides(lists: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
            left = lists.take(rows)
            return left, left if rows[0] == columns[0] else lists.take(columns)

        is_match = (
            is_candidate
            & (rows[:, None] < columns)
            & (compute_intersection_sizes(*get_join_sides(self._marks)) == 0)
        )
        if is_match.any():
            left, right = get_join_sides(self._sets)
            intersection_sizes = compute_intersection_sizes(left, right)
            scaled_union_sizes = self._threshold.numerator * _compute_union_sizes(
                left, right, intersection_sizes
            )
            is_match &= (
                self._threshold.denominator * intersection_sizes >= scaled_union_sizes
            )
        row_indices, column_indices = np.nonzero(is_match)
        return rows[row_indices], columns[column_indices]


def _get_set_sizes(sets: pa.ListArray) -> np.ndarray:
    return np.diff(sets.offsets.to_numpy()).astype(np.int64)


def _compute_union_sizes(
    left: pa.ListArray, right: pa.ListArray, intersection_sizes: np.ndarray
) -> np.ndarray:
    return _get_set_sizes(left)[:, None] + _get_set_sizes(right) - intersection_sizes


def _find_frequent_elements(sets: pa.ListArray, min_count: int) -> pa.Array:
    value_counts = sets.flatten().value_counts()
    return value_counts.field("values").filter(
        value_counts.field("counts").to_numpy() >= min_count
    )


def _iter_incidence_matrices(
    sets: pa.ListArray, elements: pa.Array, chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield the set-by-element incidence matrix in chunks of at most `chunk_size` columns."""
    if not len(elements):
        return
    row_indices = lengths_to_segment_ids(_get_set_sizes(sets))
    column_indices = pc.index_in(sets.flatten(), elements).fill_null(-1).to_numpy()
    for start in range(0, len(elements), chunk_size):
        matrix = np.zeros(
            (len(sets), min(chunk_size, len(elements) - start)), np.float32
        )
        in_chunk = (start <= column_indices) & (column_indices < start + chunk_size)
        matrix[row_indices[in_chunk], column_indices[in_chunk] - start] = 1
        yield matrix
