"""Tiled cosine similarity between two panels of vectors, with lossless early pruning.

After rotation onto the principal axes, most of the distance between two unit vectors is in the
leading dimensions. For any prefix of dimensions, the dot product of the remainder is bounded by the
product of the two suffix norms. Tile rows and columns in which no pair can still reach the
threshold are pruned before the next dimensions are added.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

TILE_ROWS = 512
# Bounds are computed in float32. This tolerance is far larger than their rounding error.
ROUNDING_TOLERANCE = 1e-3
# Pruning starts once a typical pair's squared distance is this multiple of the limit for a link.
FIRST_PRUNING_FACTOR = 4


class PrincipalAxes(NamedTuple):
    """The principal axes as columns, and the dimension counts at which to prune."""

    rotation: np.ndarray
    stops: list[int]


def compute_principal_axes(covariance: np.ndarray, threshold: float) -> PrincipalAxes:
    """Return the axes by descending variance. They affect pruning speed, never the result."""
    variances, rotation = np.linalg.eigh(covariance)
    size = len(variances)
    required_dims = (
        np.searchsorted(
            np.cumsum(variances[::-1]), FIRST_PRUNING_FACTOR * (1 - threshold)
        )
        + 1
    )
    first_stop = min(int(required_dims), (size + 1) // 2)
    return PrincipalAxes(
        rotation[:, ::-1].copy(),
        sorted({first_stop, (2 * first_stop + size) // 3, size}),
    )


def cosine_to_distance(threshold: float) -> float:
    """Return the maximum distance along any axis between two linked unit vectors."""
    return float(np.sqrt(2 - 2 * threshold)) + ROUNDING_TOLERANCE


def to_scaled_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Stack vectors as rows, scaling each losslessly by a power of two to avoid overflow."""
    matrix = vectors.flatten().to_numpy().reshape(-1, size).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class Panel:
    """Vectors split into pruning stages, each holding its new dimensions and the suffix norm."""

    def __init__(self, matrix: np.ndarray, axes: PrincipalAxes, threshold: float):
        self._matrix, self._threshold = matrix, threshold
        self._squares = np.einsum("ij,ij->i", matrix, matrix)
        rotated = (normalize_rows(matrix) @ axes.rotation).astype(np.float32)
        self._leading = rotated[:, 0]
        self._stages = [
            np.column_stack(
                [rotated[:, start:stop], np.linalg.norm(rotated[:, stop:], axis=1)]
            )
            for start, stop in pairwise([0, *axes.stops])
        ]

    def links(
        self, left: np.ndarray, right: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each linked pair once, between two sets of row indices or within `left` alone."""
        radius = cosine_to_distance(self._threshold)
        left_tiles = self._tiles(left)
        right_tiles = left_tiles if right is None else self._tiles(right)
        for tile_idx, rows in enumerate(left_tiles):
            left_min, left_max = self._leading[rows[[0, -1]]]
            for columns in right_tiles[tile_idx if right is None else 0 :]:
                right_min, right_max = self._leading[columns[[0, -1]]]
                if max(right_min - left_max, left_min - right_max) <= radius:
                    yield self._compare(rows, columns)

    def _tiles(self, rows: np.ndarray) -> list[np.ndarray]:
        rows = rows[np.argsort(self._leading[rows])]
        return [
            rows[start : start + TILE_ROWS] for start in range(0, len(rows), TILE_ROWS)
        ]

    def _compare(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_same_tile = rows is columns
        partial_dot = (
            np.where(rows[:, None] < columns, 0, -np.inf) if is_same_tile else 0
        )
        for stage in self._stages:
            left, right = stage[rows], stage[columns]
            upper_bound = left @ right.T
            upper_bound += partial_dot
            is_candidate = upper_bound >= self._threshold - ROUNDING_TOLERANCE
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            if not len(rows):
                return rows, columns
            residual = np.outer(left[row_mask, -1], right[column_mask, -1])
            partial_dot = upper_bound[row_mask][:, column_mask] - residual

        norm_products = np.sqrt(np.outer(self._squares[rows], self._squares[columns]))
        cosines = self._matrix[rows] @ self._matrix[columns].T / norm_products
        row_idx, column_idx = np.nonzero(
            (cosines >= self._threshold) & np.isfinite(partial_dot)
        )
        return rows[row_idx], columns[column_idx]
