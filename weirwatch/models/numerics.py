"""NumPy helpers for processing Arrow record batches on executors."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# Process matrices in slices of this many rows so that each slice fits in the CPU cache.
SLICE_ROWS = 1024


def to_matrix(columns: Sequence[pa.Array], null_value: float = math.nan) -> np.ndarray:
    """Stack Arrow double columns into a matrix with one row per record."""
    return np.column_stack(
        [column.fill_null(null_value).to_numpy() for column in columns]
    )


def slice_rows(matrix: np.ndarray) -> list[np.ndarray]:
    """Split a matrix into cache-sized row slices. An empty matrix yields one empty slice."""
    return np.split(matrix, range(SLICE_ROWS, len(matrix), SLICE_ROWS))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + e^-margin), saturating to exactly 0 or 1 for extreme margins."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def log_loss(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Compute per-record log loss (base e) from margins, stable even if the sigmoid saturates."""
    return np.logaddexp(0, np.where(label == 1, -margin, margin))
