"""Distributed sums of fixed-shape NumPy arrays, such as gradients, weights and counts."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

ELEMENTS_PER_ROW = 32

Sums = Mapping[str, np.ndarray | float]


def sum_partition_arrays(
    rows: DataFrame,
    compute_partials: Callable[[Iterator[pa.RecordBatch]], Iterable[Sums]],
    /,
    **shapes: tuple[int, ...],
) -> Sums:
    """Apply `compute_partials` to each partition and sum the yielded arrays by name.

    Each task pre-aggregates its arrays, then Spark sums the results element-wise. The driver
    collects one array per entry in `shapes`, regardless of the number of tasks.
    """
    struct_dtype = np.dtype([(name, float, shape) for name, shape in shapes.items()])
    num_elements = struct_dtype.itemsize // 8
    buffer_shape = (-(-num_elements // ELEMENTS_PER_ROW), ELEMENTS_PER_ROW)

    def as_structured(buffer: np.ndarray) -> np.ndarray:
        return buffer.ravel()[:num_elements].view(struct_dtype)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.zeros(buffer_shape)
        for partial in compute_partials(batches):
            for name, value in partial.items():
                as_structured(buffer)[name] += value
        nonzero_rows = np.flatnonzero(buffer.any(axis=1))
        offsets = np.arange(len(nonzero_rows) + 1) * ELEMENTS_PER_ROW
        values = pa.ListArray.from_arrays(offsets, buffer[nonzero_rows].ravel())
        yield pa.record_batch({"line": nonzero_rows, "numbers": values})

    sum_exprs = ", ".join(f"sum(numbers[{index}])" for index in range(ELEMENTS_PER_ROW))
    partial_sums = rows.mapInArrow(sum_partition, "line bigint, numbers array<double>")
    summed = (
        partial_sums.groupBy("line")
        .agg(expr(f"array({sum_exprs}) AS numbers"))
        .toArrow()
    )
    total = np.zeros(buffer_shape)
    flat_sums = summed["numbers"].combine_chunks().flatten().to_numpy()
    total[summed["line"].to_numpy()] = flat_sums.reshape(-1, ELEMENTS_PER_ROW)
    return {name: as_structured(total)[name][0] for name in shapes}
