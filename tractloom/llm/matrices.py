"""Convert vector columns to NumPy matrices and aggregate them across a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to matrix rows of doubles, zero-padding any that are null or shorter than ``width``."""
    matrix = np.zeros((len(vectors), width))
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def aggregate_vectors(
    vectors: DataFrame,
    width: int,
    batch_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_fn``, which maps a matrix to an array of ``shape``, over a single-column DataFrame.

    Each task emits one partial sum. These are added element-wise, so only the total is collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (batch_fn(to_matrix(batch.column(0), width)) for batch in batches),
            np.zeros(shape),
        ).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    cell_sums = (
        vectors.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return total
