"""Distributed Gram matrix computation for a few dozen dense columns.

A hundred columns yield five thousand cross-products, far too many for SQL aggregates, so each task
multiplies Arrow batches with NumPy. Spark then sums the partial matrices element-wise, which
distributes the merge across all reducers. The collected size depends only on the column count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Maximum number of elements in a dense block, to bound task memory.
_BLOCK_CELLS = 1 << 21


def as_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert a nonempty column of equal-length double arrays to a matrix, with nulls as NaN."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def split_batches(
    batches: Iterable[pa.RecordBatch], n_columns: int
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches so that each fits in memory when expanded to ``n_columns`` columns."""
    rows_per_block = max(_BLOCK_CELLS // n_columns, 1)
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_block):
            yield batch.slice(start, rows_per_block)


def gram_matrix(
    df: DataFrame, to_matrix: Callable[[pa.RecordBatch], np.ndarray], n_columns: int
) -> np.ndarray:
    """Compute ``X.T @ X``, where ``to_matrix`` maps a batch to the ``n_columns`` columns of X."""

    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            block.T @ block
            for block in map(to_matrix, split_batches([batch], n_columns))
        )

    return sum_arrays(df, compute_batch_gram, (n_columns, n_columns))


def sum_arrays(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of ``df`` and sum the resulting arrays of size ``shape``."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": partial_sum[nonzero_indices]}
        )

    totals_df = (
        df.mapInArrow(sum_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    flat_indices, totals = (column.to_numpy() for column in totals_df.toArrow().columns)
    result = np.zeros(shape)
    result.flat[flat_indices] = totals
    return result
