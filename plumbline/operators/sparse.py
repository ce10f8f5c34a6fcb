"""Sparse matrices for storing sums of cross-products.

Values may be doubles, extended-precision floats or ``Decimal`` objects, so the same operations
work at any of these precisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from numpy.typing import ArrayLike

#: Target number of elements per block of a dense intermediate, to bound memory use.
_BLOCK_CELLS = 1 << 21


def decimals(values: np.ndarray) -> np.ndarray:
    """Convert ``values`` to ``Decimal`` objects without loss of precision."""
    return np.frompyfunc(Decimal, 1, 1)(values)


@dataclass
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Entries with the same coordinates are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(
        cls, shape: tuple[int, int], *triplets: tuple[ArrayLike, ArrayLike, ArrayLike]
    ) -> SparseMatrix:
        """Concatenate (rows, columns, values) triplets, broadcasting scalars within each."""
        ends = np.cumsum([np.broadcast(*triplet).size for triplet in triplets]).tolist()
        rows, columns = np.empty((2, ends[-1]), np.int64)
        values = np.empty(ends[-1], np.asarray(triplets[0][2]).dtype)
        for start, end, triplet in zip([0, *ends], ends, triplets):
            rows[start:end], columns[start:end], values[start:end] = triplet
        return cls(rows, columns, values, shape)

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> SparseMatrix:
        """Build a sparse matrix from the nonzero entries of ``matrix``."""
        rows, columns = np.nonzero(matrix)
        return cls(rows, columns, matrix[rows, columns], matrix.shape)

    @property
    def T(self) -> SparseMatrix:
        """The transpose."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def with_values(self, values: np.ndarray) -> SparseMatrix:
        """Return a matrix with the same sparsity pattern and the given values."""
        return SparseMatrix(self.rows, self.columns, values, self.shape)

    def where(self, selector: np.ndarray) -> SparseMatrix:
        """Select stored entries by boolean mask, index array or slice."""
        return SparseMatrix(
            self.rows[selector],
            self.columns[selector],
            self.values[selector],
            self.shape,
        )

    def take(
        self, rows: np.ndarray | None = None, columns: np.ndarray | None = None
    ) -> SparseMatrix:
        """Select rows and columns by unique indices, in the given order. ``None`` selects all."""
        if columns is not None:
            return self.take(rows).T.take(columns).T
        if rows is None:
            return self
        row_mapping = np.zeros(self.shape[0], np.int64)
        row_mapping[rows] = np.arange(1, len(rows) + 1)
        remapped_rows = row_mapping.take(self.rows)
        (selected,), shape = remapped_rows.nonzero(), (len(rows), self.shape[1])
        return SparseMatrix(
            remapped_rows[selected] - 1,
            self.columns[selected],
            self.values[selected],
            shape,
        )

    def diagonal(self) -> np.ndarray:
        """Return the diagonal as a vector."""
        return self.where(self.rows == self.columns).row_sums()

    def row_sums(self) -> np.ndarray:
        """Return the sum of each row."""
        sums = np.zeros(self.shape[0], self.values.dtype)
        np.add.at(sums, self.rows, self.values)
        return sums

    def row_products(self, other: SparseMatrix) -> np.ndarray:
        """Compute row-wise dot products with ``other``. Neither may have duplicate coordinates."""
        flat_indices = (
            matrix.rows * self.shape[1] + matrix.columns for matrix in (self, other)
        )
        _, left, right = np.intersect1d(
            *flat_indices, assume_unique=True, return_indices=True
        )
        return (
            self.where(left)
            .with_values(self.values[left] * other.values[right])
            .row_sums()
        )

    def dense(self) -> np.ndarray:
        """Convert the matrix to a dense array."""
        flat_values = np.zeros(self.shape[0] * self.shape[1], self.values.dtype)
        np.add.at(flat_values, self.rows * self.shape[1] + self.columns, self.values)
        return flat_values.reshape(self.shape)

    def dense_blocks(self) -> Iterator[np.ndarray]:
        """Yield the matrix as dense row blocks of bounded size."""
        n_rows = self.shape[0]
        block_size = _BLOCK_CELLS // max(self.shape[1], 1) + 1
        for start in range(0, n_rows, block_size):
            rows = (
                np.arange(start, min(start + block_size, n_rows))
                if block_size < n_rows
                else None
            )
            yield self.take(rows).dense()

    def __matmul__(self, other: SparseMatrix | np.ndarray) -> SparseMatrix | np.ndarray:
        if isinstance(other, SparseMatrix):
            return self._times_sparse(other)
        if other.ndim == 1:
            return self.with_values(self.values * other[self.columns]).row_sums()
        product = np.zeros((self.shape[0], other.shape[1]), other.dtype)
        offsets = np.arange(other.shape[1])
        block_size = _BLOCK_CELLS // max(other.shape[1], 1) + 1
        for start in range(0, len(self.values), block_size):
            block = self.where(slice(start, start + block_size))
            flat_indices = block.rows[:, None] * len(offsets) + offsets
            terms = block.values[:, None] * other[block.columns]
            np.add.at(product.reshape(-1), flat_indices.ravel(), terms.ravel())
        return product

    def _times_sparse(self, other: SparseMatrix) -> SparseMatrix:
        row_sizes = np.bincount(other.rows, minlength=other.shape[0])
        n_matches = row_sizes[self.columns]
        left = np.repeat(np.arange(len(n_matches)), n_matches)
        offsets = row_sizes.cumsum()[self.columns] - n_matches.cumsum()
        right = np.argsort(other.rows, kind="stable")[
            np.arange(len(left)) + offsets[left]
        ]

        n_columns = max(other.shape[1], 1)
        flat_indices = self.rows[left] * n_columns + other.columns[right]
        flat_indices, inverse_indices = np.unique(flat_indices, return_inverse=True)
        terms = self.values[left] * other.values[right]
        values = np.zeros(len(flat_indices), terms.dtype)
        np.add.at(values, inverse_indices, terms)
        return SparseMatrix(
            *np.divmod(flat_indices, n_columns), values, (self.shape[0], other.shape[1])
        )
