"""Exact, sparse cross-products of a matrix with any number of dummy columns.

Sparse: each row populates only the columns of its own levels, so the cost scales with the number of
fields and the output with the number of observed level pairs. Neither scales with the square of
the number of levels.

Exact: each double is split into 19-bit digits. Sums of digit products are integers that doubles
represent exactly, so ordinary matrix multiplication computes them and Spark sums them as integers.
As a result, an extreme outlier causes no precision loss for other rows, a fold can be subtracted
from the total, and results are bitwise identical regardless of partitioning or retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.operators.sparse import SparseMatrix, decimals

_DIGIT_BITS = 19

# The row limits keep sums of digit products exact in a double (per chunk) and an int64 (per flush).
_ROWS_PER_CHUNK = 1 << 14
_ROWS_PER_FLUSH = 1 << 22
_CELLS_PER_FLUSH = 1 << 21

# Spark sums the high and low halves of each total separately to avoid overflow.
_HALF_BITS = 31

# A cell key encodes the row, the column and the place (base 2 ** 19 exponent) of the digit product.
_PLACES = 256
_PLACE_OFFSET = 128


class Block(NamedTuple):
    """A segment of each matrix row: ``values[i]`` starts at column ``starts[i]`` of row i."""

    starts: np.ndarray
    values: np.ndarray


#: Maps an Arrow batch to the fold id of each row and the matrix blocks in column order.
Expander = Callable[[pa.RecordBatch], tuple[np.ndarray, Sequence[Block]]]


@dataclass(frozen=True)
class Products:
    """The upper triangle of ``X.T @ X``, as high and low integer ``halves`` keyed by ``cells``."""

    width: int
    cells: np.ndarray
    halves: np.ndarray

    @classmethod
    def total(cls, width: int, parts: Iterable[Products] = ()) -> Products:
        """Sum any number of partial results."""
        parts = [cls(width, np.zeros(0, np.int64), np.zeros((0, 2), np.int64)), *parts]
        (cells,), halves = _sum_by_key(
            [np.concatenate([part.cells for part in parts])],
            np.concatenate([part.halves for part in parts]),
        )
        is_nonzero = halves.any(axis=1)
        return cls(width, cells[is_nonzero], halves[is_nonzero])

    def less(self, other: Products) -> Products:
        """Subtract a partial result from this total."""
        return Products.total(
            self.width, [self, Products(self.width, other.cells, -other.halves)]
        )

    def moved(self, positions: np.ndarray, width: int) -> Products:
        """Map column i to ``positions[i]`` in a wider matrix. ``positions`` must be increasing."""
        rows, columns, places = self._coordinates()
        cells = _encode_cell_keys(positions[rows], positions[columns], places, width)
        return Products(width, cells, self.halves)

    def rounded(self) -> SparseMatrix:
        """Return the full matrix as extended-precision floats."""
        high, low = self.halves.astype(np.longdouble).T
        exponents = _DIGIT_BITS * self._coordinates()[2]
        return self._symmetric(np.ldexp(np.ldexp(high, _HALF_BITS) + low, exponents))

    def precise(self) -> SparseMatrix:
        """Return the full matrix as decimals, at the current decimal context's precision."""
        return self._symmetric(self._decimals())

    def entry(self, row: int, column: int) -> Decimal:
        """Return one upper-triangle entry, at the current decimal context's precision."""
        start_key = (row * self.width + column) * _PLACES
        span = slice(*self.cells.searchsorted([start_key, start_key + _PLACES]))
        return sum(
            Products(self.width, self.cells[span], self.halves[span])._decimals(),
            Decimal(0),
        )

    def _decimals(self) -> np.ndarray:
        high, low = decimals(self.halves).T
        places, place_idx = np.unique(self._coordinates()[2], return_inverse=True)
        scales = Decimal(1 << _DIGIT_BITS) ** decimals(places)
        return (high * (1 << _HALF_BITS) + low) * scales[place_idx]

    def _coordinates(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat_idx, places = np.divmod(self.cells, _PLACES)
        return *np.divmod(flat_idx, self.width), places - _PLACE_OFFSET

    def _symmetric(self, values: np.ndarray) -> SparseMatrix:
        (flat_idx,), values = _sum_by_key([self.cells // _PLACES], values)
        rows, columns = np.divmod(flat_idx, self.width)
        off_diagonal = rows != columns
        lower_triangle = (
            columns[off_diagonal],
            rows[off_diagonal],
            values[off_diagonal],
        )
        return SparseMatrix.of(
            (self.width, self.width), (rows, columns, values), lower_triangle
        )


def sum_products(rows: DataFrame, expand: Expander, width: int) -> dict[int, Products]:
    """Compute ``X.T @ X`` per non-empty fold, where ``expand`` builds X's ``width`` columns."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_CHUNK):
                parts = _chunk_products(
                    *expand(batch.slice(start, _ROWS_PER_CHUNK)), width
                )
                *keys, totals = map(np.concatenate, zip(*buffer, *parts))
                keys, totals = _sum_by_key(keys, totals)
                buffer, n_rows = [(*keys, totals)], n_rows + _ROWS_PER_CHUNK
                if n_rows >= _ROWS_PER_FLUSH or len(totals) >= _CELLS_PER_FLUSH:
                    yield pa.record_batch(list(buffer.pop()), ["fold", "cell", "total"])
                    n_rows = 0
        yield from (
            pa.record_batch(list(pending), ["fold", "cell", "total"])
            for pending in buffer
        )

    totals_table = (
        rows.mapInArrow(aggregate_partition, "fold long, cell long, total long")
        .selectExpr(
            "fold",
            "cell",
            f"shiftright(total, {_HALF_BITS}) AS high",
            f"total & {(1 << _HALF_BITS) - 1} AS low",
        )
        .groupBy("fold", "cell")
        .sum("high", "low")
        .toArrow()
    )
    fold_ids, cells, high, low = (column.to_numpy() for column in totals_table.columns)
    order = np.lexsort([cells, fold_ids])
    halves = np.column_stack([high, low])
    folds, starts = np.unique(fold_ids[order], return_index=True)
    return {
        fold: Products(width, cells[indices], halves[indices])
        for fold, indices in zip(folds.tolist(), np.split(order, starts[1:]))
    }


class _DigitBlock:
    """A block with its values decomposed into sums of ``digits * 2 ** (19 * places)``.

    Digit column j belongs to column ``offsets[j]``, and row i starts at ``starts[groups[i]]``.
    """

    def __init__(self, block: Block) -> None:
        self.starts, self.groups = _factorize(block.starts)
        remainder = np.array(block.values.T, float, order="C")
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int32), remainder[:0])]
        while (max_abs := np.abs(remainder).max(axis=1)).any():
            nonzero_idx = np.flatnonzero(max_abs)
            places = (np.frexp(max_abs[nonzero_idx])[1] - 1) // _DIGIT_BITS
            digits = np.trunc(
                np.ldexp(remainder[nonzero_idx], -_DIGIT_BITS * places[:, None])
            )
            remainder[nonzero_idx] -= np.ldexp(digits, _DIGIT_BITS * places[:, None])
            parts.append((nonzero_idx, places, digits))
        self.offsets, self.places, self.digits = map(np.concatenate, zip(*parts))


def _chunk_products(
    folds: np.ndarray, blocks: Sequence[Block], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield folds, cell keys and totals for each pair of blocks, summed by fold and level pair."""
    unique_folds, fold_codes = np.unique(folds, return_inverse=True)
    for a, b in combinations_with_replacement(map(_DigitBlock, blocks), 2):
        shape = (len(unique_folds), len(a.starts), len(b.starts))
        keys, groups = _factorize(
            (fold_codes * shape[1] + a.groups) * shape[2] + b.groups
        )
        sums = _grouped_outer_products(a.digits, b.digits, groups, len(keys))

        group, i, j = np.nonzero(sums)
        fold, level_a, level_b = np.unravel_index(keys[group], shape)
        rows = a.starts[level_a] + a.offsets[i]
        columns = b.starts[level_b] + b.offsets[j]
        cells = _encode_cell_keys(rows, columns, a.places[i] + b.places[j], width)
        is_upper = rows <= columns
        yield unique_folds[fold[is_upper]], cells[is_upper], sums[group, i, j][
            is_upper
        ].astype(np.int64)


def _grouped_outer_products(
    a: np.ndarray, b: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the outer products of the digit columns ``a`` and ``b`` over each group's rows."""
    sums = np.zeros((n_groups, len(a), len(b)))
    if len(a) > 1 and n_groups < len(a) * len(b):
        for group in range(n_groups):
            indices = np.flatnonzero(groups == group)
            sums[group] = a.take(indices, axis=1) @ b.take(indices, axis=1).T
    else:
        for i, j in np.ndindex(len(a), len(b)):
            sums[:, i, j] = np.bincount(groups, a[i] * b[j], n_groups)
    return sums


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of non-negative ``keys`` and each key's index into them."""
    if keys.max() > 8 * len(keys):
        return np.unique(keys, return_inverse=True)
    is_present = np.bincount(keys) > 0
    return np.flatnonzero(is_present), (is_present.cumsum() - 1).take(keys)


def _encode_cell_keys(
    rows: np.ndarray, columns: np.ndarray, places: np.ndarray, width: int
) -> np.ndarray:
    return (rows * width + columns) * _PLACES + places + _PLACE_OFFSET


def _sum_by_key(
    keys: Sequence[np.ndarray], values: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct combinations of ``keys`` and the sum of ``values`` for each."""
    if not len(values):
        return list(keys), values
    order = np.lexsort(keys[::-1])
    sorted_keys = np.stack([key[order] for key in keys])
    starts = np.flatnonzero(
        np.append(True, (sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0))
    )
    return list(sorted_keys[:, starts]), np.add.reduceat(values[order], starts)
