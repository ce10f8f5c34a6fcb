"""Solve a model's normal equations in two steps: categorical levels, then numeric terms.

Both steps take the cross-products of columns scaled to approximately unit norm.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from plumbline.operators.sparse import SparseMatrix
from plumbline.regression.solver import (
    DEPENDENCY_TOLERANCE,
    RANK_TOLERANCE,
    find_independent_columns,
)

# The approximate rounding error in the cross-product of columns made orthogonal by centring.
_ROUNDING_TOLERANCE = 1e-15


class LevelEquations:
    """Normal equations for any number of sparse columns, such as dummy variables.

    Columns with no nonzero rows in common form a diagonal block, so they are trivial to eliminate
    (*absorb*). This covers all levels of the highest-cardinality field and the rare levels of every
    field. Only the remaining *core* of frequent levels is solved as a dense matrix.
    """

    def __init__(self, products: SparseMatrix) -> None:
        self.size = products.shape[0]
        diagonal = products.diagonal()
        is_nonzero = diagonal > RANK_TOLERANCE
        is_valid_entry = is_nonzero[products.rows] & is_nonzero[products.columns]
        products = products.where(
            is_valid_entry & (np.abs(products.values) > _ROUNDING_TOLERANCE)
        )

        is_absorbed = _find_orthogonal_columns(products)
        self._absorbed = np.flatnonzero(is_absorbed & is_nonzero)
        core_cols = np.flatnonzero(~is_absorbed)
        self._constant = np.flatnonzero(~is_nonzero)
        self._lengths = np.sqrt(diagonal[self._absorbed])[:, None]

        coupling = products.take(self._absorbed, core_cols)
        coupling = coupling.with_values(
            coupling.values / self._lengths[coupling.rows, 0]
        )
        schur_complement = products.take(core_cols, core_cols).dense()
        for block in coupling.dense_blocks():
            schur_complement -= block.T @ block

        basis = find_independent_columns(schur_complement)
        self._basis = core_cols[basis]
        self._dependent = core_cols[~basis]
        self._links = (
            coupling if basis.all() else coupling.take(columns=np.flatnonzero(basis))
        )
        self._core = schur_complement[np.ix_(basis, basis)]
        self._products, self.rank = products, len(self._absorbed) + len(self._basis)

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Return the least-squares effects on other columns, given the cross-products ``rhs``."""
        absorbed_rhs = rhs[self._absorbed] / self._lengths
        core_effects = np.linalg.solve(
            self._core, rhs[self._basis] - self._links.T @ absorbed_rhs
        )
        return self._completed(core_effects, absorbed_rhs)

    def dependencies(self) -> SparseMatrix:
        """Return a basis for the null space of the columns."""
        n_dependent = len(self._dependent)
        n_constant = len(self._constant)
        weights = self._products.take(columns=self._dependent).dense()
        if n_dependent:
            weights = self.solve(weights)
            weights[self._dependent, np.arange(n_dependent)] = -1.0
        rows, columns = np.nonzero(np.abs(weights) > DEPENDENCY_TOLERANCE)
        return SparseMatrix.of(
            (self.size, n_dependent + n_constant),
            (rows, columns, weights[rows, columns]),
            (self._constant, n_dependent + np.arange(n_constant), 1.0),
        )

    def inverse(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a vector d and a low-rank factor U such that the inverse is diag(d) + U @ U.T."""
        diagonal = np.zeros(self.size)
        diagonal[self._absorbed] = self._lengths[:, 0] ** -2
        return diagonal, self._completed(
            np.linalg.inv(np.linalg.cholesky(self._core)).T, 0.0
        )

    def _completed(
        self, core_effects: np.ndarray, absorbed_rhs: np.ndarray | float
    ) -> np.ndarray:
        effects = np.zeros((self.size, core_effects.shape[1]))
        effects[self._basis] = core_effects
        effects[self._absorbed] = (
            absorbed_rhs - self._links @ core_effects
        ) / self._lengths
        return effects


@dataclass(frozen=True)
class Orthogonalization:
    """The result of pivoted Gram-Schmidt on dense columns, with the target as the last column.

    Attributes:
        combinations: For each column, the weights giving its residual against earlier pivots.
        squares: Each column's residual sum of squares.
        is_pivot: Whether that sum exceeded the column's threshold. The target is never a pivot.
    """

    combinations: np.ndarray
    squares: np.ndarray
    is_pivot: np.ndarray


def orthogonalize(products: np.ndarray, thresholds: np.ndarray) -> Orthogonalization:
    """Run pivoted Gram-Schmidt at the precision of ``products`` (double or decimal)."""
    size = len(products)
    augmented = np.vstack([products, np.eye(size, dtype=int).astype(products.dtype)])
    sum_squares, is_pivot = products.diagonal().astype(float), np.zeros(size, bool)
    candidates = list(range(size - 1))
    while candidates := [
        col for col in candidates if sum_squares[col] > thresholds[col]
    ]:
        pivot = max(candidates, key=sum_squares.__getitem__)
        candidates.remove(pivot)
        is_pivot[pivot] = True
        multipliers = np.where(is_pivot, 0, augmented[pivot] / augmented[pivot, pivot])
        augmented -= augmented[:, pivot, None] * multipliers
        sum_squares = augmented.diagonal().astype(float)
    return Orthogonalization(augmented[size:], np.maximum(sum_squares, 0.0), is_pivot)


def solve_min_norm_weights(vector: np.ndarray, directions: SparseMatrix) -> np.ndarray:
    """Return the weights that minimize the norm of ``vector + directions @ weights``.

    The directions must be linearly independent.
    """
    products = directions.T @ directions
    norms = np.sqrt(products.diagonal())
    directions = directions.with_values(directions.values / norms[directions.columns])
    is_orthogonal = _find_orthogonal_columns(products)
    orthogonal = directions.take(columns=np.flatnonzero(is_orthogonal))

    # Solve the non-orthogonal directions directly: normal equations would halve the precision.
    augmented = np.column_stack(
        [directions.take(columns=np.flatnonzero(~is_orthogonal)).dense(), vector]
    )
    projections = orthogonal.T @ augmented
    augmented -= orthogonal @ projections
    weights = np.zeros(len(norms))
    weights[~is_orthogonal] = -np.linalg.lstsq(
        augmented[:, :-1], augmented[:, -1], rcond=None
    )[0]
    weights[is_orthogonal] = -projections @ np.append(weights[~is_orthogonal], 1.0)
    return weights / norms


def _find_orthogonal_columns(products: SparseMatrix) -> np.ndarray:
    """Return a mask of mutually orthogonal columns.

    A column is selected if it has a lower degree than all its neighbors in the sparsity graph of
    ``products``, with ties broken by index.
    """
    size = products.shape[0]
    sort_key = np.bincount(products.rows, minlength=size) * size - np.arange(size)
    is_selected = np.ones(size, bool)
    is_selected[products.rows[sort_key[products.rows] > sort_key[products.columns]]] = (
        False
    )
    return is_selected
