"""Solve small, dense normal equations that Spark aggregates per group or for a few slopes.

Raw squares of years and areas differ by many orders of magnitude, so the equations are scaled to
correlations first. Collinear features get the minimum-norm slopes in their original units.
"""

from __future__ import annotations

import numpy as np

from plumbline.functions.statistics import CONSTANT_TOLERANCE

#: A feature is linearly dependent if less than this fraction of its variance is left unexplained
#: by the other features.
RANK_TOLERANCE = 1e-11

# If all pivots exceed this, none is rounding noise and the slower pivoted Cholesky is skipped.
_MIN_INDEPENDENT_PIVOT = 1e-7

#: In a linear dependency between scaled features, weights below this are rounding noise.
DEPENDENCY_TOLERANCE = 1e-8


class NormalEquations:
    """Centred normal equations, with features split into linearly independent and dependent sets.

    Args:
        centred_gram: Gram matrix of the mean-centred features.
        uncentred_squares: Each feature's sum of squares before centring, used to distinguish
            constant features from low-variance ones.
    """

    def __init__(self, centred_gram: np.ndarray, uncentred_squares: np.ndarray) -> None:
        has_variance = np.diag(centred_gram) > CONSTANT_TOLERANCE * uncentred_squares
        self._scale = np.sqrt(np.where(has_variance, np.diag(centred_gram), 1.0))
        correlation = centred_gram * np.outer(
            has_variance / self._scale, has_variance / self._scale
        )

        is_independent = has_variance.copy()
        is_independent[has_variance] = find_independent_columns(
            correlation[np.ix_(has_variance, has_variance)]
        )
        self._basis = np.flatnonzero(is_independent)
        dependent = np.flatnonzero(~is_independent)
        self._core = correlation[np.ix_(self._basis, self._basis)]

        # Null space basis: each column is a combination of scaled features that is constant.
        self._dependencies = np.zeros((len(centred_gram), len(dependent)))
        if len(dependent):
            weights = np.linalg.solve(
                self._core, correlation[np.ix_(self._basis, dependent)]
            )
            self._dependencies[self._basis] = np.where(
                abs(weights) > DEPENDENCY_TOLERANCE, weights, 0
            )
            self._dependencies[dependent, np.arange(len(dependent))] = -1.0

    @property
    def rank(self) -> int:
        """The number of linearly independent features."""
        return len(self._basis)

    def solve(self, target_products: np.ndarray) -> np.ndarray:
        """Return minimum-norm least-squares slopes from centred feature-target cross-products."""
        scaled_slopes = np.zeros(len(self._scale))
        scaled_slopes[self._basis] = np.linalg.solve(
            self._core, (target_products / self._scale)[self._basis]
        )
        slopes = scaled_slopes / self._scale
        if self._dependencies.size:
            is_collinear = self._dependencies.any(axis=1)
            null_basis = (self._dependencies / self._scale[:, None])[is_collinear]
            null_basis /= np.linalg.norm(null_basis, axis=0)
            slopes[is_collinear] -= (
                null_basis
                @ np.linalg.lstsq(null_basis, slopes[is_collinear], rcond=None)[0]
            )
        return slopes


class LeastSquares:
    """A least-squares fit with an intercept, from the Gram matrix of ``[1, features, target]``."""

    def __init__(self, products: np.ndarray) -> None:
        n_rows, sums = products[0, 0], products[0, 1:]
        means = sums / n_rows
        centred_gram = products[1:, 1:] - np.outer(sums, means)

        self.equations = NormalEquations(
            centred_gram[:-1, :-1], np.diag(products)[1:-1]
        )
        self.slopes = self.equations.solve(centred_gram[:-1, -1])
        self.intercept = float(means[-1] - means[:-1] @ self.slopes)
        self.coefficients = np.append(self.intercept, self.slopes)


def find_independent_columns(products: np.ndarray) -> np.ndarray:
    """Return a mask of a maximal linearly independent set of columns, using pivoted Cholesky.

    ``products`` must be the Gram matrix of columns whose norms are at most 1.
    """
    size = len(products)
    if _is_well_conditioned(products):
        return np.ones(size, dtype=bool)

    is_selected = np.zeros(size, dtype=bool)
    residual_diag = products.diagonal().copy()
    factor = np.zeros((size, size))
    for step in range(size):
        pivot = np.argmax(np.where(is_selected, -np.inf, residual_diag))
        if residual_diag[pivot] <= RANK_TOLERANCE:
            break
        residual_row = products[pivot] - factor[:step, pivot] @ factor[:step]
        factor[step] = residual_row / np.sqrt(residual_diag[pivot])
        residual_diag -= factor[step] ** 2
        is_selected[pivot] = True
    return is_selected


def _is_well_conditioned(correlation: np.ndarray) -> bool:
    try:
        pivots = np.diag(np.linalg.cholesky(correlation)) ** 2
    except np.linalg.LinAlgError:
        return False
    return bool(np.all(pivots > _MIN_INDEPENDENT_PIVOT))
