"""Fit one model from the exact cross-products of a layout.

The fit runs in double precision and is accepted if every numeric term is clearly independent.
Otherwise it is repeated in decimal arithmetic. This distinguishes true collinearity from a field
and its square being dominated by one extreme outlier, and gives accurate coefficients either way.
"""

from __future__ import annotations

from decimal import Context, localcontext
from functools import cache, cached_property, lru_cache
from typing import NamedTuple

import numpy as np

from plumbline.operators.exact_products import Products
from plumbline.operators.sparse import SparseMatrix, decimals
from plumbline.regression.elimination import (
    LevelEquations,
    Orthogonalization,
    orthogonalize,
    solve_min_norm_weights,
)
from plumbline.regression.encoding import Encoder
from plumbline.regression.layout import Layout
from plumbline.regression.model import LinearModel

DECIMAL_CONTEXT = Context(prec=60)

#: A term is collinear if less than this fraction of its sum of squares is unexplained by the other
#: terms. The error from rounding its values to doubles is nearly this large.
COLLINEARITY_TOLERANCE = 1e-30

# Double precision is accurate to about nine digits as long as each term retains these fractions
# of its variance and its uncentred sum of squares, respectively.
_MIN_SAFE_VARIANCE = 1e-6
_MIN_SAFE_SUM_SQUARES = 1e9 * float(np.finfo(np.longdouble).eps)

# Each iterative refinement step adds about 12 digits of accuracy to the level effects.
_REFINEMENT_STEPS = 3

# A weight in a linear dependency is treated as noise if it is below _EXACT_NOISE, or below
# _ROUNDED_NOISE times the residual norm.
_EXACT_NOISE, _ROUNDED_NOISE = 1e-22, 1e4

# A sum is treated as 0 if it is below this fraction of the total magnitude of its terms.
_CANCELLATION_TOLERANCE = 1e-11

#: The (term, field) key of a feature block: a numeric term, a field's dummies or their interaction.
_ColumnBlockKey = tuple[str | None, str | None]


class NoTrainingRowsError(ValueError):
    """Raised when a model cannot be fitted because no training row has a finite target."""


class GramInverse(NamedTuple):
    """The inverse of a design's Gram matrix, as ``diag(diagonal) + factor @ factor.T``."""

    diagonal: np.ndarray
    factor: np.ndarray


class Moments:
    """Cross-products of a training set's *working columns*, shared by all fits on that set.

    Each working column is indexed by a group indicator or value column in the layout. Values are
    imputed and centred within their groups, and every column is scaled by a power of two to
    approximately unit norm.

    Attributes:
        recipe: The linear transform from layout columns to working columns.
        counts: For each column, the number of rows in its group.
        is_zero: For each imputed column, whether it is 0 in every row.
        spreads: For each imputed column, its sum of squares about its mean over all rows.
        with_terms: The cross-products of all working columns with the ungrouped ones.
    """

    def __init__(
        self, layout: Layout, sums: Products, medians: dict[str, float]
    ) -> None:
        self.layout, self._sums = layout, sums
        gram = sums.rounded()
        indices = np.arange(layout.width)
        totals = gram.where(gram.columns == layout.heads[gram.rows]).row_sums()
        sum_squares = gram.diagonal()
        self.counts = totals[layout.heads].astype(np.int64)

        value_cols = np.flatnonzero((indices - layout.heads) % 2)
        fill_values = np.zeros_like(totals)
        for field, terms in layout.terms.items():
            for term in terms:
                fill_values[layout.columns(term, field)] = medians.get(term, 0.0)
        sum_squares[value_cols] += fill_values[value_cols] ** 2 * totals[value_cols + 1]
        totals[value_cols] += fill_values[value_cols] * totals[value_cols + 1]
        self.is_zero = sum_squares == 0
        self.spreads = sum_squares - totals**2 / max(self.n_rows, 1)
        means = totals / np.maximum(self.counts, 1)
        scales = np.ldexp(1.0, -np.frexp(np.sqrt(sum_squares))[1].clip(-1000, 1000))
        self.recipe = SparseMatrix.of(
            gram.shape,
            (
                value_cols + 1,
                value_cols,
                (fill_values * scales)[value_cols].astype(float),
            ),
            (
                layout.heads[value_cols],
                value_cols,
                -(means * scales)[value_cols].astype(float),
            ),
            *(
                (cols, cols, scales[cols])
                for cols in (np.unique(layout.heads), value_cols)
            ),
        )

        products = self.recipe.T @ gram @ self.recipe
        products = products.with_values(products.values.astype(float))
        n_shared = 1 + 2 * len(layout.terms[None])
        self.with_terms = products.take(columns=indices[:n_shared]).dense()
        is_level = (indices == 0) | (indices >= n_shared)
        self._of_levels = products.where(
            is_level[products.rows] & is_level[products.columns]
        )
        self.levels, self.occupied = lru_cache(maxsize=4)(self._levels), cache(
            self.occupied
        )

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return int(self.counts[0])

    def occupied(self, block: _ColumnBlockKey) -> np.ndarray:
        """Return a block's column indices for the levels present in the training data."""
        columns = self.layout.columns(*block)
        return columns[self.counts[columns] > 0]

    def precise_products(
        self, columns: np.ndarray, sums: Products | None = None
    ) -> SparseMatrix:
        """Compute decimal cross-products of the given working columns, from ``sums`` if given."""
        transform = self.recipe.take(columns=columns)
        transform = transform.with_values(decimals(transform.values))
        return (
            transform.T
            @ (self._precise if sums is None else sums.precise())
            @ transform
        )

    @cached_property
    def _precise(self) -> SparseMatrix:
        return self._sums.precise()

    def _levels(
        self, blocks: tuple[_ColumnBlockKey, ...]
    ) -> tuple[np.ndarray, LevelEquations]:
        """Return the working columns and normal equations for the intercept and ``blocks``.

        Each block drops its most frequent level rather than its first. If the first has one row in
        a billion, the other dummies are collinear with the intercept at double precision.
        """
        retained_cols = (
            np.delete(cols, self.counts[cols].argmax())
            for cols in map(self.occupied, blocks)
        )
        columns = np.concatenate([[0], *retained_cols])

        # Entries are sorted by row, so a binary search avoids scanning those of other fields.
        row_ranges = {
            (0, 1),
            *((cols[0], cols[-1] + 1) for cols in map(self.occupied, blocks)),
        }
        in_range = np.zeros(len(self._of_levels.rows), bool)
        for start, end in self._of_levels.rows.searchsorted(list(row_ranges)).tolist():
            in_range[start:end] = True
        products = self._of_levels.where(np.flatnonzero(in_range))
        return columns, LevelEquations(products.take(columns=columns).take(columns))


class Design:
    """One model's least-squares problem, solved in working columns that span its features.

    Attributes:
        columns: The working column indices, in order: intercept, levels, then numeric terms.
        squared_error: The residual sum of squares on the training data.
    """

    def __init__(self, moments: Moments, encoder: Encoder, target: str) -> None:
        if not moments.n_rows:
            raise NoTrainingRowsError(f"No training row has a finite {target}.")
        self.moments = moments
        self.encoder = encoder
        self._target = target

        self._runs = encoder.blocks()
        level_cols, self._equations = moments.levels(
            tuple(block for block in self._runs if block[1])
        )
        names = [*(term for term, field in self._runs if field is None), target]
        dense_cols = np.concatenate([moments.layout.columns(name) for name in names])
        self._with_target = np.concatenate([level_cols, dense_cols])
        self.columns = self._with_target[:-1]

        effects, self._terms = self._solve_in_doubles(level_cols, dense_cols)
        with localcontext(DECIMAL_CONTEXT):
            if effects is None:
                effects, self._terms = self._solve_in_decimals(len(level_cols))
            term_weights = self._terms.combinations
            self._combinations = np.vstack(
                [-effects @ term_weights, term_weights]
            ).astype(float)

        # The orthogonalized target is the residual, so its other weights are negated coefficients.
        residual = np.zeros(moments.layout.width)
        residual[self._with_target] = self._combinations[:, -1]
        weights = moments.recipe @ residual
        self._fit = -weights / weights[dense_cols[-1]]
        self.squared_error = float(
            self._terms.squares[-1] / weights[dense_cols[-1]] ** 2
        )

    @property
    def rank(self) -> int:
        """The number of linearly independent features."""
        return self._equations.rank + int(self._terms.is_pivot.sum()) - 1

    def model(self) -> LinearModel:
        """Return the fitted model in its original feature space, with minimum-norm slopes."""
        coefficients = self._rebase @ self._fit
        if self.rank < len(self.columns) - 1:
            null_basis = self.free_directions()
            slopes = np.arange(1, len(coefficients))
            coefficients += null_basis @ solve_min_norm_weights(
                coefficients[1:], null_basis.take(slopes)
            )
        intercept, *slopes = (coefficients + 0.0).tolist()
        return LinearModel(
            self.encoder,
            self._target,
            tuple(slopes),
            intercept,
            self.moments.n_rows,
            self.rank,
        )

    @cached_property
    def to_features(self) -> SparseMatrix:
        """The transform from working column weights to the intercept and feature slopes."""
        return self._rebase @ self.moments.recipe.take(columns=self.columns)

    @cached_property
    def dependencies(self) -> SparseMatrix:
        """A basis for the null space of the working columns on the training data."""
        level_basis = self._equations.dependencies()
        collinear = np.flatnonzero(~self._terms.is_pivot[:-1])
        weights = self._combinations[:-1, collinear]
        tolerance = np.maximum(
            _EXACT_NOISE, _ROUNDED_NOISE * np.sqrt(self._terms.squares[collinear])
        )
        rows, columns = np.nonzero(np.abs(weights) > tolerance)
        return SparseMatrix.of(
            (len(self.columns), level_basis.shape[1] + len(collinear)),
            (level_basis.rows, level_basis.columns, level_basis.values),
            (rows, level_basis.shape[1] + columns, weights[rows, columns]),
        )

    def free_directions(self) -> SparseMatrix:
        """Return a null space basis: intercept and slope changes that leave the fit unchanged."""
        basis = self.to_features @ self.dependencies
        abs_transform = self.to_features.with_values(np.abs(self.to_features.values))
        magnitudes = abs_transform @ self.dependencies.with_values(
            np.abs(self.dependencies.values)
        )
        return basis.where(
            np.abs(basis.values) > _CANCELLATION_TOLERANCE * magnitudes.values
        )

    def feature_spreads(self) -> np.ndarray:
        """Return each feature's centred sum of squares, preceded by 0 for the intercept."""
        feature_cols = [
            self.moments.occupied(block)[block[1] is not None :] for block in self._runs
        ]
        return self.moments.spreads[np.concatenate([[0], *feature_cols])].astype(float)

    def inverse(self) -> GramInverse:
        """Return the inverse Gram matrix of the working columns, excluding dependent columns."""
        diagonal, level_factor = self._equations.inverse()
        pivots = self._terms.is_pivot
        n_terms = len(self.columns) - len(diagonal)
        term_factor = self._combinations[:-1, pivots] / np.sqrt(
            self._terms.squares[pivots]
        )
        factor = np.hstack([np.pad(level_factor, ((0, n_terms), (0, 0))), term_factor])
        return GramInverse(np.pad(diagonal, (0, n_terms)), factor)

    @cached_property
    def _rebase(self) -> SparseMatrix:
        """The transform from layout weights to coefficients, with the first level as reference."""
        entries = [(0, 0, 1.0)]
        term_indices = {None: 0}
        size = 1
        for term, field in self._runs:
            columns = self.moments.occupied((term, field))
            if field is None:
                term_indices[term] = size
            else:
                ref_col, columns = columns[0], columns[1:]
                entries += [
                    (term_indices[term], ref_col, 1.0),
                    (size + np.arange(len(columns)), ref_col, -1.0),
                ]
            entries.append((size + np.arange(len(columns)), columns, 1.0))
            size += len(columns)
        return SparseMatrix.of((size, self.moments.layout.width), *entries)

    def _solve_in_doubles(
        self, level_cols: np.ndarray, dense_cols: np.ndarray
    ) -> tuple[np.ndarray | None, Orthogonalization]:
        """Solve for the level effects on the dense columns and orthogonalize the residuals.

        The returned effects are ``None`` if double precision is insufficient.
        """
        cross_products, products = (
            self.moments.with_terms[cols][:, dense_cols]
            for cols in (level_cols, dense_cols)
        )
        effects = self._equations.solve(cross_products)
        schur_complement = products - cross_products.T @ effects
        thresholds = _MIN_SAFE_VARIANCE * products.diagonal() + _MIN_SAFE_SUM_SQUARES
        terms = orthogonalize(schur_complement, thresholds)
        is_pivot_or_zero = terms.is_pivot | self.moments.is_zero[dense_cols]
        is_accurate = (
            is_pivot_or_zero[:-1].all() and schur_complement[-1, -1] > thresholds[-1]
        )
        return effects if is_accurate else None, terms

    def _solve_in_decimals(self, n_levels: int) -> tuple[np.ndarray, Orthogonalization]:
        """Solve as in :meth:`_solve_in_doubles`, with iterative refinement on decimal residuals."""
        products = self.moments.precise_products(self._with_target)
        level_cols = np.arange(n_levels)
        dense_cols = np.arange(n_levels, products.shape[0])
        level_gram = products.take(level_cols, level_cols)
        cross_products = products.take(level_cols, dense_cols).dense()

        effects = decimals(self._equations.solve(cross_products.astype(float)))
        for _ in range(_REFINEMENT_STEPS):
            effects += decimals(
                self._equations.solve(
                    (cross_products - level_gram @ effects).astype(float)
                )
            )
        schur_complement = (
            products.take(dense_cols, dense_cols).dense() - cross_products.T @ effects
        )
        return effects, orthogonalize(
            schur_complement, np.full(len(dense_cols), COLLINEARITY_TOLERANCE)
        )
