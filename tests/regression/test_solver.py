"""Tests that the solver finds the rank and minimum-norm solution regardless of feature scale."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.regression.solver import LeastSquares


def solve(x: np.ndarray, y: np.ndarray) -> LeastSquares:
    augmented = np.column_stack([np.ones(len(y)), x, y])
    return LeastSquares(augmented.T @ augmented)


def test_collinear_features_get_coefficients_proportional_to_scale():
    a = np.arange(1.0, 6.0)
    fit = solve(np.column_stack([a, 2 * a]), 5 * a + 1)
    assert [fit.intercept, *fit.slopes] == pytest.approx([1, 1, 2])
    assert fit.equations.rank == 1


@given(st.integers(0, 10**6), st.integers(1, 25), st.integers(1, 8), st.integers(0, 6))
def test_solution_matches_pseudoinverse(seed, n_rows, n_features, n_dependent):
    rng = np.random.default_rng(seed)
    base_features = rng.integers(-9, 10, (n_rows, n_features))
    x = np.hstack(
        [base_features, base_features @ rng.integers(-2, 3, (n_features, n_dependent))]
    ).astype(float)
    y = rng.normal(size=n_rows)

    slopes, _, rank, _ = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)
    fit = solve(x, y)
    assert fit.equations.rank == rank
    assert fit.slopes == pytest.approx(slopes, rel=1e-6, abs=1e-8)


def test_collinear_large_scale_features_do_not_affect_small_scale_features():
    rng = np.random.default_rng(0)
    large_feature = rng.normal(0, 1e10, 300)
    dummy = rng.random(300) < 0.02
    x = np.column_stack([large_feature, 3 * large_feature, dummy, np.full(300, 0.1)])
    fit = solve(x, 1e-5 * large_feature + 4e4 * dummy)

    assert fit.slopes == pytest.approx([1e-6, 3e-6, 4e4, 0], rel=1e-9)
    assert fit.equations.rank == 2
