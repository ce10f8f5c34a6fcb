"""Tests for correlations and simple OLS on constant, null and large-offset columns."""

from __future__ import annotations

import numpy as np

from plumbline.functions.terms import linear_term
from plumbline.operators.correlation import (
    pairwise_correlations,
    simple_ols,
    trend_line,
)
from plumbline.runtime import create_local_dataframe
from tests.support.frames import assert_rows_equal

ROWS = [(1, 7, None, 1, 3.0), (2, 7, None, 2, 3.0), (4, 7, None, None, 9.0)]
COLUMNS = "x int, constant int, empty int, flat int, y double"


def test_simple_ols_returns_null_for_undefined_statistics(spark):
    df = create_local_dataframe(spark, ROWS, COLUMNS)
    slope, intercept = np.polyfit([1, 2, 4], [3, 3, 9], 1)
    r = np.corrcoef([1, 2, 4], [3, 3, 9])[0, 1]
    assert_rows_equal(
        simple_ols(df, df.columns[:-1], "y").drop("x_low", "x_high"),
        [
            ("x", 3, slope, intercept, r, r * r),
            ("constant", 3, None, None, None, None),
            ("empty", 0, None, None, None, None),
            ("flat", 2, 0.0, 3.0, None, None),
        ],
    )


def test_trend_line_includes_endpoints_and_skips_constant_features(spark):
    ols_df = simple_ols(
        create_local_dataframe(spark, ROWS, COLUMNS), ["flat", "constant"], "y"
    )
    expected = [("flat", 0, 1.0, 3.0), ("flat", 1, 1.5, 3.0), ("flat", 2, 2.0, 3.0)]
    assert_rows_equal(trend_line(ols_df, points=3), expected)


def test_correlations_use_pairwise_complete_rows(spark):
    df = create_local_dataframe(spark, ROWS, COLUMNS)
    assert_rows_equal(
        pairwise_correlations(
            df, [linear_term(name) for name in ("x", "flat", "y", "empty")]
        ),
        [
            ("x", "flat", 2, 1.0),
            ("x", "y", 3, np.corrcoef([1, 2, 4], [3, 3, 9])[0, 1]),
            ("flat", "y", 2, None),
            *((name, "empty", 0, None) for name in ("x", "flat", "y")),
        ],
    )


def test_correlation_is_numerically_stable_with_large_offset(spark):
    a, b = np.random.default_rng(3).integers(0, 100, (2, 200))
    df = create_local_dataframe(
        spark, zip((a + 10**12).tolist(), (a + b).tolist()), "a bigint, b bigint"
    )
    expected = [("a", "b", 200, np.corrcoef(a, a + b)[0, 1])]
    assert_rows_equal(
        pairwise_correlations(df, [linear_term("a"), linear_term("b")]),
        expected,
        rel=1e-12,
    )
