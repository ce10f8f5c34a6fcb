"""Tests for boundary cases in binning and box plots."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest

from plumbline.operators.boxplots import box_outliers, box_stats, rank_levels
from plumbline.operators.density import histogram, scatter_density
from plumbline.runtime import create_local_dataframe
from tests.support.frames import assert_rows_equal


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.0, 5.0, 10.0], [(0, 0.0, 5.0, 1), (1, 5.0, 10.0, 2)]),
        ([3.0, 3.0], [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)]),
        ([None, math.nan], []),
    ],
)
def test_histogram_edges(spark, values, expected):
    counts_df = histogram(
        create_local_dataframe(spark, zip(values), "x double"), "x", bins=2
    )
    assert_rows_equal(counts_df.drop("mean", "median"), expected)


@pytest.mark.parametrize(
    ("low", "high"), [(0.1, 0.7), (-1e308, 1e308), (1e17, 1e17 + 64)]
)
def test_bin_assignment_matches_exact_arithmetic(spark, low, high):
    span = Fraction(high) - Fraction(low)
    edges = [float(Fraction(low) + span * step / 50) for step in range(51)]
    values = edges + [
        math.nextafter(edge, bound) for edge in edges for bound in (low, high)
    ]
    expected = Counter(
        min(50 * (Fraction(x) - Fraction(low)) // span, 49) for x in values
    )

    df = create_local_dataframe(
        spark, [(x, 1e17, None) for x in values], "x double, y double, z double"
    )
    counts_df = scatter_density(df, {"flat": ("x", "y"), "no points": ("x", "z")})
    assert_rows_equal(
        counts_df, [("flat", x_bin, 25, n_rows) for x_bin, n_rows in expected.items()]
    )


@pytest.fixture
def prices(spark):
    groups = {
        "usual": [1, 2, 3, 4, 100],
        "clamped": [1, 2, 3, 100],
        None: [-1, 2, 3, 4, 7],
    }
    rows = [(key, level, y) for level, ys in groups.items() for key, y in enumerate(ys)]
    return create_local_dataframe(spark, rows, "id int, kind string, y int")


def test_whiskers_end_between_quartiles_and_iqr_fences(prices):
    assert_rows_equal(
        box_stats(prices, ["kind"], "y"),
        [
            ("kind", "usual", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1),
            ("kind", "clamped", 4, 1.75, 2.5, 27.25, 1.0, 27.25, 1),
            ("kind", "Missing", 5, 2.0, 3.0, 4.0, -1.0, 7.0, 0),
        ],
    )


def test_value_on_iqr_fence_is_not_an_outlier(prices):
    expected = [
        ("kind", 4, "usual", 100.0, "high"),
        ("kind", 3, "clamped", 100.0, "high"),
    ]
    assert_rows_equal(box_outliers(prices, ["kind"], "y", "id"), expected)


def test_rank_levels_breaks_median_ties_by_level_name(prices):
    ranked_df = rank_levels(prices, ["kind"], "y").select("level_name", "rank")
    assert_rows_equal(ranked_df, [("clamped", 1), ("Missing", 2), ("usual", 3)])
