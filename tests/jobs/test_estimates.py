"""Check that the approximate jobs stay within their error bounds."""

from __future__ import annotations

import math

import numpy as np

from plumbline.plans import profiling, relationships, residuals
from tests.support import brute_force


def assert_near_quantile(
    estimate, values, probability: float, rank_error: float, slack=0.0
):
    sorted_values, n = np.sort(values), len(values)
    low = sorted_values[max(math.floor((probability - rank_error) * n), 1) - 1]
    high = sorted_values[min(math.ceil((probability + rank_error) * n) + 1, n) - 1]
    assert low - slack <= estimate <= high + slack


def test_approx_medians(spark, market_dir, sales):
    estimates = profiling.approx_medians(spark, market_dir).collect()
    assert len(estimates) == 36
    for field, n_values, median in estimates:
        values = brute_force.to_numeric_array(sales[field])
        values = values[~np.isnan(values)]
        assert n_values == len(values)
        if n_values:
            assert_near_quantile(median, values, 0.5, 0.001)
        else:
            assert median is None


def test_approx_distinct_counts(spark, market_dir):
    sales_df = brute_force.read(market_dir, "home_sales").replace(
        [np.inf, -np.inf], np.nan
    )
    estimates = profiling.approx_distinct_counts(spark, market_dir).collect()
    assert sorted(row.column_name for row in estimates) == sorted(sales_df.columns)
    for column, n_present, estimate in estimates:
        exact = sales_df[column].nunique()
        assert n_present == sales_df[column].count()
        assert abs(estimate - exact) <= max(0.05 * exact, 2)
        assert (estimate == 0) == (n_present == 0)


def test_approx_box_stats(spark, market_dir, sales):
    fields = brute_force.read(market_dir, "codebook").query("kind == 'categorical'")[
        "field"
    ]
    groups = {
        (field, level): level_prices.to_numpy()
        for field in fields
        for level, level_prices in sales["sale_price"].groupby(
            brute_force.to_categorical_array(sales[field])
        )
    }
    boxes = relationships.approx_box_stats(spark, market_dir).collect()
    assert sorted(box[:2] for box in boxes) == sorted(groups)

    for field, level, n_rows, q1, q2, q3, n_outliers in boxes:
        prices = groups[field, level]
        iqr_margin = 1.5 * (q3 - q1)
        assert n_rows == len(prices)
        assert q1 <= q2 <= q3
        for probability, estimate in {0.25: q1, 0.5: q2, 0.75: q3}.items():
            assert_near_quantile(estimate, prices, probability, 0.005)
        assert (
            n_outliers
            == ((prices < q1 - iqr_margin) | (prices > q3 + iqr_margin)).sum()
        )


def test_approx_error_quantiles(spark, market_dir, sales, ladder):
    absolute_errors = {
        name: np.abs(sales["sale_price"] - brute_force.held_out(sales, spec))
        for name, spec in ladder.items()
    }
    estimates = residuals.approx_error_quantiles(spark, market_dir).collect()
    expected_keys = [(name, pct) for name in ladder for pct in (50, 80, 95)]
    assert sorted(row[:2] for row in estimates) == sorted(expected_keys)
    for model, pct, n_rows, half_width in estimates:
        assert n_rows == len(sales)
        assert_near_quantile(
            half_width, absolute_errors[model], pct / 100, 0.001, slack=1e-3
        )
