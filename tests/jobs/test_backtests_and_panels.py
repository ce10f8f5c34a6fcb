"""Check equal-size folds, monthly backtests, price breakdowns and chart panels against pandas."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from plumbline.housing.candidates import SAMPLE_HOUSE
from plumbline.housing.charts import TREND_FEATURES
from plumbline.plans import pricing, study, validation
from plumbline.sources.versions import read_published
from tests.support import brute_force
from tests.support.brute_force import ReferenceModel, Spec
from tests.support.frames import assert_rows_equal, get_physical_plan


def test_equal_folds_are_assigned_in_hash_order(spark, market_dir, sales, ladder):
    expected = []
    for n_folds, seed in [(5, 42), (10, 7)]:
        digests = [
            hashlib.md5(f"{seed}:{key}".encode()).hexdigest() for key in sales["id"]
        ]
        sizes = [len(fold) for fold in np.array_split(digests, n_folds)]
        sales_with_folds = sales.iloc[np.argsort(digests)].assign(
            fold=np.repeat(range(n_folds), sizes)
        )
        leaderboard = brute_force.leaderboard(sales_with_folds, ladder)
        for index, (name, scores) in enumerate(leaderboard.scores.items()):
            flags = (name == leaderboard.best, name == leaderboard.selected)
            expected.append(
                (n_folds, seed, name, index, min(sizes), max(sizes), *scores, *flags)
            )
    assert_rows_equal(validation.equal_fold_selection(spark, market_dir), expected)


def test_monthly_backtest_trains_only_on_earlier_months(
    spark, market_dir, sales, ladder
):
    dated_sales = sales[sales["yr_sold"].notna() & sales["mo_sold"].between(1, 12)]
    expected = []
    for (year, month), test_df in dated_sales.groupby(["yr_sold", "mo_sold"]):
        train_df = dated_sales[
            100 * dated_sales["yr_sold"] + dated_sales["mo_sold"] < 100 * year + month
        ]
        if len(train_df) < 200:
            continue
        predictions = {
            name: ReferenceModel(train_df, spec).predict(test_df)
            for name, spec in ladder.items()
        }
        prices = test_df["sale_price"]
        errors = {
            name: brute_force.compute_error_metrics(prices, predicted, 0)[:2]
            for name, predicted in predictions.items()
        }
        errors["M0"] = (
            brute_force.compute_error_metrics(
                prices, ReferenceModel(train_df, Spec()).predict(test_df), 0
            ).mae,
            brute_force.compute_error_metrics(
                prices, train_df["sale_price"].mean(), 0
            ).rmse,
        )
        expected += [
            (
                int(year),
                int(month),
                name,
                len(train_df),
                len(test_df),
                mae,
                rmse,
                mae < errors["M0"][0],
            )
            for name, (mae, rmse) in errors.items()
        ]
    assert len(expected) > 70
    assert_rows_equal(validation.monthly_backtest(spark, market_dir), expected)


def test_effects_average_both_swaps_and_sum_to_price_difference(
    spark, market_dir, final_fit
):
    listings = brute_force.read(market_dir, "listings")
    baseline = pd.DataFrame([SAMPLE_HOUSE] * len(listings))

    def predict_prices(houses: pd.DataFrame) -> np.ndarray:
        return final_fit.predict(brute_force.with_terms(houses))

    expected = []
    listing_prices = predict_prices(listings)
    baseline_prices = predict_prices(baseline)
    for field in SAMPLE_HOUSE:
        forward_effect = (
            predict_prices(baseline.assign(**{field: listings[field]}))
            - baseline_prices
        )
        backward_effect = listing_prices - predict_prices(
            listings.assign(**{field: baseline[field]})
        )
        expected += zip(
            listings["listing_id"],
            [field] * len(listing_prices),
            (forward_effect + backward_effect) / 2,
            listing_prices,
            baseline_prices,
        )

    breakdown_df = pricing.price_breakdown(spark, market_dir)
    assert "Exchange" not in get_physical_plan(breakdown_df)
    assert_rows_equal(breakdown_df, expected, abs_tol=1e-3)
    totals_df = breakdown_df.groupBy("listing_id").sum("effect")
    assert_rows_equal(
        totals_df,
        zip(listings["listing_id"], listing_prices - baseline_prices),
        abs_tol=1e-3,
    )


def expected_numeric_panel(sales: pd.DataFrame, chart: int, field: str) -> tuple:
    pairs = sales.dropna(subset=field)
    x = pairs[field].to_numpy(float)
    y = pairs["sale_price"].to_numpy(float)
    (slope, intercept), r = np.polyfit(x, y / 1000, 1), np.corrcoef(x, y)[0, 1]
    sign = "-" if intercept < 0 else "+"
    label = f"y = {slope:.1f}x {sign} {abs(intercept):.0f}\nR2 = {r * r:.3f}"
    if chart == 8:
        label = f"r = {r:.2f}  |  slope = {slope:.2f}"
    bins = [np.minimum(50 * (axis - axis.min()) // np.ptp(axis), 49) for axis in (x, y)]
    endpoints = intercept + slope * np.array([x.min(), x.max()])
    return 0, field, label, len(x), len(set(zip(*bins))), *endpoints, None


def expected_box_stats(sales: pd.DataFrame, field: str) -> list[tuple]:
    boxes = []
    for level, prices in sales["sale_price"].groupby(
        brute_force.to_categorical_array(sales[field])
    ):
        q1, median, q3 = prices.quantile([0.25, 0.5, 0.75])
        inliers = prices[prices.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        stats = np.array([min([q1, *inliers]), max([q3, *inliers]), median]) / 1000
        boxes.append(
            (
                median,
                level.encode(),
                level,
                len(prices),
                len(prices) - len(inliers),
                *stats,
            )
        )
    return [(rank, field, *box[2:]) for rank, box in enumerate(sorted(boxes), start=1)]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_feature_panels_are_summarized_from_stored_tables(
    spark, market_dir, sales, ladder, tmp_path, file_format
):
    numeric, categorical, _ = ladder["M3"]
    expected = [
        (chart, panel, *expected_numeric_panel(sales, chart, field))
        for chart, fields in [(8, TREND_FEATURES), (10, numeric)]
        for panel, field in enumerate(fields, start=1)
    ]
    for panel, field in enumerate(categorical, start=len(numeric) + 1):
        expected += [(10, panel, *box) for box in expected_box_stats(sales, field)]

    assert_rows_equal(
        study.feature_panels(spark, market_dir, str(tmp_path), file_format), expected
    )
    if file_format == "parquet":
        assert read_published(spark, str(tmp_path), "trends").count() == 12 * 300
