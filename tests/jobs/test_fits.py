"""Tests for the model fitting jobs against a brute-force least squares reference."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from plumbline.housing.candidates import CORE_FEATURES
from plumbline.plans import fits
from plumbline.sources.models import load_model
from plumbline.sources.versions import read_published
from tests.support import brute_force
from tests.support.brute_force import ReferenceModel, Spec, to_categorical_array
from tests.support.frames import assert_rows_equal


def test_ols_fit_uses_complete_rows_only(spark, market_dir, sales):
    complete_rows = sales.dropna(subset=list(CORE_FEATURES))
    coefficients = ReferenceModel(complete_rows, Spec(CORE_FEATURES)).coefficients()
    expected = [(*item, len(complete_rows)) for item in coefficients.items()]
    assert_rows_equal(fits.ols_fit(spark, market_dir), expected)


def test_ols_collinear_returns_minimum_norm_slopes(spark, market_dir, sales):
    complete_rows = sales.dropna(subset=list(fits.AREA_FIELDS))
    x = complete_rows[list(fits.AREA_FIELDS)].to_numpy(float)
    y = complete_rows["sale_price"].to_numpy()
    slopes, _, rank, _ = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)
    coefficients = [
        ("(intercept)", y.mean() - x.mean(axis=0) @ slopes),
        *zip(fits.AREA_FIELDS, slopes),
    ]

    assert rank == 6
    assert_rows_equal(
        fits.ols_collinear(spark, market_dir), [(*item, rank) for item in coefficients]
    )


def test_ladder_fit_matches_fitting_each_model_separately(
    spark, market_dir, sales, ladder
):
    expected = [
        (name, *item)
        for name, spec in ladder.items()
        for item in ReferenceModel(sales, spec).coefficients().items()
    ]
    assert_rows_equal(fits.ladder_fit(spark, market_dir), expected)


def test_neighborhood_models(spark, market_dir, sales, ladder):
    expected = []
    for neighborhood, group in sales.groupby(
        to_categorical_array(sales["neighborhood"])
    ):
        if len(group) >= 30:
            model = ReferenceModel(group, ladder["M2"])
            mae = np.abs(group["sale_price"] - model.predict(group)).mean()
            expected += [
                (neighborhood, *item, len(group), mae)
                for item in model.coefficients().items()
            ]
    assert_rows_equal(fits.neighborhood_models(spark, market_dir), expected)


def test_trimmed_refit(spark, market_dir, sales, ladder, tmp_path):
    history, outliers, remaining = [], [], sales
    for iteration in range(1, 6):
        model = ReferenceModel(remaining, ladder["M5"])
        residuals = remaining["sale_price"] - model.predict(remaining)
        q1, q3 = np.quantile(residuals, [0.25, 0.75])
        lower = q1 - 1.5 * (q3 - q1)
        upper = q3 + 1.5 * (q3 - q1)
        is_outlier = ~residuals.between(lower, upper)
        history.append(
            (
                iteration,
                len(remaining),
                lower,
                upper,
                is_outlier.sum(),
                residuals.abs().mean(),
            )
        )
        outliers += [(sale_id, iteration) for sale_id in remaining["id"][is_outlier]]
        remaining = remaining[~is_outlier]
        if not is_outlier.any():
            break

    assert_rows_equal(fits.trimmed_refit(spark, market_dir, str(tmp_path)), history)
    assert_rows_equal(read_published(spark, str(tmp_path), "set_aside"), outliers)
    saved_coefficients = dict(load_model(spark, str(tmp_path)).named_coefficients())
    assert saved_coefficients == pytest.approx(model.coefficients())


def test_location_effects_match_dummy_variable_regression(spark, market_dir, sales):
    predictors = ["overall_qual", "gr_liv_area"]
    complete_rows = sales.dropna(
        subset=[*predictors, "year_built", "yr_sold", "mo_sold"]
    )
    location_keys = [
        to_categorical_array(complete_rows["neighborhood"]),
        complete_rows["year_built"],
    ]
    month_dummies = pd.get_dummies(
        complete_rows.groupby(["yr_sold", "mo_sold"]).ngroup(), dtype=float
    )

    # Projecting onto the location dummies is equivalent to taking per-location means.
    columns = pd.concat(
        [complete_rows[["sale_price", *predictors]], month_dummies], axis=1
    )
    demeaned = (columns - columns.groupby(location_keys).transform("mean")).to_numpy()
    y, x = demeaned[:, 0], demeaned[:, 1:]
    fitted = complete_rows["sale_price"] - (
        y - x @ np.linalg.lstsq(x, y, rcond=1e-11)[0]
    )

    expected = zip(complete_rows["id"], complete_rows["sale_price"], fitted)
    assert_rows_equal(fits.location_effects(spark, market_dir), expected, abs_tol=1e-5)


def test_coefficient_stability(spark, market_dir, sales, ladder):
    fold_models = brute_force.fit_fold_models(sales, ladder["M5"]).values()
    coefficients = pd.DataFrame([model.coefficients() for model in fold_models])
    expected = [
        (name, *brute_force.compute_summary_stats(values))
        for name, values in coefficients.items()
    ]
    assert_rows_equal(fits.coefficient_stability(spark, market_dir), expected, rel=1e-6)


def test_coefficient_standard_errors(spark, market_dir, sales, full_fit):
    x = np.column_stack([np.ones(len(sales)), full_fit.design(sales)])
    residuals = sales["sale_price"].to_numpy() - full_fit.predict(sales)
    (n, k), scale = x.shape, np.linalg.norm(x, axis=0)
    pseudoinverse = np.linalg.pinv(x / scale) / scale[:, None]
    classical_se = np.sqrt(
        (pseudoinverse**2).sum(axis=1) * (residuals**2).sum() / (n - k)
    )
    robust_se = np.sqrt(pseudoinverse**2 @ residuals**2 * n / (n - k))

    coefficients = full_fit.coefficients()
    expected = zip(coefficients, coefficients.values(), classical_se, robust_se)
    assert_rows_equal(fits.coefficient_errors(spark, market_dir), expected, rel=1e-6)


def test_marginal_effects(spark, market_dir, sales, full_fit):
    coefficients = full_fit.coefficients()
    area = sales["gr_liv_area"]
    quality_effect = coefficients["overall_qual"] + coefficients["qual_x_area"] * area
    area_effect = (
        coefficients["gr_liv_area"]
        + 2 * coefficients["gr_liv_area_sq"] * area
        + coefficients["qual_x_area"] * sales["overall_qual"]
        + coefficients["premium_x_area"] * sales["premium_flag"]
    )
    expected = [
        (sale_id, *(None if np.isnan(effect) else effect for effect in effects))
        for sale_id, *effects in zip(sales["id"], quality_effect, area_effect)
    ]
    assert_rows_equal(fits.marginal_effects(spark, market_dir), expected, abs_tol=1e-6)


def test_collinearity_check_flags_collinear_pair_and_reports_other_vifs(
    spark, market_dir, sales, full_fit
):
    design = full_fit.design(sales)
    collinear_features = ["premium_flag", "neighborhood_Highquill"]
    expected = [(name, True, None) for name in collinear_features]
    for name in design.columns.difference(collinear_features):
        y = design[name].to_numpy()
        other_features = design.drop(columns=name).to_numpy()
        intercept, slopes, _ = brute_force.solve_least_norm(other_features, y)
        expected.append(
            (name, False, y.var() / np.var(y - intercept - other_features @ slopes))
        )
    assert_rows_equal(fits.collinearity_check(spark, market_dir), expected, rel=1e-6)


def test_influential_sales(spark, market_dir, sales, full_fit):
    design = full_fit.design(sales).to_numpy()
    basis, _ = np.linalg.qr(
        np.column_stack([np.ones(len(sales)), design - design.mean(axis=0)])
    )
    (n, k), leverages = basis.shape, (basis**2).sum(axis=1)
    residuals = sales["sale_price"] - full_fit.predict(sales)
    variance = (residuals**2).sum() / (n - k)

    expected = []
    for sale_id, residual, leverage in zip(sales["id"], residuals, leverages):
        if leverage > 1 - 1e-7:
            expected.append((sale_id, residual, leverage, None))
        elif (
            cooks_distance := (residual / (1 - leverage)) ** 2
            * leverage
            / (k * variance)
        ) > 4 / n:
            expected.append((sale_id, residual, leverage, cooks_distance))
    assert_rows_equal(
        fits.influential_sales(spark, market_dir), expected, rel=1e-4, abs_tol=1e-4
    )
