"""Tests for model fitting with high-cardinality categoricals and thousands of folds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plumbline.plans import features, pricing, validation
from plumbline.regression import inference, stepwise
from plumbline.regression.fitting import fit_model
from plumbline.regression.spec import CategoricalInteraction, ModelSpec
from plumbline.regression.validation import cross_validate
from tests.support import brute_force
from tests.support.brute_force import ReferenceModel, Spec
from tests.support.frames import assert_rows_equal, get_physical_plan
from tests.support.made_up_market import generate_sales, write_market_tables


class WithinFit:
    """Fixed-effects (within) estimator that absorbs one high-cardinality column by demeaning.

    The remaining design columns must be linearly independent.
    """

    def __init__(self, df: pd.DataFrame, spec: Spec, absorbed_col: str) -> None:
        self._wide = absorbed_col
        self._narrow = ReferenceModel(df, spec.without(absorbed_col))
        columns = self._narrow.design(df).assign(target=df["sale_price"])
        by_level = columns.groupby(brute_force.to_categorical_array(df[absorbed_col]))
        demeaned = (columns - by_level.transform("mean")).to_numpy()
        _, self._slopes, rank = brute_force.solve_least_norm(
            demeaned[:, :-1], demeaned[:, -1]
        )
        assert rank == len(self._slopes)
        self._effects = by_level.mean() @ np.append(-self._slopes, 1)

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        effects = self._effects.reindex(
            brute_force.to_categorical_array(df[self._wide])
        )
        intercepts = effects.fillna(self._effects.iloc[0]).to_numpy()
        return intercepts + self._narrow.design(df).to_numpy() @ self._slopes


def within_cv_mae(df: pd.DataFrame, spec: Spec, absorbed_col: str) -> float:
    fold_errors = [
        (
            holdout["sale_price"]
            - WithinFit(df[df["fold"] != fold], spec, absorbed_col).predict(holdout)
        ).abs()
        for fold, holdout in df.groupby("fold")
    ]
    return float(np.mean([abs_errors.mean() for abs_errors in fold_errors]))


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    """Write a dataset of 14,000 sales in about 11,000 neighborhoods and return its directory."""
    rng = np.random.default_rng(2)
    houses = generate_sales(rng, 1512)[12:]
    neighborhoods = [*range(11_000), *rng.integers(0, 1000, 3000)]
    sales = [
        houses[i % 1500]
        | {"id": i, "neighborhood": f"n{neighborhood}" if i % 50 else "Highquill"}
        for i, neighborhood in enumerate(neighborhoods)
    ]
    return write_market_tables(tmp_path_factory.mktemp("wide"), sales)


@pytest.fixture(scope="module")
def wide_sales(wide_dir) -> pd.DataFrame:
    return brute_force.prepare_priced_sales(brute_force.read(wide_dir, "home_sales"))


def test_model_selection_handles_high_cardinality_neighborhoods(
    spark, wide_dir, wide_sales
):
    maes = dict(
        validation.model_selection(spark, wide_dir).select("model", "cv_mae").collect()
    )
    for name in ("M3", "M5"):
        expected = within_cv_mae(
            wide_sales, brute_force.ladder(wide_dir)[name], "neighborhood"
        )
        assert maes[name] == pytest.approx(expected, rel=1e-8)


def test_predict_listings_uses_broadcast_join_for_levels(spark, wide_dir, wide_sales):
    listings = brute_force.with_terms(brute_force.read(wide_dir, "listings"))
    model = WithinFit(wide_sales, brute_force.ladder(wide_dir)["M5"], "neighborhood")
    predictions = pricing.predict_listings(spark, wide_dir)
    assert "BroadcastHashJoin" in get_physical_plan(
        predictions
    ) and "n10001" not in get_physical_plan(predictions)
    assert_rows_equal(predictions, zip(listings["listing_id"], model.predict(listings)))


def test_feature_catalog_indexes_every_non_reference_level(spark, wide_dir, wide_sales):
    catalog = features.feature_catalog(spark, wide_dir).where("model = 'M3'")
    levels = sorted(set(wide_sales["neighborhood"]))[1:]
    level_slots = catalog.where("term = 'neighborhood'").select("slot", "level_name")
    assert_rows_equal(level_slots, enumerate(levels, start=8))


def test_forward_selection_selects_high_cardinality_candidate(spark):
    rng = np.random.default_rng(3)
    street = rng.integers(0, 4200, 20_000)
    area = rng.normal(size=20_000)
    price = 100 * np.sin(street) + 20 * area + rng.normal(size=20_000)
    pdf = pd.DataFrame(
        {"street": street.astype(str), "area": area, "sale_price": price}
    )
    pdf = pdf.assign(fold=pdf.index % 5, noise=rng.normal(size=20_000))

    df = spark.createDataFrame(pdf)
    candidates = ModelSpec("pool", ["area", "noise"], ["street"])
    steps = stepwise.forward_selection(df, candidates, "sale_price", F.col("fold"))
    assert [step.term for step in steps] == [None, "street", "area"]
    assert steps[-1].mae == pytest.approx(
        within_cv_mae(pdf, Spec(["area"]), "street"), rel=1e-9
    )


def test_cross_validate_handles_thousands_of_folds(spark):
    rng = np.random.default_rng(4)
    x = np.where(rng.random(4200) < 0.1, np.nan, rng.normal(size=4200))
    folds = range(2100)
    y = np.nan_to_num(x) + rng.normal(size=4200)
    fold_ids = np.tile(folds, 2)

    maes = []
    for fold in folds:
        is_train = fold_ids != fold
        imputed = np.nan_to_num(x, nan=np.nanmedian(x[is_train]))
        coefficients = np.polyfit(imputed[is_train], y[is_train], 1)
        maes.append(np.abs(y - np.polyval(coefficients, imputed))[~is_train].mean())
    df = spark.createDataFrame(pd.DataFrame({"x": x, "y": y, "fold": fold_ids}))
    (score,) = cross_validate(df, [ModelSpec("m", ["x"])], "y", F.col("fold"))
    assert [fold.mae for fold in score.folds] == pytest.approx(maes, rel=1e-9)


def test_high_cardinality_columns_and_interaction_yield_minimum_norm_solution(spark):
    rng = np.random.default_rng(5)
    levels = {name: rng.integers(0, 150, 320).astype(str) for name in ("a", "b")}
    pdf = pd.DataFrame(
        {**levels, "x": rng.integers(0, 9, 320), "y": rng.normal(size=320)}
    )
    expected = ReferenceModel(pdf, Spec(["x"], ["a", "b"], [("b", "x")]), "y")

    spec = ModelSpec("m", ["x"], ["a", "b"], [CategoricalInteraction("b", "x")])
    model = fit_model(spark.createDataFrame(pdf), spec, "y")
    assert model.rank == expected.rank
    assert dict(model.named_coefficients()) == pytest.approx(
        expected.coefficients(), abs=1e-7
    )


def test_standard_errors_and_leverages_with_absorbed_levels(spark):
    rng = np.random.default_rng(6)
    levels = {"a": np.arange(900) % 300, "b": rng.geometric(0.3, 900).clip(max=9)}
    pdf = (
        pd.DataFrame(levels).astype(str).assign(x=rng.normal(size=900), key=range(900))
    )
    pdf["y"] = pdf["x"] * rng.normal(size=900)

    design = np.column_stack(
        [np.ones(900), ReferenceModel(pdf, Spec(["x"], ["a", "b"]), "y").design(pdf)]
    )
    pseudoinverse = np.linalg.pinv(design)
    residuals = (pdf["y"] - design @ (pseudoinverse @ pdf["y"])).to_numpy()
    residual_dof = 900 - design.shape[1]
    classical_se = np.sqrt(
        (pseudoinverse**2).sum(axis=1) * (residuals**2).sum() / residual_dof
    )
    robust_se = np.sqrt(pseudoinverse**2 @ residuals**2 * 900 / residual_dof)

    df = spark.createDataFrame(pdf)
    spec = ModelSpec("m", ["x"], ["a", "b"])
    standard_errors = inference.compute_standard_errors(df, spec, "y").toPandas()
    assert list(standard_errors["std_error"]) == pytest.approx(classical_se, rel=1e-8)
    assert list(standard_errors["robust_error"]) == pytest.approx(robust_se, rel=1e-8)
    leverages = inference.compute_influence(df, spec, "y", "key").select(
        "key", "leverage"
    )
    assert_rows_equal(leverages, enumerate((design * pseudoinverse.T).sum(axis=1)))
