"""Tests for the feature selection jobs against cross-validating each candidate from scratch."""

from __future__ import annotations

from plumbline.plans import term_search
from tests.support import brute_force
from tests.support.brute_force import Spec, cv_mae
from tests.support.frames import assert_rows_equal


def test_single_predictor_screen(spark, market_dir, sales):
    univariate_specs = brute_force.listing_fields(market_dir)
    result = term_search.single_predictor_screen(spark, market_dir)
    expected = [
        (field, cv_mae(sales, spec)) for field, spec in univariate_specs.items()
    ]
    assert_rows_equal(result.drop("mae_rank"), expected)

    rows_by_mae = sorted(result.collect(), key=lambda row: (row.cv_mae, row.field))
    assert [row.mae_rank for row in rows_by_mae] == list(
        range(1, len(univariate_specs) + 1)
    )


def test_term_ablation(spark, market_dir, sales, ladder):
    spec = ladder["M5"]
    full_mae = cv_mae(sales, ladder["M5"])
    maes = {
        term: cv_mae(sales, spec.without(term))
        for term in (*spec.numeric, *spec.categorical)
    }
    expected = [
        (term, mae, full_mae, mae > 1.01 * full_mae) for term, mae in maes.items()
    ]
    assert_rows_equal(term_search.term_ablation(spark, market_dir), expected)


def test_interaction_screen(spark, market_dir, sales, ladder):
    interactions = {
        "cars_x_qual": Spec(["cars_x_qual"]),
        "bath_x_area": Spec(["bath_x_area"]),
        "zoning_x_lot": Spec(crosses=[("ms_zoning", "lot_area")]),
    }
    base_mae = cv_mae(sales, ladder["M5"])
    maes = {
        name: cv_mae(sales, ladder["M5"].plus(spec))
        for name, spec in interactions.items()
    }
    expected = [
        (name, mae, base_mae, base_mae > 1.01 * mae) for name, mae in maes.items()
    ]
    assert_rows_equal(term_search.interaction_screen(spark, market_dir), expected)


def test_leakage_effect(spark, market_dir, sales, ladder):
    leaky_specs = {
        "none": Spec(),
        "mo_sold": Spec(["mo_sold"]),
        "yr_sold": Spec(["yr_sold"]),
        "sale_type": Spec([], ["sale_type"]),
        "sale_condition": Spec([], ["sale_condition"]),
        "all": Spec(["mo_sold", "yr_sold"], ["sale_type", "sale_condition"]),
    }
    maes = {
        name: cv_mae(sales, ladder["M5"].plus(spec))
        for name, spec in leaky_specs.items()
    }
    expected = [(name, mae, mae / maes["none"]) for name, mae in maes.items()]
    assert_rows_equal(term_search.leakage_effect(spark, market_dir), expected)


def test_forward_selection(spark, market_dir, sales, ladder):
    candidates = brute_force.listing_fields(market_dir)
    candidates |= {term: Spec([term]) for term in ladder["M5"].numeric}
    model, steps = Spec(), [(0, "(baseline)", cv_mae(sales, Spec()))]
    while candidates:
        mae, term = min(
            (cv_mae(sales, model.plus(spec)), term) for term, spec in candidates.items()
        )
        if steps[-1][2] <= 1.01 * mae:
            break
        model = model.plus(candidates.pop(term))
        steps.append((len(steps), term, mae))
    assert_rows_equal(term_search.forward_selection(spark, market_dir), steps)


def test_backward_elimination(spark, market_dir, sales, ladder):
    model = ladder["M5"]
    terms = [*model.numeric, *model.categorical]
    steps = [(0, None, len(terms), cv_mae(sales, model))]
    while len(terms) > 1:
        mae, term = min((cv_mae(sales, model.without(term)), term) for term in terms)
        if mae > 1.01 * min(step[3] for step in steps):
            break
        model = model.without(term)
        terms.remove(term)
        steps.append((len(steps), term, len(terms), mae))
    assert_rows_equal(term_search.backward_elimination(spark, market_dir), steps)
