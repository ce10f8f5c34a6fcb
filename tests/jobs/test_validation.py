"""Tests for the validation jobs against a reference that refits from scratch in each fold."""

from __future__ import annotations

from collections import Counter

import numpy as np

from plumbline.plans import validation
from plumbline.sources.versions import read_published
from tests.support import brute_force
from tests.support.brute_force import (
    ReferenceModel,
    Spec,
    compute_error_metrics,
    to_categorical_array,
    to_numeric_array,
)
from tests.support.frames import assert_rows_equal


def test_model_selection(spark, market_dir, ladder, board, tmp_path):
    best_mae = board.scores[board.best][0]
    expected = [
        (
            *(
                name,
                model_index,
                len(spec.numeric),
                len(spec.categorical),
                *board.scores[name],
            ),
            name == board.best,
            board.scores[name][0] <= 1.01 * best_mae,
            name == board.selected,
            board.scores[name][0] - best_mae,
        )
        for model_index, (name, spec) in enumerate({"M0": Spec(), **ladder}.items())
    ]
    result = validation.model_selection(spark, market_dir, str(tmp_path))
    assert_rows_equal(result, expected, abs_tol=1e-4)

    display_df = read_published(spark, str(tmp_path), "display")
    assert_rows_equal(
        display_df.select("model", "cv_mae", "cv_rmse", "cv_adj_r2"),
        [
            (name, f"${mae:,.0f}", f"${rmse:,.0f}", None if r2 is None else f"{r2:.3f}")
            for name, (mae, rmse, r2) in board.scores.items()
        ],
    )


def test_model_selection_on_provided_tables(spark, given_dir):
    sales = brute_force.prepare_priced_sales(brute_force.read(given_dir, "home_sales"))
    leaderboard = brute_force.leaderboard(sales, brute_force.ladder(given_dir))
    result = validation.model_selection(spark, given_dir)
    assert_rows_equal(
        result.select("model", "cv_mae", "cv_rmse", "cv_adj_r2", "is_selected"),
        [
            (name, *scores, name == leaderboard.selected)
            for name, scores in leaderboard.scores.items()
        ],
    )


def test_baseline_lift(spark, market_dir, board):
    names = ("M0", board.best, board.selected)
    baseline_mae, best_mae, selected_mae = (board.scores[name][0] for name in names)
    lift_pct = 100 * (baseline_mae - best_mae) / baseline_mae
    expected = (
        baseline_mae,
        board.best,
        best_mae,
        lift_pct,
        True,
        1.01 * best_mae,
        board.selected,
        selected_mae,
    )
    assert_rows_equal(validation.baseline_lift(spark, market_dir), [expected])


def test_kfold_balanced_assigns_all_priced_sales_evenly(spark, market_dir, sales):
    assignments = validation.kfold_balanced(spark, market_dir).collect()
    size, remainder = divmod(len(sales), 5)
    assert sorted(row.id for row in assignments) == sorted(sales["id"])
    assert Counter(row.fold for row in assignments) == {
        fold: size + (fold < remainder) for fold in range(5)
    }


def test_fold_preprocessing(spark, market_dir, sales, ladder):
    expected = []
    for fold, model in brute_force.fit_fold_models(sales, ladder["M5"]).items():
        holdout = sales[sales["fold"] == fold]
        for term in model.spec.numeric:
            n_missing = np.isnan(to_numeric_array(holdout[term])).sum()
            expected.append(
                (fold, term, model.medians.get(term), None, None, n_missing)
            )
        for field, levels in model.levels.items():
            n_unseen = sum(
                level not in levels for level in to_categorical_array(holdout[field])
            )
            expected.append((fold, field, None, len(levels), levels[0], n_unseen))
    assert_rows_equal(
        validation.fold_preprocessing(spark, market_dir), expected, rel=0, abs_tol=0
    )


def test_cv_fold_metrics(spark, market_dir, sales, ladder):
    expected = []
    for name, spec in ladder.items():
        for fold, model in brute_force.fit_fold_models(sales, spec).items():
            holdout = sales[sales["fold"] == fold]
            n_features = len(model.features)
            metrics = compute_error_metrics(
                holdout["sale_price"], model.predict(holdout), n_features
            )
            expected.append(
                (
                    name,
                    fold,
                    len(sales) - len(holdout),
                    len(holdout),
                    n_features,
                    *metrics,
                )
            )
    assert_rows_equal(validation.cv_fold_metrics(spark, market_dir), expected)


def test_cv_given_folds(spark, market_dir, sales, ladder):
    dated_sales = sales.assign(fold=sales["yr_sold"]).dropna(subset="fold")
    scores = brute_force.leaderboard(dated_sales, ladder).scores
    expected = [(name, dated_sales["fold"].nunique(), *scores[name]) for name in ladder]
    assert_rows_equal(validation.cv_given_folds(spark, market_dir), expected)


def test_repeated_cv(spark, market_dir, sales, ladder):
    expected = []
    for seed in range(42, 47):
        sales_with_folds = sales.assign(
            fold=brute_force.assign_folds(sales["id"], seed)
        )
        scores, best, selected = brute_force.leaderboard(sales_with_folds, ladder)
        for name, (mae, *_) in scores.items():
            expected.append((seed, name, mae, name == best, name == selected))
    assert_rows_equal(validation.repeated_cv(spark, market_dir), expected)


def test_out_of_fold_predictions(spark, market_dir, sales, ladder):
    predictions = brute_force.held_out(sales, ladder["M5"])
    expected = zip(sales["id"], sales["fold"], sales["sale_price"], predictions)
    assert_rows_equal(
        validation.out_of_fold_predictions(spark, market_dir), expected, abs_tol=1e-4
    )


def test_grouped_metrics(spark, market_dir, sales, ladder):
    model = ReferenceModel(sales.query("fold != 0"), ladder["M3"])
    holdout = sales.query("fold == 0")
    expected = [
        (
            neighborhood,
            len(group),
            *compute_error_metrics(
                group["sale_price"], model.predict(group), len(model.features)
            ),
        )
        for neighborhood, group in holdout.groupby(
            to_categorical_array(holdout["neighborhood"])
        )
    ]
    assert_rows_equal(validation.grouped_metrics(spark, market_dir), expected)


def test_wide_model(spark, market_dir, sales):
    spec = Spec()
    for field_spec in brute_force.listing_fields(market_dir).values():
        spec = spec.plus(field_spec)
    splits = {"train": sales.query("fold != 0"), "validation": sales.query("fold == 0")}
    model = ReferenceModel(splits["train"], spec)
    expected = [
        (
            split,
            len(df),
            len(model.features),
            *compute_error_metrics(df["sale_price"], model.predict(df), 0)[:3],
        )
        for split, df in splits.items()
    ]
    assert_rows_equal(validation.wide_model(spark, market_dir), expected)
