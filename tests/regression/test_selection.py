"""Tests for model selection and for cross-validation with insufficient data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plumbline.regression import stepwise
from plumbline.regression.diagnostics import error_metrics, residual_spread
from plumbline.regression.selection import Leaderboard, select_model
from plumbline.regression.spec import ModelSpec
from plumbline.regression.validation import (
    FoldScore,
    Score,
    baseline_by_fold,
    cross_validate,
)
from plumbline.runtime import create_local_dataframe
from tests.support.frames import assert_rows_equal

LINEAR_SPEC = ModelSpec("line", ["x"], rung=1)


def make_leaderboard(*maes: float) -> Leaderboard:
    baseline, *candidates = (
        Score(
            ModelSpec(f"M{complexity}", rung=complexity),
            (FoldScore(0, 9, 9, 1, mae, mae, 0.0, 0.0),),
        )
        for complexity, mae in enumerate(maes)
    )
    return Leaderboard(baseline, candidates)


@pytest.mark.parametrize(
    ("maes", "best", "selected"),
    [
        ((100, 50.4, 50.2, 50), "M3", "M1"),
        ((200, 101.01, 101, 100), "M3", "M2"),
        ((100, 60, 50, 50), "M2", "M2"),
        ((10, 10.05, 12), "M0", "M0"),
        ((10, 10), "M0", "M0"),
        ((10, 12, 9.99), "M2", "M2"),
    ],
)
def test_selects_simplest_model_within_one_percent_of_best(maes, best, selected):
    leaderboard = make_leaderboard(*maes)
    assert (leaderboard.best.spec.name, leaderboard.selected.spec.name) == (
        best,
        selected,
    )
    assert leaderboard.beats_baseline == (best != "M0")


def test_gain_pct_uses_best_model():
    assert make_leaderboard(80, 20.1, 20).gain_pct == 75
    assert make_leaderboard(0, 0).gain_pct is None


def test_selected_baseline_predicts_median(spark):
    df = spark.range(60).selectExpr("id AS x", "IF(id = 30, 1e6, 10) AS y")
    model = select_model(df, [LINEAR_SPEC], "y", F.col("x") % 3).final_model()

    assert model.named_coefficients() == [("(intercept)", 10.0)]
    assert model.top_coefficients(spark).isEmpty()
    predictions_df = (
        model.predict_range(df).select("prediction", "low", "high").distinct()
    )
    assert_rows_equal(predictions_df, [(10.0, 10 - model.cv_mae, 10 + model.cv_mae)])


def test_small_fold_makes_adjusted_r2_undefined_and_is_weighted_equally(spark):
    df = spark.range(22).selectExpr("id AS x", "IF(id < 2, 0.1D, id * id) AS y")
    (score,) = cross_validate(df, [LINEAR_SPEC], "y", F.expr("IF(x < 2, -1, x % 2)"))

    small_fold, *other_folds = score.folds
    assert (small_fold.fold, small_fold.n_rows, small_fold.r2, small_fold.adj_r2) == (
        -1,
        2,
        0.0,
        None,
    )
    assert score.adj_r2 is None
    assert score.mae == pytest.approx(
        (small_fold.mae + other_folds[0].mae + other_folds[1].mae) / 3
    )


def test_single_fold_yields_null_metrics(spark):
    df = spark.range(5).selectExpr("id AS x", "id * 2 AS y")
    single_fold = F.lit(3)
    leaderboard = select_model(df, [LINEAR_SPEC], "y", single_fold).leaderboard

    assert_rows_equal(
        leaderboard.table(spark).select("cv_mae", "is_selected"),
        [(None, True), (None, False)],
    )
    assert_rows_equal(baseline_by_fold(df, "y", single_fold), [(3, 5, *[None] * 6)])
    assert len(stepwise.forward_selection(df, LINEAR_SPEC, "y", single_fold)) == 1


def test_cross_validate_rejects_null_folds(spark):
    df = spark.range(5).selectExpr("id AS x", "id AS y")
    with pytest.raises(ValueError, match="folds are null"):
        cross_validate(df, [LINEAR_SPEC], "y", F.expr("nullif(x, 2)"))


def test_stepwise_selection_breaks_ties_by_term_name(spark):
    df = spark.range(90).selectExpr("id AS b", "id AS a", "id + pmod(hash(id), 9) AS y")
    spec = ModelSpec("twins", ["b", "a"])
    folds = F.col("a") % 3
    for search in (stepwise.forward_selection, stepwise.backward_elimination):
        assert [step.term for step in search(df, spec, "y", folds)] == [None, "a"]


def test_error_metrics_handle_constant_and_small_groups(spark):
    scored_df = create_local_dataframe(
        spark,
        [
            ("flat", 1.0, 1.0),
            ("flat", 1.0, 2.0),
            *(("off", y, y + 2) for y in (1.0, 2.0, 3.0)),
        ],
        "g string, actual double, prediction double",
    )
    expected = [
        ("flat", 2, 0.5, 0.5**0.5, 0.0, None),
        ("off", 3, 2.0, 2.0, -5.0, -11.0),
    ]
    assert_rows_equal(error_metrics(scored_df, n_features=1, by=["g"]), expected)


def test_residual_spread_omits_empty_deciles(spark):
    scored_df = spark.range(3).selectExpr("id", "id * 1D AS actual", "5D AS prediction")
    spread_df = residual_spread(scored_df, "id").select(
        "band", "mean_actual", "residual_std"
    )
    assert_rows_equal(spread_df, [(1, 0.0, None), (4, 1.0, None), (7, 2.0, None)])
