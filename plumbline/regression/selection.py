"""Select the simplest candidate model whose error is within tolerance of the best."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from plumbline.functions.formatting import THREE_DECIMALS, WHOLE_DOLLARS
from plumbline.operators.columns import format_columns
from plumbline.regression.fitting import TrainingSummary, TrainingSet, training_sets
from plumbline.regression.model import LinearModel
from plumbline.regression.spec import BASELINE, ModelSpec
from plumbline.regression.validation import Score, score_models
from plumbline.runtime import run_concurrently, create_local_dataframe

#: The relative error reduction required to justify a model's extra terms.
TOLERANCE = 0.01


def is_worse_beyond_tolerance(
    mae: float | None, reference_mae: float | None, tolerance: float = TOLERANCE
) -> bool:
    """Return whether ``mae`` exceeds ``reference_mae`` by more than the relative tolerance.

    The result is ``False`` if either value is ``None``.
    """
    return (
        mae is not None
        and reference_mae is not None
        and mae > (1 + tolerance) * reference_mae
    )


@dataclass(frozen=True)
class Leaderboard:
    """Cross-validated scores of the baseline and the candidate models, simplest first."""

    baseline: Score
    ladder: Sequence[Score]
    tolerance: float = TOLERANCE

    @property
    def best(self) -> Score:
        """The score with the lowest MAE, with ties going to the simplest model.

        Falls back to the baseline if no MAE was measured.
        """
        if self.baseline.mae is None:
            return self.baseline
        return min([self.baseline, *self.ladder], key=lambda score: score.mae)

    @property
    def beats_baseline(self) -> bool:
        """Whether any model has a strictly lower MAE than the constant baseline."""
        return self.best is not self.baseline

    @property
    def gain_pct(self) -> float | None:
        """The best percentage MAE reduction; ``None`` if the baseline MAE is 0 or missing."""
        if not self.baseline.mae:
            return None
        return 100 * (1 - self.best.mae / self.baseline.mae)

    @property
    def selected(self) -> Score:
        """The simplest model within tolerance, or the baseline if no model beats it."""
        if not self.beats_baseline:
            return self.baseline
        return next(filter(self.is_within_tolerance, self.ladder))

    def is_within_tolerance(self, score: Score) -> bool:
        """Return whether the MAE of ``score`` is within tolerance of the best MAE."""
        return not is_worse_beyond_tolerance(score.mae, self.best.mae, self.tolerance)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row of metrics and selection flags per model, including the baseline."""
        best, selected = self.best, self.selected
        records = [
            (
                score.spec.name,
                score.spec.rung,
                len(score.spec.numeric),
                len(score.spec.categorical),
                score.mae,
                score.rmse,
                score.adj_r2,
                score is best,
                self.is_within_tolerance(score),
                score is selected,
                None if best.mae is None else score.mae - best.mae,
            )
            for score in (self.baseline, *self.ladder)
        ]
        schema = (
            "model string, rung int, n_numeric int, n_categorical int, "
            "cv_mae double, cv_rmse double, cv_adj_r2 double, "
            "is_best boolean, within_tolerance boolean, is_selected boolean, extra_mae double"
        )
        return create_local_dataframe(spark, records, schema)

    def verdict(self, spark: SparkSession) -> DataFrame:
        """Return one row with the best model's gain over the baseline and the selected model."""
        best, selected = self.best, self.selected
        record = (
            self.baseline.mae,
            best.spec.name,
            best.mae,
            self.gain_pct,
            self.beats_baseline,
            None if best.mae is None else (1 + self.tolerance) * best.mae,
            selected.spec.name,
            selected.mae,
        )
        schema = (
            "baseline_mae double, best_model string, best_mae double, gain_pct double, "
            "beats_baseline boolean, threshold_mae double, selected_model string, "
            "selected_mae double"
        )
        return create_local_dataframe(spark, [record], schema)

    def display_table(self, spark: SparkSession) -> DataFrame:
        """Format :meth:`table` with errors in whole dollars and R-squared to three decimals."""
        formats = dict.fromkeys(["cv_mae", "cv_rmse", "extra_mae"], WHOLE_DOLLARS)
        return format_columns(
            self.table(spark), {**formats, "cv_adj_r2": THREE_DECIMALS}
        )


@dataclass(frozen=True)
class Selection:
    """A leaderboard and its training summary, which allows refitting without rescanning data."""

    leaderboard: Leaderboard
    summary: TrainingSummary

    def final_model(self) -> LinearModel:
        """Fit the selected model on all rows, if any, and attach its cross-validated MAE."""
        selected = self.leaderboard.selected
        return replace(self.summary.try_fit(selected.spec), cv_mae=selected.mae)


def select_model(
    df: DataFrame,
    candidates: Sequence[ModelSpec],
    target: str,
    folds: Column,
    tolerance: float = TOLERANCE,
) -> Selection:
    """Select a model by cross-validating the baseline and ``candidates`` on the same folds.

    A lower ``rung`` counts as simpler, with ties going to the earlier entry in ``candidates``.
    """
    return repeat_selection(df, candidates, target, [folds], tolerance)[0]


def repeat_selection(
    df: DataFrame,
    candidates: Sequence[ModelSpec],
    target: str,
    splits: Sequence[Column],
    tolerance: float = TOLERANCE,
) -> list[Selection]:
    """Run :func:`select_model` concurrently for each fold assignment in ``splits``."""
    candidates = sorted(candidates, key=lambda spec: spec.rung)

    def run_selection(training: TrainingSet) -> Selection:
        baseline, *scores = score_models(training, [BASELINE, *candidates])
        return Selection(Leaderboard(baseline, scores, tolerance), training.summary)

    with training_sets(df, candidates, target, splits) as datasets:
        return run_concurrently(
            df.sparkSession,
            *(partial(run_selection, training) for training in datasets),
        )
