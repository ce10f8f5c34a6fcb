"""Cross-validation that scores every model on every fold in a single pass over the data."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.operators.exact_products import Block
from plumbline.operators.gram import split_batches, sum_arrays
from plumbline.regression.fitting import (
    TrainingSummary,
    TrainingSet,
    summarize,
    training_set,
)
from plumbline.regression.model import LinearModel, predict_by_fold
from plumbline.regression.spec import BASELINE, ModelSpec
from plumbline.runtime import create_local_dataframe


@dataclass(frozen=True)
class FoldScore:
    """Metrics on one held-out fold for a model refitted from scratch on the other folds.

    ``r2`` is relative to the held-out fold's mean, and is 0 if its target is constant. ``adj_r2``
    is ``None`` if the fold has too few rows for the number of features.
    """

    fold: int
    n_train: int
    n_rows: int
    n_features: int
    mae: float
    rmse: float
    r2: float
    adj_r2: float | None


@dataclass(frozen=True)
class Score:
    """A model's per-fold scores and their unweighted means.

    A mean is ``None`` if the metric is missing for any fold, or if there were fewer than two folds.
    """

    spec: ModelSpec
    folds: tuple[FoldScore, ...]

    @property
    def mae(self) -> float | None:
        """Cross-validated mean absolute error, used to rank models."""
        return _mean_or_none([fold.mae for fold in self.folds])

    @property
    def rmse(self) -> float | None:
        """Cross-validated root mean squared error."""
        return _mean_or_none([fold.rmse for fold in self.folds])

    @property
    def adj_r2(self) -> float | None:
        """Cross-validated adjusted R-squared."""
        return _mean_or_none([fold.adj_r2 for fold in self.folds])


def score_models(
    training: TrainingSet,
    specs: Sequence[ModelSpec],
    folds: Sequence[int] | None = None,
) -> list[Score]:
    """Cross-validate ``specs`` in a single pass on ``folds`` (default: all testable folds)."""
    fits = [(spec, {}) for spec in specs]
    for fold in training.summary.testable_folds if folds is None else folds:
        for spec, models in fits:
            models[fold] = training.summary.fit(spec, fold)
    return score_fits(training, fits)


def score_fits(
    training: TrainingSet, fits: Sequence[tuple[ModelSpec, Mapping[int, LinearModel]]]
) -> list[Score]:
    """Score already fitted models on their held-out folds, as in :func:`score_models`."""
    summary = training.summary
    folds = list(fits[0][1]) if fits else []
    error_sums = _compute_error_sums(
        training, {fold: [models[fold] for _, models in fits] for fold in folds}
    )
    scores = []
    for i, (spec, models) in enumerate(fits):
        fold_scores = (
            _build_fold_score(summary, models[fold], fold, *error_sums[i, fold])
            for fold in folds
        )
        scores.append(Score(spec, tuple(fold_scores)))
    return scores


def cross_validate(
    df: DataFrame, specs: Sequence[ModelSpec], target: str, fold_col: Column
) -> list[Score]:
    """Cross-validate ``specs`` on the same integer folds, using only rows with a finite target."""
    with training_set(df, specs, target, fold_col) as training:
        return score_models(training, specs)


def backtest(
    df: DataFrame,
    specs: Sequence[ModelSpec],
    target: str,
    period_col: Column,
    min_train: int = 1,
) -> list[Score]:
    """Score ``specs`` on each integer period, training only on earlier periods.

    Periods with fewer than ``min_train`` earlier rows are used for training only. This takes as
    many passes as a single cross-validation, regardless of the number of periods.
    """
    with training_set(df, specs, target, period_col, chronological=True) as training:
        summary = training.summary
        train_sizes = {
            fold: summary.training_target(fold).n_rows
            for fold in summary.testable_folds
        }
        return score_models(
            training,
            specs,
            [fold for fold in train_sizes if train_sizes[fold] >= min_train],
        )


def fold_table(spark: SparkSession, scores: Iterable[Score]) -> DataFrame:
    """Return one row per model and fold, with the fields of :class:`FoldScore`."""
    rows = [
        (score.spec.name, *astuple(fold)) for score in scores for fold in score.folds
    ]
    schema = (
        "model string, fold int, n_train bigint, n_rows bigint, n_features int, "
        "mae double, rmse double, r2 double, adj_r2 double"
    )
    return create_local_dataframe(spark, rows, schema)


def score_table(spark: SparkSession, scores: Iterable[Score]) -> DataFrame:
    """Return one row per model, with ``cv_mae``, ``cv_rmse`` and ``cv_adj_r2``."""
    rows = [(score.spec.name, score.mae, score.rmse, score.adj_r2) for score in scores]
    schema = "model string, cv_mae double, cv_rmse double, cv_adj_r2 double"
    return create_local_dataframe(spark, rows, schema)


def baseline_by_fold(df: DataFrame, target: str, fold_col: Column) -> DataFrame:
    """Return each fold's baseline predictions (training median and mean) and their errors.

    The median is scored by MAE and the mean by RMSE, since each is the optimal constant for that
    metric. With only one fold there is no training data, so only its row count is reported.
    """
    with training_set(df, [], target, fold_col) as training:
        (score,) = score_models(training, [BASELINE])
    summary = training.summary

    results = {fold: (None,) * 4 for fold in summary.folds}
    for fold_score in score.folds:
        median = summary.target_median(fold_score.fold)
        mean = summary.training_target(fold_score.fold).mean
        results[fold_score.fold] = (median, mean, fold_score.mae, fold_score.rmse)
    rows = [
        (fold, summary.fold_target(fold).n_rows, *result, score.mae, score.rmse)
        for fold, result in results.items()
    ]
    schema = (
        "fold int, n_rows bigint, train_median double, train_mean double, "
        "mae double, rmse double, cv_mae double, cv_rmse double"
    )
    return create_local_dataframe(df.sparkSession, rows, schema)


def held_out_predictions(
    df: DataFrame,
    summary: TrainingSummary,
    specs: Mapping[str, ModelSpec],
    fold_col: Column,
) -> DataFrame:
    """Add ``fold``, ``actual`` and an out-of-fold prediction column for each entry in ``specs``.

    Each row with a finite target is predicted by a model fitted without that row's fold.
    ``summary`` must be computed from the same ``df`` and ``fold_col``.
    """
    predictions_df = df.where(sql.is_finite(summary.target)).withColumns(
        {"fold": fold_col, "actual": F.expr(sql.double(summary.target))}
    )
    for name, spec in specs.items():
        predictions_df = predict_by_fold(
            predictions_df, summary.fit_folds(spec), "fold", name
        )
    return predictions_df


def cross_predict(
    df: DataFrame, spec: ModelSpec, target: str, fold_col: Column
) -> DataFrame:
    """Add ``fold``, ``actual`` and the out-of-fold ``prediction`` for ``spec``."""
    summary = summarize(df, [spec], target, fold_col)
    return held_out_predictions(df, summary, {"prediction": spec}, fold_col)


def train_and_validate(
    df: DataFrame, spec: ModelSpec, target: str, is_held_out: Column
) -> DataFrame:
    """Fit ``spec`` once and evaluate it on the train and validation splits to measure overfitting.

    Returns:
        One row per ``side`` (``train`` or ``validation``) with ``n_rows``, ``n_features``, ``mae``,
        ``rmse`` and ``r2``. Metrics are null for an empty split, and for both splits if there are
        no training rows.
    """
    splits = {0: "train", 1: "validation"}
    with training_set(df, [spec], target, is_held_out.cast("int")) as training:
        summary = training.summary
        models = [summary.fit(spec, held_out=1)] if 0 in summary.folds else []
        error_sums = _compute_error_sums(training, dict.fromkeys(summary.folds, models))

    rows = []
    n_features = sum(len(model.coefficients) for model in models)
    for split, name in splits.items():
        n_rows = summary.fold_target(split).n_rows if split in summary.folds else 0
        metrics = (None, None, None)
        if (0, split) in error_sums:
            sae, sse = error_sums[0, split]
            r2 = summary.fold_target(split).r2(sse)
            metrics = (sae / n_rows, math.sqrt(sse / n_rows), r2)
        rows.append((name, n_rows, n_features, *metrics))
    schema = (
        "side string, n_rows bigint, n_features int, mae double, rmse double, r2 double"
    )
    return create_local_dataframe(df.sparkSession, rows, schema)


def _compute_error_sums(
    training: TrainingSet, models_by_fold: Mapping[int, Sequence[LinearModel]]
) -> dict[tuple[int, int], tuple[float, float]]:
    """Return the sums of absolute and squared errors (SAE, SSE), keyed by model index and fold.

    Absolute errors cannot be derived from cross-products, so this rescans the data. One matrix
    product per batch gives the residuals of all models, and each task returns only their sums.
    """
    if not any(models_by_fold.values()):
        return {}
    layout = training.summary.layout
    folds = list(models_by_fold)
    expand = layout.expander()
    shape = (len(folds), len(models_by_fold[folds[0]]), 2)
    residual_fns = {
        fold: (fold_idx, layout.multiplier(layout.residual_weights(models)))
        for fold_idx, (fold, models) in enumerate(models_by_fold.items())
    }

    def sum_batch_errors(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(shape)
        for fold_ids, blocks in map(expand, split_batches([batch], shape[1])):
            for fold in residual_fns.keys() & np.unique(fold_ids).tolist():
                row_indices, (fold_idx, residual_fn) = (
                    np.flatnonzero(fold_ids == fold),
                    residual_fns[fold],
                )
                errors = np.abs(
                    residual_fn(
                        [
                            Block(*(part[row_indices] for part in block))
                            for block in blocks
                        ]
                    )
                )
                sums[fold_idx] += np.column_stack(
                    [errors.sum(axis=0), np.square(errors).sum(axis=0)]
                )
        return sums

    totals = sum_arrays(training.rows, sum_batch_errors, shape).tolist()
    return {
        (model_idx, fold): tuple(sums)
        for fold, sums_by_model in zip(folds, totals)
        for model_idx, sums in enumerate(sums_by_model)
    }


def _build_fold_score(
    summary: TrainingSummary, model: LinearModel, fold: int, sae: float, sse: float
) -> FoldScore:
    held_out = summary.fold_target(fold)
    train = summary.training_target(fold)
    n_rows = held_out.n_rows
    n_features = len(model.coefficients)

    if model.spec.is_baseline:
        sse = held_out.sum_of_squares + n_rows * (held_out.mean - train.mean) ** 2
        r2 = adj_r2 = 0.0
    else:
        r2 = held_out.r2(sse)
        residual_dof = n_rows - n_features - 1
        adj_r2 = (
            1 - (1 - r2) * (n_rows - 1) / residual_dof if residual_dof > 0 else None
        )

    mae, rmse = sae / n_rows, math.sqrt(sse / n_rows)
    return FoldScore(fold, train.n_rows, n_rows, n_features, mae, rmse, r2, adj_r2)


def _mean_or_none(values: Sequence[float | None]) -> float | None:
    return None if not values or None in values else fmean(values)
