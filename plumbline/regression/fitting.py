"""Fit any number of models, on any fold's training rows, from one set of passes over the data.

:func:`summarize` uses Spark to compute level counts, medians and cross-products per fold. Each fit
is then a small local computation: sum the training folds' cross-products and select the sub-matrix
for the model's features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from decimal import localcontext
from functools import cache, lru_cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.operators.exact_products import Products, sum_products
from plumbline.regression.design import (
    COLLINEARITY_TOLERANCE,
    DECIMAL_CONTEXT,
    Design,
    Moments,
    NoTrainingRowsError,
)
from plumbline.regression.layout import Layout
from plumbline.regression.model import LinearModel
from plumbline.regression.packing import pack_terms
from plumbline.regression.preprocessing import Medians, Preprocessing, Vocabulary
from plumbline.regression.spec import ModelSpec, merge_specs
from plumbline.runtime import cached, run_concurrently

# Maximum number of held-out folds whose training cross-products and moments stay cached.
_MAX_CACHED_FOLDS = 12


@dataclass(frozen=True)
class TargetMoments:
    """Row count, mean and centered sum of squares of the target."""

    n_rows: int
    mean: float
    sum_of_squares: float

    def r2(self, squared_error: float) -> float:
        """Return R-squared, or 0 if the target has no variance."""
        return 1 - squared_error / self.sum_of_squares if self.sum_of_squares else 0.0


class TrainingSummary:
    """Sufficient statistics for fitting models without rescanning the data.

    With ``chronological`` folds, holding one out also holds out all later ones.
    """

    def __init__(
        self,
        target: str,
        preprocessing: Preprocessing,
        layout: Layout,
        products: dict[int, Products],
        chronological: bool = False,
    ) -> None:
        self.target = target
        self.layout = layout
        self._preprocessing = preprocessing
        self._products = products
        self._chronological = chronological
        self._total = Products.total(layout.width, products.values())
        self._without = lru_cache(_MAX_CACHED_FOLDS)(self._without)
        self._moments = lru_cache(_MAX_CACHED_FOLDS)(self._moments)
        self.training_target = cache(self.training_target)
        self.fold_target = cache(self.fold_target)

    @property
    def folds(self) -> list[int]:
        """The non-empty folds."""
        return list(self._products)

    @property
    def testable_folds(self) -> list[int]:
        """The folds that leave a non-empty training set when held out."""
        return (
            self.folds[1:] if self._chronological or len(self.folds) < 2 else self.folds
        )

    def design(self, spec: ModelSpec, held_out: int | None = None) -> Design:
        """Encode and solve ``spec`` on the rows outside ``held_out``."""
        held_out = held_out if held_out in self._products else None
        encoder = self._preprocessing.encoder(spec, held_out)
        return Design(self._moments(held_out), encoder, self.target)

    def fit(self, spec: ModelSpec, held_out: int | None = None) -> LinearModel:
        """Fit ``spec``, including preprocessing, on the rows outside ``held_out``.

        The baseline predicts the median, the constant that minimizes absolute error.
        """
        model = self.design(spec, held_out).model()
        if spec.is_baseline:
            return replace(model, intercept=self.target_median(held_out))
        return model

    def try_fit(self, spec: ModelSpec, held_out: int | None = None) -> LinearModel:
        """Like :meth:`fit`, but return a model that predicts null if there are no training rows."""
        try:
            return self.fit(spec, held_out)
        except NoTrainingRowsError:
            return LinearModel.untrained(spec, self.target)

    def fit_folds(self, spec: ModelSpec) -> dict[int, LinearModel]:
        """Fit ``spec`` once per testable fold, with that fold held out."""
        return {fold: self.fit(spec, fold) for fold in self.testable_folds}

    def target_median(self, held_out: int | None = None) -> float | None:
        """Return the exact target median outside ``held_out``, or ``None`` if no rows remain."""
        target_spec = ModelSpec(self.target, numeric=[self.target])
        return self._preprocessing.encoder(target_spec, held_out).medians.get(
            self.target
        )

    def training_target(self, held_out: int | None = None) -> TargetMoments:
        """Return the target moments for the rows outside ``held_out``."""
        return self._target_moments(self._without(held_out))

    def fold_target(self, fold: int) -> TargetMoments:
        """Return the target moments for the rows in ``fold``."""
        return self._target_moments(self._products[fold])

    def _without(self, held_out: int | None) -> Products:
        if held_out not in self._products:
            return self._total
        if self._chronological:
            earlier_products = (
                products for fold, products in self._products.items() if fold < held_out
            )
            return Products.total(self.layout.width, earlier_products)
        return self._total.less(self._products[held_out])

    def _moments(self, held_out: int | None) -> Moments:
        medians = self._preprocessing.medians.of(self.layout.spec.numeric, held_out)
        return Moments(self.layout, self._without(held_out), medians)

    def _target_moments(self, products: Products) -> TargetMoments:
        (idx,) = self.layout.columns(self.target)
        with localcontext(DECIMAL_CONTEXT):
            n_rows, total, sum_sq = (
                products.entry(*pair) for pair in [(0, 0), (0, idx), (idx, idx)]
            )
            centered_sum_sq = sum_sq - total**2 / n_rows
            has_variance = sum_sq and centered_sum_sq / sum_sq > COLLINEARITY_TOLERANCE
            return TargetMoments(
                int(n_rows),
                float(total / n_rows),
                float(centered_sum_sq * has_variance),
            )


@dataclass(frozen=True)
class TrainingSet:
    """A training summary and its packed rows, for computations that need additional passes."""

    rows: DataFrame
    summary: TrainingSummary


def build_layout_spec(specs: Sequence[ModelSpec], target: str) -> ModelSpec:
    """Merge ``specs`` and add the target as a term, rejecting specs that use it as a feature."""
    for spec in specs:
        spec.refuse([target])
    return merge_specs("all", [*specs, ModelSpec(target, numeric=[target])])


@contextmanager
def training_set(
    rows: DataFrame,
    specs: Sequence[ModelSpec],
    target: str,
    folds: Column | None = None,
    chronological: bool = False,
) -> Iterator[TrainingSet]:
    """Pack, cache and summarize the rows with a finite target.

    Args:
        rows: The raw input DataFrame, which must be deterministic across reads.
        specs: Model specs that together declare every term to be fitted later.
        target: The column to predict.
        folds: An integer fold ID for each row, if any fold is to be held out.
        chronological: Whether each fold's model is trained on earlier folds only.
    """
    splits = [F.lit(0) if folds is None else folds]
    with training_sets(rows, specs, target, splits, chronological) as (training,):
        yield training


@contextmanager
def training_sets(
    rows: DataFrame,
    specs: Sequence[ModelSpec],
    target: str,
    splits: Sequence[Column],
    chronological: bool = False,
) -> Iterator[list[TrainingSet]]:
    """Build one :func:`training_set` per fold assignment in ``splits``, all sharing one cache."""
    layout_spec = build_layout_spec(specs, target)
    # Store each row's fold ID for every split in one array; each view selects its own element.
    all_folds = F.array(*(fold_col.cast("bigint") for fold_col in splits))
    packed_df = pack_terms(rows.where(sql.is_finite(target)), layout_spec, all_folds)
    with cached(packed_df):
        views = [
            packed_df.withColumn("fold", F.expr(f"fold[{i}]"))
            for i in range(len(splits))
        ]
        tasks = (
            partial(_build_training_set, view, layout_spec, target, chronological)
            for view in views
        )
        yield run_concurrently(rows.sparkSession, *tasks)


def summarize(
    rows: DataFrame,
    specs: Sequence[ModelSpec],
    target: str,
    folds: Column | None = None,
) -> TrainingSummary:
    """Summarize the rows with a finite target; see :func:`training_set` for the arguments."""
    with training_set(rows, specs, target, folds) as training:
        return training.summary


def fit_model(rows: DataFrame, spec: ModelSpec, target: str) -> LinearModel:
    """Fit imputation, encoding and least squares together on the rows with a finite target."""
    return summarize(rows, [spec], target).fit(spec)


def fit_complete_rows(
    rows: DataFrame, feature_cols: Sequence[str], target: str
) -> LinearModel:
    """Fit ordinary least squares on the rows where all ``feature_cols`` are finite."""
    complete_df = rows.where(" AND ".join(map(sql.is_finite, feature_cols)))
    return fit_model(
        complete_df, ModelSpec("complete rows", numeric=feature_cols), target
    )


def _build_training_set(
    packed: DataFrame, union: ModelSpec, target: str, chronological: bool
) -> TrainingSet:
    vocabulary = Vocabulary(packed, union.categorical, chronological)
    layout = Layout(
        union, {field: vocabulary.levels(field) for field in union.categorical}
    )
    products, medians = run_concurrently(
        packed.sparkSession,
        partial(sum_products, packed, layout.expander(), layout.width),
        partial(Medians, packed, union.numeric, vocabulary.folds, chronological),
    )
    preprocessing = Preprocessing(vocabulary, medians)
    return TrainingSet(
        packed, TrainingSummary(target, preprocessing, layout, products, chronological)
    )
