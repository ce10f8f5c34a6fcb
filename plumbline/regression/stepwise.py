"""Stepwise feature selection and ablation, by cross-validating models with and without each term.

The data is summarized once, and one more pass scores any number of candidate models. A naive greedy
search would need one such pass per step. However, squared training errors are a by-product of
fitting and usually favour the same term as held-out errors, so each pass uses them to predict the
next steps and scores those too. A wrong prediction only wastes work: every step is selected on the
measured MAE.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from plumbline.regression.fitting import TrainingSet, training_set
from plumbline.regression.selection import TOLERANCE, is_worse_beyond_tolerance
from plumbline.regression.spec import BASELINE, ModelSpec
from plumbline.regression.validation import cross_validate, score_fits

#: Lookahead depth: the number of greedy search steps that one pass over the data tries to cover.
STEPS_PER_PASS = 3

# Errors within this relative tolerance are tied. Ties are broken by term name.
_TIE_TOLERANCE = 1e-9

# Returns the candidates one step away from a given model, keyed by the term added or removed.
_CandidateGenerator = Callable[[ModelSpec], Mapping[str, ModelSpec]]


class Step(NamedTuple):
    """A model reached by adding or removing ``term``, which is ``None`` for the starting model."""

    term: str | None
    spec: ModelSpec
    mae: float | None


def ablate_terms(
    rows: DataFrame, spec: ModelSpec, target: str, folds: Column
) -> list[Step]:
    """Score ``spec``, followed by ``spec`` with each declared term removed in turn."""
    return _score_candidates(
        rows, {None: spec, **_removal_candidates(spec)}, target, folds
    )


def screen_additions(
    rows: DataFrame,
    base: ModelSpec,
    additions: Sequence[ModelSpec],
    target: str,
    folds: Column,
) -> list[Step]:
    """Score ``base``, followed by ``base`` with each of ``additions`` added individually."""
    return _score_candidates(
        rows, {None: base, **_addition_candidates(base, additions)}, target, folds
    )


def forward_selection(
    rows: DataFrame,
    pool: ModelSpec,
    target: str,
    folds: Column,
    tolerance: float = TOLERANCE,
) -> list[Step]:
    """Greedily add terms from ``pool`` to the baseline while MAE improves beyond ``tolerance``."""
    term_specs = pool.single_terms()

    def generate_candidates(spec: ModelSpec) -> dict[str, ModelSpec]:
        return _addition_candidates(
            spec,
            [
                term_spec
                for term_spec in term_specs
                if term_spec.name not in spec.term_names
            ],
        )

    with training_set(rows, [pool], target, folds) as training:
        steps = _iter_greedy_steps(training, BASELINE, generate_candidates)
        path = [next(steps)]
        for next_step in steps:
            if not is_worse_beyond_tolerance(path[-1].mae, next_step.mae, tolerance):
                break
            path.append(next_step)
    return path


def backward_elimination(
    rows: DataFrame,
    spec: ModelSpec,
    target: str,
    folds: Column,
    tolerance: float = TOLERANCE,
) -> list[Step]:
    """Greedily remove terms of ``spec`` while MAE stays within ``tolerance`` of the best so far."""
    with training_set(rows, [spec], target, folds) as training:
        steps = _iter_greedy_steps(training, spec, _removal_candidates)
        path = [next(steps)]
        for next_step in steps:
            best_mae = min(step.mae for step in path)
            if next_step.spec.is_baseline or is_worse_beyond_tolerance(
                next_step.mae, best_mae, tolerance
            ):
                break
            path.append(next_step)
    return path


def _addition_candidates(
    base: ModelSpec, additions: Sequence[ModelSpec]
) -> dict[str, ModelSpec]:
    return {addition.name: base.plus(addition) for addition in additions}


def _removal_candidates(spec: ModelSpec) -> dict[str, ModelSpec]:
    return {term: spec.without(term) for term in spec.term_names}


def _score_candidates(
    rows: DataFrame,
    candidates: Mapping[str | None, ModelSpec],
    target: str,
    folds: Column,
) -> list[Step]:
    scores = cross_validate(rows, list(candidates.values()), target, folds)
    return [
        Step(term, score.spec, score.mae) for term, score in zip(candidates, scores)
    ]


def _iter_greedy_steps(
    training: TrainingSet,
    initial_spec: ModelSpec,
    generate_candidates: _CandidateGenerator,
) -> Iterator[Step]:
    """Yield the initial model, then the best candidate at each step until none remain."""
    mae_cache = _score_with_lookahead(training, initial_spec, generate_candidates)
    step = Step(None, initial_spec, mae_cache[_spec_cache_key(initial_spec)])
    yield step

    while step.mae is not None and (candidates := generate_candidates(step.spec)):
        if not all(
            _spec_cache_key(candidate) in mae_cache for candidate in candidates.values()
        ):
            mae_cache |= _score_with_lookahead(training, step.spec, generate_candidates)
        maes = {
            term: mae_cache[_spec_cache_key(candidate)]
            for term, candidate in candidates.items()
        }
        best_mae = min(maes.values())
        term = min(
            term
            for term in candidates
            if not is_worse_beyond_tolerance(maes[term], best_mae, _TIE_TOLERANCE)
        )
        step = Step(term, candidates[term], maes[term])
        yield step


def _score_with_lookahead(
    training: TrainingSet, spec: ModelSpec, generate_candidates: _CandidateGenerator
) -> dict[frozenset, float | None]:
    """Return the MAEs of ``spec``, its candidates and those along the predicted search path."""
    summary = training.summary
    fits = {spec: summary.fit_folds(spec)}

    def fit_and_estimate_error(candidate: ModelSpec) -> float:
        """Store the per-fold fits of ``candidate`` and estimate its held-out error.

        Uses generalised cross-validation (Golub, Heath and Wahba, 1979).
        """
        if candidate.is_baseline:
            fits[candidate] = summary.fit_folds(candidate)
            return math.inf
        designs = {
            fold: summary.design(candidate, fold) for fold in summary.testable_folds
        }
        fits[candidate] = {fold: design.model() for fold, design in designs.items()}
        return sum(
            design.squared_error / (design.moments.n_rows - design.rank) ** 2
            for design in designs.values()
        )

    for _ in range(STEPS_PER_PASS):
        if candidates := generate_candidates(spec).values():
            spec = min(candidates, key=fit_and_estimate_error)
    return {
        _spec_cache_key(score.spec): score.mae
        for score in score_fits(training, list(fits.items()))
    }


def _spec_cache_key(spec: ModelSpec) -> frozenset:
    """Return a cache key made of the terms and interactions that determine a model's error.

    The key ignores order, so lookahead scores are reused when steps occur in a different order.
    """
    return frozenset([*spec.term_names, *spec.crosses])
