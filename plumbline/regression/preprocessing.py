"""Compute medians and levels for the full dataset and each fold's training set in shared passes.

Throughout this module, ``held_out`` is the fold to exclude from training, and ``None`` excludes
nothing. If the folds are ``chronological``, all later folds are excluded as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.functions.terms import Term
from plumbline.operators.levels import melt_categories
from plumbline.operators.melt import label
from plumbline.operators.numbering import add_row_numbers
from plumbline.operators.rank_search import RankSearch, Series, quantile_ranks
from plumbline.regression.encoding import Encoder
from plumbline.regression.packing import pack_terms
from plumbline.regression.spec import ModelSpec, merge_specs
from plumbline.runtime import (
    cached,
    checkpoint,
    run_concurrently,
    create_local_dataframe,
)


class Vocabulary:
    """The folds and categorical levels of packed rows, collected in one pass.

    Each level is stored once, which is the minimum a model needs. The first and last fold in which
    a level occurs are enough to determine which training sets contain it.
    """

    def __init__(
        self, packed_df: DataFrame, fields: Sequence[str], chronological: bool = False
    ) -> None:
        ranges = _level_fold_ranges(packed_df).toArrow().sort_by("level")
        fold_stats = ranges.filter(pc.field("position") == len(fields))
        if fold_stats["first"].null_count:
            raise ValueError("Every row needs a fold, but some folds are null.")
        self.fold_sizes = dict(
            zip(fold_stats["first"].to_pylist(), fold_stats["n"].to_pylist())
        )

        self._chronological = chronological
        self._spans = {}
        for position, field in enumerate(fields):
            field_ranges = ranges.filter(pc.field("position") == position)
            self._spans[field] = [
                field_ranges[name].to_numpy() for name in ("level", "first", "last")
            ]

    @property
    def folds(self) -> list[int]:
        """The non-empty folds, in ascending order."""
        return sorted(self.fold_sizes)

    def levels(self, field: str, held_out: int | None = None) -> list[str]:
        """Return the levels of ``field`` in the training set, in UTF-8 byte order."""
        levels, first_fold, last_fold = self._spans[field]
        if held_out is None:
            return levels.tolist()
        in_later_fold = (
            np.zeros(len(levels), bool) if self._chronological else last_fold > held_out
        )
        return levels[(first_fold < held_out) | in_later_fold].tolist()


class Medians:
    """The exact training medians of packed terms."""

    def __init__(
        self,
        packed_df: DataFrame,
        terms: Sequence[Term],
        folds: Sequence[int] = (),
        chronological: bool = False,
    ) -> None:
        self._column_of = {term.name: index for index, term in enumerate(terms)}
        fold_options = {"fold": "fold", "folds": folds, "chronological": chronological}
        self._search = RankSearch(
            packed_df, "values", len(terms), quantile_ranks(0.5), **fold_options
        )
        self._search.finish()

    def of(
        self, terms: Iterable[Term], held_out: int | None = None
    ) -> dict[str, float]:
        """Return the training median of each term, omitting terms with no training values."""
        medians = {
            term.name: self._search.quantile(
                Series(self._column_of[term.name], held_out), 0.5
            )
            for term in terms
        }
        return {name: median for name, median in medians.items() if median is not None}

    def n_values(self, term: Term, fold: int) -> int:
        """Return the number of non-missing values of ``term`` in ``fold``."""
        index = self._column_of[term.name]
        sizes = self._search.sizes
        return sizes[Series(index)] - sizes[Series(index, fold)]


@dataclass(frozen=True)
class Preprocessing:
    """The statistics needed to build a model's encoder for any held-out fold."""

    vocabulary: Vocabulary
    medians: Medians

    def encoder(self, spec: ModelSpec, held_out: int | None = None) -> Encoder:
        """Build the encoder for ``spec`` from the training set that excludes ``held_out``."""
        if held_out not in self.vocabulary.fold_sizes:
            held_out = None
        levels = {
            field: self.vocabulary.levels(field, held_out) for field in spec.categorical
        }
        return Encoder(spec, self.medians.of(spec.numeric, held_out), levels)


def fit_encoder(df: DataFrame, spec: ModelSpec) -> Encoder:
    """Fit an encoder for ``spec`` using the exact medians and levels of all rows in ``df``."""
    packed_df = pack_terms(df, spec)
    vocabulary, medians = run_concurrently(
        df.sparkSession,
        lambda: Vocabulary(packed_df, spec.categorical),
        lambda: Medians(packed_df, spec.numeric),
    )
    return Preprocessing(vocabulary, medians).encoder(spec)


def build_feature_catalog(df: DataFrame, specs: Sequence[ModelSpec]) -> DataFrame:
    """Return the ``slot``, name, term and level of every feature each model derives from ``df``.

    Levels are indexed in Spark rather than on the driver, so their cardinality is not limited.
    """
    spark = df.sparkSession
    merged_spec = merge_specs("all", specs)
    counts_expr = sql.array(f"count({term.filled()})" for term in merged_spec.numeric)
    n_values = dict(
        zip(merged_spec.term_names, df.groupBy().agg(F.expr(counts_expr)).first()[0])
    )
    if merged_spec.categorical:
        levels_df = melt_categories(df, merged_spec.categorical).distinct()
        indexed_df = add_row_numbers(
            levels_df, ["field"], ["level_name"], "place"
        ).where("place > 1")
        dummies_df = checkpoint(label(indexed_df, "field", merged_spec.categorical))
        dummy_counts = dict(dummies_df.groupBy("field").count().collect())

    numeric_features, dummy_blocks = [], []
    for spec in specs:
        fill_values = {name: 0.0 for name, n in n_values.items() if n}
        slot = 0
        for term, field in Encoder(spec, fill_values, {}).blocks():
            if field is None:
                numeric_features.append((spec.name, slot, term, term, None))
            else:
                dummy_blocks.append((spec.name, slot, field, term))
            slot += 1 if field is None else dummy_counts.get(field, 0)

    schema = "model string, slot int, feature string, term string, level_name string"
    catalog_dfs = [create_local_dataframe(spark, numeric_features, schema)]
    if dummy_blocks:
        blocks_df = create_local_dataframe(
            spark, dummy_blocks, "model string, slot int, field string, term string"
        )
        # Safe to broadcast: there is only one row per declared term.
        catalog_dfs.append(
            dummies_df.join(F.broadcast(blocks_df), "field").selectExpr(
                "model",
                "CAST(slot + place - 2 AS INT)",
                "concat_ws('_x_', concat(field, '_', level_name), term)",
                "coalesce(term, field)",
                "level_name",
            )
        )
    return reduce(DataFrame.union, catalog_dfs)


def audit_folds(df: DataFrame, spec: ModelSpec, folds: Column) -> DataFrame:
    """Report the fitted preprocessing and the number of affected held-out rows per fold and term.

    A numeric term reports its ``fill_value`` and the number of missing held-out values. A
    categorical term reports its ``n_levels``, its ``dropped_level`` and the number of held-out rows
    with a level unseen in training. Levels are aggregated in Spark, with those that occur in only
    one fold grouped by that fold.
    """
    with cached(pack_terms(df, spec, folds)) as packed_df:
        level_stats = (
            _level_fold_ranges(packed_df)
            .groupBy("position", F.expr("IF(first = last, first, NULL) AS only_in"))
            .agg(
                *map(
                    F.expr,
                    ["count(*) AS n_levels", "sum(n) AS n", "min(level) AS least"],
                )
            )
            .collect()
        )
        fold_stats = [
            row for row in level_stats if row.position == len(spec.categorical)
        ]
        fold_sizes = {row.only_in: row.n for row in fold_stats}
        medians = Medians(packed_df, spec.numeric, list(fold_sizes))

    records = []
    for fold, size in fold_sizes.items():
        fill_values = medians.of(spec.numeric, fold)
        for term in spec.numeric:
            n_missing = size - medians.n_values(term, fold)
            records.append(
                (fold, term.name, fill_values.get(term.name), None, None, n_missing)
            )
        for position, field in enumerate(spec.categorical):
            field_stats = [row for row in level_stats if row.position == position]
            training_stats = [row for row in field_stats if row.only_in != fold]
            n_levels = sum(row.n_levels for row in training_stats)
            dropped_level = min((row.least for row in training_stats), default=None)
            n_unseen = sum(row.n for row in field_stats if row.only_in == fold)
            records.append((fold, field, None, n_levels, dropped_level, n_unseen))
    schema = (
        "fold int, term string, fill_value double, n_levels int, dropped_level string, "
        "n_affected bigint"
    )
    return create_local_dataframe(df.sparkSession, records, schema)


def _level_fold_ranges(packed_df: DataFrame) -> DataFrame:
    """Return each level's row count and fold range, treating the fold as an extra field."""
    return (
        packed_df.selectExpr(
            "fold",
            "posexplode(array_append(levels, string(fold))) AS (position, level)",
        )
        .groupBy("position", "level")
        .agg(*map(F.expr, ["count(*) AS n", "min(fold) AS first", "max(fold) AS last"]))
    )
