"""Cross-validate each term individually, including high-cardinality categorical terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.operators.levels import melt_categories
from plumbline.operators.lookup import Lookup
from plumbline.operators.melt import label
from plumbline.regression.spec import ModelSpec
from plumbline.regression.validation import cross_validate
from plumbline.runtime import checkpoint, run_concurrently


def screen_terms(
    df: DataFrame, pool: ModelSpec, target: str, folds: Column
) -> dict[str, float | None]:
    """Return the cross-validated MAE of a single-term model for each term of ``pool``.

    Numeric terms share one cross-validation run, and categorical terms share one join.
    """
    numeric_specs = ModelSpec(pool.name, pool.numeric).single_terms()
    numeric_scores, categorical_maes = run_concurrently(
        df.sparkSession,
        lambda: cross_validate(df, numeric_specs, target, folds),
        lambda: (
            _screen_categorical_terms(df, pool.categorical, target, folds)
            if pool.categorical
            else {}
        ),
    )
    return {score.spec.name: score.mae for score in numeric_scores} | categorical_maes


def _screen_categorical_terms(
    df: DataFrame, fields: Sequence[str], target: str, folds: Column
) -> dict[str, float | None]:
    """Return the cross-validated MAE of each categorical field.

    Least squares on one such field predicts each level's training mean, so no matrix is needed.
    """
    valid_df = df.where(sql.is_finite(target))
    with_folds_df = valid_df.withColumns(
        {"_fold": folds, "_actual": F.expr(sql.double(target))}
    )
    melted_df = melt_categories(with_folds_df, fields, keep=["_fold", "_actual"])
    group_keys = ["field", "level_name", "_fold"]
    agg_exprs = [F.count("*").alias("n"), F.sum("_actual").alias("total")]
    totals_df = checkpoint(melted_df.groupBy(group_keys).agg(*agg_exprs))

    # Window partitions are small: each level has at most one row per fold.
    level_window = Window.partitionBy("field", "level_name")
    out_of_fold_mean = F.try_divide(
        *(F.sum(name).over(level_window) - F.col(name) for name in ("total", "n"))
    )
    fallback_lookup = Lookup(_reference_level_means(totals_df), ["field", "_fold"])
    means_df = fallback_lookup.attach(totals_df).select(
        *group_keys, F.coalesce(out_of_fold_mean, "first_mean").alias("mean")
    )

    by_fold = Lookup(means_df, group_keys).attach(melted_df).groupBy("field", "_fold")
    mae_df = (
        by_fold.agg(F.expr("avg(abs(_actual - mean)) AS mae"))
        .groupBy("field")
        .avg("mae")
    )
    return dict.fromkeys(fields) | dict(label(mae_df, "field", fields).collect())


def _reference_level_means(totals_df: DataFrame) -> DataFrame:
    """Return the reference level's training mean for each field and held-out fold.

    Unseen levels are scored as the reference level, which is the first training level in sort
    order. It also sorts first in every training fold that contains it, so only each fold's first
    level needs to be considered.
    """
    first_level = F.min(
        F.struct("level_name", "n", "total", F.col("_fold").alias("other"))
    )
    first_levels_df = totals_df.groupBy("field", "_fold").agg(first_level.alias("own"))
    return (
        first_levels_df.withColumn(
            "firsts", F.collect_list("own").over(Window.partitionBy("field"))
        )
        .selectExpr("field", "_fold", "inline(firsts)")
        .where("other != _fold")
        .groupBy("field", "_fold", "level_name")
        .agg(F.expr("sum(total) / sum(n) AS mean"))
        .groupBy("field", "_fold")
        .agg(F.min_by("mean", "level_name").alias("first_mean"))
    )
