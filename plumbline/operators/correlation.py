"""Correlations of numeric fields with the target and with each other."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.functions.statistics import CONSTANT_TOLERANCE, is_non_constant
from plumbline.functions.terms import Term
from plumbline.operators.gram import as_matrix, gram_matrix
from plumbline.operators.melt import aggregate_columns, label, melt
from plumbline.operators.rank_search import RankSearch, Series, quantile_ranks
from plumbline.runtime import create_local_dataframe


def complete_pairs(
    df: DataFrame, features: Sequence[str], target: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``keep``, target, ``feature`` and ``x``, where ``x`` and the target are finite."""
    valid_df = df.where(sql.is_finite(target))
    pairs_df = melt(
        valid_df, map(sql.finite, features), "feature", "x", [*keep, target]
    )
    return label(pairs_df.where("x IS NOT NULL"), "feature", features)


def simple_ols(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Fit a simple linear regression of the target on each feature, using its complete pairs.

    Returns:
        Per ``feature``: ``n_pairs``, ``x_low``, ``x_high``, ``slope``, ``intercept``, Pearson's
        ``r`` and ``r2``. The fit is null for a constant feature, and the correlation is null if
        either the feature or the target is constant.
    """
    x = F.col("value")
    y = F.when(x.isNotNull(), F.col("_target"))
    covariance = F.when(is_non_constant(y), F.covar_pop(x, y))
    slope = F.when(
        is_non_constant(x),
        F.try_divide(F.coalesce(covariance, F.lit(0.0)), F.var_pop(x)),
    )
    r = F.when(
        is_non_constant(x),
        F.try_divide(covariance, F.sqrt(F.var_pop(x)) * F.stddev_pop(y)),
    )
    statistics = [
        F.count(x).alias("n_pairs"),
        F.min(x).alias("x_low"),
        F.max(x).alias("x_high"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        r.alias("r"),
    ]
    valid_df = df.where(sql.is_finite(target)).withColumn(
        "_target", F.expr(sql.double(target))
    )
    feature_exprs = {feature: sql.double(feature) for feature in features}
    fits_df = aggregate_columns(
        valid_df, feature_exprs, "feature", statistics, keep=["_target"]
    )
    return fits_df.withColumn("r2", F.col("r") * F.col("r"))


def rank_correlations(df: DataFrame, fields: Sequence[str], target: str) -> DataFrame:
    """Rank fields from 1 by descending absolute correlation with the target, nulls last."""
    # An unpartitioned window is safe here because there is only one row per field.
    rank_window = Window.orderBy(F.abs("r").desc_nulls_last(), "field")
    return (
        simple_ols(df, fields, target)
        .selectExpr("feature AS field", "n_pairs", "r")
        .withColumn("strength_rank", F.row_number().over(rank_window))
    )


def trend_line(fits_df: DataFrame, points: int = 300) -> DataFrame:
    """Evaluate each :func:`simple_ols` fit at evenly spaced points from ``x_low`` to ``x_high``."""
    if points < 2:
        raise ValueError("A line needs at least two points.")
    return (
        fits_df.where("slope IS NOT NULL")
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn(
            "x", F.expr(f"x_low + point_no * (x_high - x_low) / {points - 1:d}")
        )
        .selectExpr("feature", "point_no", "x", "intercept + slope * x AS fitted")
    )


def pairwise_correlations(df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Compute Pearson's ``r`` for each pair of terms over the ``n_pairs`` rows that have both.

    With missing values set to 0, the Gram matrix of the presence indicators, values and squares
    contains the sums for every pair, so rows need not be exploded per pair. A first pass finds
    values to center on for numerical stability.
    """
    n_terms = len(terms)
    vectors_df = df.selectExpr(f"{sql.array(term.product for term in terms)} AS values")
    search = RankSearch(vectors_df, "values", n_terms, quantile_ranks(0.5))
    centers = np.array([search.quantile(Series(i), 0.5) or 0.0 for i in range(n_terms)])

    def expand_batch(batch: pa.RecordBatch) -> np.ndarray:
        values = as_matrix(batch["values"])
        is_present = np.isfinite(values)
        centered = np.where(is_present, values - centers, 0.0)
        return np.hstack([is_present, centered, centered**2])

    blocks = gram_matrix(vectors_df, expand_batch, 3 * n_terms).reshape(
        3, n_terms, 3, n_terms
    )

    # Entry [a, b] of each matrix aggregates term a over the rows where term b is also present.
    counts, sums, squares, products = (
        blocks[i, :, j] for i, j in [(0, 0), (1, 0), (2, 0), (1, 1)]
    )
    means = sums / np.maximum(counts, 1)
    squared_deviations = squares - sums * means
    is_defined = squared_deviations > CONSTANT_TOLERANCE * squares
    is_defined &= is_defined.T
    scales = np.sqrt(np.where(is_defined, squared_deviations, 1.0))
    r = (products - sums * means.T) / (scales * scales.T)

    records = [
        (
            terms[a].name,
            terms[b].name,
            int(counts[a, b]),
            r[a, b] if is_defined[a, b] else None,
        )
        for a, b in combinations(range(n_terms), 2)
    ]
    schema = "term_a string, term_b string, n_pairs bigint, r double"
    return create_local_dataframe(df.sparkSession, records, schema)
