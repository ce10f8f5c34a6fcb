"""Iteratively refit a model, removing residual outliers such as sales at nominal prices."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.functions.statistics import IQR_MULTIPLIER, outlier_bounds
from plumbline.operators.rank_search import exact_quantiles
from plumbline.regression.fitting import fit_model
from plumbline.regression.model import LinearModel
from plumbline.regression.spec import ModelSpec
from plumbline.runtime import checkpoint, run_concurrently, create_local_dataframe
from plumbline.sources.tables import materialized


@dataclass(frozen=True)
class TrimmedFit:
    """The result of :func:`fit_trimmed`.

    Attributes:
        model: The model from the final fit.
        history: One row per fit: ``round_no``, ``n_rows``, ``low_fence``, ``high_fence``,
            ``n_outliers`` and ``mae``.
        set_aside: The key of every outlier, with the ``round_no`` of the fit that detected it.
    """

    model: LinearModel
    history: DataFrame
    set_aside: DataFrame


def fit_trimmed(
    df: DataFrame,
    spec: ModelSpec,
    target: str,
    key: str,
    max_fits: int = 5,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> TrimmedFit:
    """Fit a model, permanently drop rows whose residuals are IQR outliers, and refit.

    Each fit recomputes its medians and levels. Iteration stops when a fit has no outliers, or after
    ``max_fits`` fits. Each fit's residuals are materialized and replace the previous ones. This
    truncates the lineage, so the query plan does not grow with each iteration and losing an
    executor does not force recomputation from the first fit.
    """
    if max_fits < 1:
        raise ValueError("max_fits must be at least 1.")
    columns = sql.quote_identifiers(dict.fromkeys([key, target, *spec.fields]))
    remaining_df = df.where(sql.is_finite(target)).selectExpr(*columns)
    history, outlier_dfs = [], []

    with ExitStack() as stack:
        for round_no in range(1, max_fits + 1):
            model = fit_model(remaining_df, spec, target)
            scored_df = model.residuals(remaining_df).selectExpr(*columns, "residual")
            with stack.pop_all():
                scored_df = stack.enter_context(materialized(scored_df))
            low, high = outlier_bounds(
                *exact_quantiles(scored_df, "residual", [0.25, 0.75]), iqr_multiplier
            )

            is_inlier = F.col("residual").between(low, high)
            outlier_df = scored_df.where(~is_inlier).selectExpr(
                sql.quote_identifier(key), f"{round_no} AS round_no"
            )
            metrics_df = scored_df.agg(F.count_if(~is_inlier), F.avg(F.abs("residual")))
            outlier_df, (n_outliers, mae) = run_concurrently(
                df.sparkSession, partial(checkpoint, outlier_df), metrics_df.first
            )
            history.append((round_no, model.n_rows, low, high, n_outliers, mae))
            outlier_dfs.append(outlier_df)
            if not n_outliers:
                break
            remaining_df = scored_df.where(is_inlier).drop("residual")

    all_outliers_df = reduce(DataFrame.union, outlier_dfs).hint("rebalance")
    schema = (
        "round_no int, n_rows bigint, low_fence double, high_fence double, "
        "n_outliers bigint, mae double"
    )
    return TrimmedFit(
        model, create_local_dataframe(df.sparkSession, history, schema), all_outliers_df
    )
