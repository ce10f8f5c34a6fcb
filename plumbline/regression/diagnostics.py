"""Prediction error diagnostics for DataFrames with ``actual`` and ``prediction`` columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import metrics, sql
from plumbline.operators.melt import aggregate_columns
from plumbline.operators.rank_bins import rank_bin

#: Standard diagnostic scatter plots, as x and y columns of ``LinearModel.residuals``.
RESIDUAL_PLOTS = {
    "residuals": ("prediction", "residual"),
    "predicted_vs_actual": ("actual", "prediction"),
}


def error_metrics(
    scored_df: DataFrame, n_features: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``mae``, ``rmse``, ``r2`` and ``adj_r2``, overall or per group."""
    actual = F.col("actual")
    prediction = F.col("prediction")
    return scored_df.groupBy(*sql.quote_identifiers(by)).agg(
        F.count("*").alias("n_rows"),
        metrics.mae(actual, prediction).alias("mae"),
        metrics.rmse(actual, prediction).alias("rmse"),
        metrics.r2(actual, prediction).alias("r2"),
        metrics.adjusted_r2(actual, prediction, n_features).alias("adj_r2"),
    )


def residual_spread(scored_df: DataFrame, key: str, n_bins: int = 10) -> DataFrame:
    """Summarize errors in equal-frequency bins of ascending prediction, breaking ties by ``key``.

    Returns:
        One row per nonempty bin, with ``band`` (1-based), ``n_rows``, ``mean_prediction``,
        ``mean_actual``, ``mae`` and ``residual_std``.
    """

    def get_bin_boundaries(n_rows: int) -> list[int]:
        return [(n_rows * i + n_bins - 1) // n_bins for i in range(1, n_bins)]

    actual = F.col("actual")
    prediction = F.col("prediction")
    bin_number = rank_bin(scored_df, ["prediction"], key, get_bin_boundaries) + 1
    return scored_df.groupBy(bin_number.alias("band")).agg(
        F.count("*").alias("n_rows"),
        F.avg(prediction).alias("mean_prediction"),
        F.avg(actual).alias("mean_actual"),
        metrics.mae(actual, prediction).alias("mae"),
        F.stddev_samp(actual - prediction).alias("residual_std"),
    )


def range_coverage(
    scored_df: DataFrame, half_width: float, by: Sequence[str] = ()
) -> DataFrame:
    """Count the actual values below, inside and above ``prediction +/- half_width``."""
    actual = F.col("actual")
    prediction = F.col("prediction")
    low = prediction - half_width
    high = prediction + half_width
    n_inside = F.count_if(actual.between(low, high))
    return scored_df.groupBy(*sql.quote_identifiers(by)).agg(
        F.count_if(actual < low).alias("n_below"),
        n_inside.alias("n_inside"),
        F.count_if(actual > high).alias("n_above"),
        F.try_divide(n_inside, F.count("*")).alias("coverage"),
    )


def approx_error_quantiles(
    scored_df: DataFrame,
    prediction_cols: Mapping[str, str],
    percentiles: Sequence[int],
    relative_error: float = 0.0005,
) -> DataFrame:
    """Estimate the interval ``half_width`` needed to cover ``pct`` percent of the actual values.

    Args:
        scored_df: A DataFrame with ``actual`` and one prediction column per model.
        prediction_cols: A mapping from model name to prediction column.
        percentiles: The absolute error percentiles to estimate, from 0 to 100.
        relative_error: The maximum rank error of an estimate, as a fraction of the row count.
    """
    errors = {
        name: f"abs(actual - {sql.quote_identifier(column)})"
        for name, column in prediction_cols.items()
    }
    quantiles = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], round(1 / relative_error)
    )
    statistics = [F.count("value").alias("n_rows"), quantiles.alias("half_widths")]
    return (
        aggregate_columns(scored_df, errors, "model", statistics)
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("position", "pct"))
        .selectExpr("model", "pct", "n_rows", "half_widths[position] AS half_width")
    )
