"""Binned counts for histograms and scatter plots. The grid size does not grow with the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.functions.binning import bin_edges, bin_index
from plumbline.operators.rank_search import exact_quantiles
from plumbline.runtime import run_concurrently, create_local_dataframe

DEFAULT_BINS = 50

# Padding on each side of the histogram range when all values are equal.
_CONSTANT_RANGE_PADDING = 0.5


def histogram(
    df: DataFrame,
    column: str,
    bins: int = DEFAULT_BINS,
    unit: float = 1.0,
    median: float | None = None,
) -> DataFrame:
    """Count a column's finite values in equal-width bins between its minimum and maximum.

    Values are binned unscaled; the edges, mean and median are reported in multiples of ``unit``.
    Pass a precomputed ``median`` to skip the quantile search.

    Returns:
        One row per ``bin``, including empty bins, with ``low``, ``high``, ``n_rows`` and the
        column's ``mean`` and exact ``median``. Empty if the column has no finite values.
    """
    spark = df.sparkSession
    schema = (
        "bin int, low double, high double, n_rows bigint, mean double, median double"
    )
    values_df = df.where(sql.is_finite(column)).selectExpr(
        f"{sql.double(column)} AS value"
    )
    (low, high, mean), (median,) = run_concurrently(
        spark,
        values_df.selectExpr("min(value)", "max(value)", "avg(value)").first,
        lambda: (
            exact_quantiles(values_df, "value", [0.5]) if median is None else [median]
        ),
    )
    if low is None:
        return create_local_dataframe(spark, [], schema)

    edges = bin_edges(low, high, bins)
    bin_col = bin_index(F.col("value"), F.expr(sql.numbers(edges)), bins)
    counts = dict(values_df.groupBy(bin_col.alias("bin")).count().collect())
    if low == high:
        edges = bin_edges(
            low - _CONSTANT_RANGE_PADDING * unit,
            high + _CONSTANT_RANGE_PADDING * unit,
            bins,
        )
    records = [
        (
            i,
            edges[i] / unit,
            edges[i + 1] / unit,
            counts.get(i, 0),
            mean / unit,
            median / unit,
        )
        for i in range(bins)
    ]
    return create_local_dataframe(spark, records, schema)


def scatter_density(
    df: DataFrame, plots: Mapping[str, tuple[str, str]], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count points on a ``bins`` by ``bins`` grid, for all ``plots`` in the same two passes.

    Args:
        df: The input DataFrame.
        plots: Mapping from plot name to its x and y columns. Each plot uses the rows where both
            are finite, and its axis ranges are computed from those rows.
        bins: The number of bins along each axis.

    Returns:
        One row per ``plot`` and non-empty cell: ``x_bin``, ``y_bin`` and ``n_rows``.
    """
    pairs_sql = sql.array(
        f"named_struct('slot', {plot_idx}, 'x', {sql.finite(x)}, 'y', {sql.finite(y)})"
        for plot_idx, (x, y) in enumerate(plots.values())
    )
    points_df = df.selectExpr(f"inline({pairs_sql})").dropna()
    bounds_df = points_df.groupBy("slot").agg(
        *(F.array(F.min(axis), F.max(axis)).alias(axis) for axis in "xy")
    )
    bounds_by_plot = {row.slot: row for row in bounds_df.collect()}

    bin_cols = []
    for axis in "xy":
        ranges = [
            bounds_by_plot[i][axis] if i in bounds_by_plot else (0, 0)
            for i in range(len(plots))
        ]
        edges = sql.array(
            sql.numbers(bin_edges(low, high, bins)) for low, high in ranges
        )
        bin_cols.append(
            bin_index(F.col(axis), F.expr(f"{edges}[slot]"), bins).alias(f"{axis}_bin")
        )
    return (
        points_df.groupBy("slot", *bin_cols)
        .count()
        .selectExpr(
            f"{sql.texts(plots)}[slot] AS plot", "x_bin", "y_bin", "count AS n_rows"
        )
    )


def with_common_axis(df: DataFrame, x: str, y: str, padding: float) -> DataFrame:
    """Add ``axis_low`` and ``axis_high``, a padded range covering both columns' finite values."""
    columns_sql = f"{sql.finite(x)}, {sql.finite(y)}"
    low, high = df.selectExpr(
        f"min(least({columns_sql}))", f"max(greatest({columns_sql}))"
    ).first()
    return df.withColumns(
        {
            "axis_low": F.lit(low).cast("double") - padding,
            "axis_high": F.lit(high).cast("double") + padding,
        }
    )
