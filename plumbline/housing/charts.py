"""Build the tables for the study's data profile and ten charts from any sales DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.functions.formatting import TWO_DECIMALS, WHOLE_NUMBER
from plumbline.housing.candidates import CORE_FEATURES, CATEGORICAL_FEATURES
from plumbline.housing.schema import PRICE, THOUSAND
from plumbline.operators import boxplots, correlation, density, describe
from plumbline.operators.columns import rescale
from plumbline.regression.diagnostics import RESIDUAL_PLOTS
from plumbline.regression.selection import Selection
from plumbline.runtime import checkpoint, run_concurrently, create_local_dataframe
from plumbline.sources.reports import write_report

#: Maps each report table to its chart number.
CHART_NUMBERS = {
    "target_distribution": 1,
    "top_predictor": 2,
    "residuals": 3,
    "predicted_vs_actual": 4,
    "model_mae": 5,
    "model_r2": 6,
    "summary_statistics": 7,
    "correlations": 8,
    "coefficients": 9,
    "numeric_panels": 10,
    "category_panels": 10,
}

#: Variables in the summary table, followed by the small-scale subset formatted with decimals.
KEY_VARIABLES = (
    PRICE,
    "overall_qual",
    "gr_liv_area",
    "total_bsmt_sf",
    "garage_cars",
    "year_built",
    "lot_area",
    "full_bath",
)
SMALL_SCALE_VARIABLES = ("overall_qual", "garage_cars", "full_bath")

#: The feature with a dedicated scatter plot, and the features plotted with trend lines.
TOP_PREDICTOR = "overall_qual"
TREND_FEATURES = ("gr_liv_area", "overall_qual", "year_built", "total_bsmt_sf")

CHARTED_COEFFICIENTS = 20


def price_profile(sales: DataFrame, median: float | None = None) -> DataFrame:
    """Return one row with the table shape, price statistics and constant-baseline errors."""
    return describe.target_summary(sales, PRICE, median=median).selectExpr(
        "n_rows",
        f"{len(sales.columns)} AS n_columns",
        "n_values AS n_priced",
        *(
            f"{name}_value AS {name}_price"
            for name in ("mean", "median", "std", "min", "max")
        ),
        "skewness",
        "baseline_mae",
        "baseline_rmse",
    )


def price_histogram(sales: DataFrame, median: float | None = None) -> DataFrame:
    """Count sales per price bin, with bin edges, mean and median in thousands."""
    counts = density.histogram(sales, PRICE, unit=THOUSAND, median=median)
    rename_map = {name: f"{name}_k" for name in ("low", "high", "mean", "median")}
    return counts.withColumnsRenamed(rename_map)


def key_variable_summary(sales: DataFrame) -> DataFrame:
    """Compute each key variable's mean, standard deviation and range, both raw and formatted."""
    is_small = F.col("field").isin(*SMALL_SCALE_VARIABLES)
    stat_cols = {name: F.col(f"{name}_value") for name in ("mean", "std", "min", "max")}
    formatted_cols = {
        f"{name}_text": F.when(is_small, TWO_DECIMALS(col)).otherwise(WHOLE_NUMBER(col))
        for name, col in stat_cols.items()
    }
    return (
        describe.column_summary(sales, KEY_VARIABLES)
        .drop("skewness")
        .withColumns(formatted_cols)
    )


def price_scatter(sales: DataFrame) -> DataFrame:
    """Compute a 2D histogram of price against each core feature."""
    plots = {feature: (feature, PRICE) for feature in CORE_FEATURES}
    return density.scatter_density(sales, plots).withColumnRenamed("plot", "feature")


def fit_price_trends(sales: DataFrame) -> DataFrame:
    """Fit a simple linear regression of price, in thousands, on each core feature."""
    return _equations(_fit_trends_in_thousands(sales))


def price_trend_points(sales: DataFrame) -> DataFrame:
    """Generate points along each trend line from :func:`fit_price_trends`."""
    return _trend_points(_fit_trends_in_thousands(sales))


def price_box_stats(sales: DataFrame) -> DataFrame:
    """Compute box plot statistics of price, in thousands, per level of each categorical feature."""
    return scale_box_stats_to_thousands(
        boxplots.box_stats(sales, CATEGORICAL_FEATURES, PRICE)
    )


def scale_box_stats_to_thousands(box_stats: DataFrame) -> DataFrame:
    """Rescale price quartiles and whiskers to thousands."""
    return rescale(
        box_stats, ["q1", "median", "q3", "whisker_low", "whisker_high"], THOUSAND, "_k"
    )


def write_charts(
    sales: DataFrame, selection: Selection, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Write every chart's table to ``<folder>/<table_name>``, for the selected model.

    Returns:
        A manifest of ``table_name``, ``chart`` and ``n_rows``, counted from the written tables.
    """
    spark = sales.sparkSession
    model = selection.final_model()
    plots = {TOP_PREDICTOR: (TOP_PREDICTOR, PRICE), **RESIDUAL_PLOTS}
    box_stats, distribution, grids, trend_fits = run_concurrently(
        spark,
        lambda: price_box_stats(sales),
        lambda: price_histogram(sales, selection.summary.target_median()),
        lambda: checkpoint(density.scatter_density(model.residuals(sales), plots)),
        lambda: checkpoint(_fit_trends_in_thousands(sales)),
    )
    grids_by_plot = {plot: grids.where(F.col("plot") == plot) for plot in plots}
    leaderboard = selection.leaderboard.table(spark)
    tables = {
        "target_distribution": distribution,
        "top_predictor": grids_by_plot[TOP_PREDICTOR].withColumnRenamed(
            "plot", "feature"
        ),
        "residuals": grids_by_plot["residuals"],
        "predicted_vs_actual": grids_by_plot["predicted_vs_actual"],
        "model_mae": leaderboard,
        "model_r2": leaderboard,
        "summary_statistics": key_variable_summary(sales),
        "correlations": _trend_points(
            trend_fits.where(F.col("feature").isin(*TREND_FEATURES))
        ),
        "coefficients": model.top_coefficients(spark, CHARTED_COEFFICIENTS),
        "numeric_panels": _equations(trend_fits),
        "category_panels": box_stats,
    }
    written_tables = write_report(spark, tables, folder, file_format)

    name_dfs = (
        df.selectExpr(f"{sql.text(name)} AS name")
        for name, df in written_tables.items()
    )
    row_counts = dict(
        reduce(DataFrame.union, name_dfs).groupBy("name").count().collect()
    )
    manifest = [
        (name, chart, row_counts.get(name, 0)) for name, chart in CHART_NUMBERS.items()
    ]
    return create_local_dataframe(
        spark, manifest, "table_name string, chart int, n_rows bigint"
    )


def _fit_trends_in_thousands(sales: DataFrame) -> DataFrame:
    return correlation.simple_ols(
        rescale(sales, [PRICE], THOUSAND), CORE_FEATURES, PRICE
    )


def _equations(trend_fits: DataFrame) -> DataFrame:
    return trend_fits.drop("x_low", "x_high")


def _trend_points(trend_fits: DataFrame) -> DataFrame:
    return correlation.trend_line(trend_fits).withColumnRenamed("fitted", "fitted_k")
