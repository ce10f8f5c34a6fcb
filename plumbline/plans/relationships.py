"""Jobs for bivariate analysis of price against individual features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions import sql
from plumbline.housing import charts
from plumbline.housing.candidates import CORE_FEATURES, CATEGORICAL_FEATURES
from plumbline.housing.market import HousingDataset
from plumbline.housing.schema import PRICE, SALE_KEY, THOUSAND
from plumbline.operators import boxplots, correlation, levels
from plumbline.operators.columns import rescale

#: Default (field, level) pairs for :func:`filter_level`.
LEVELS_OF_INTEREST = (
    ("neighborhood", "Marrowfen"),
    ("kitchen_qual", sql.MISSING_LEVEL),
)


def complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise-complete observations of each core feature and price in thousands."""
    sales = HousingDataset(spark, data_dir).sales()
    pairs = correlation.complete_pairs(sales, CORE_FEATURES, PRICE, keep=[SALE_KEY])
    scaled_df = rescale(pairs, [PRICE], THOUSAND)
    return scaled_df.selectExpr(SALE_KEY, "feature", "x", f"{PRICE} AS price_k")


def pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all numeric fields by the strength of their Pearson correlation with price."""
    dataset = HousingDataset(spark, data_dir)
    return correlation.rank_correlations(
        dataset.sales(), dataset.codebook().numeric, PRICE
    )


def simple_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple linear regression of price on each core feature and report goodness of fit."""
    return charts.fit_price_trends(HousingDataset(spark, data_dir).sales())


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each core feature's price trend line at 300 evenly spaced points."""
    return charts.price_trend_points(HousingDataset(spark, data_dir).sales())


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of each core feature against price on a 50x50 grid."""
    return charts.price_scatter(HousingDataset(spark, data_dir).sales())


def filter_level(
    spark: SparkSession,
    data_dir: str,
    wanted: tuple[tuple[str, str], ...] = LEVELS_OF_INTEREST,
) -> DataFrame:
    """Return sales matching each (field, level) pair, treating ``Missing`` as a regular level."""
    sales = HousingDataset(spark, data_dir).sales()
    filtered_dfs = [
        levels.filter_level(sales, field, level).selectExpr(
            f"{sql.text(field)} AS field",
            f"{sql.text(level)} AS level_name",
            SALE_KEY,
            f"{sql.finite(PRICE)} AS {PRICE}",
        )
        for field, level in wanted
    ]
    return reduce(DataFrame.union, filtered_dfs)


def rank_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the levels of every categorical field by exact median price."""
    dataset = HousingDataset(spark, data_dir)
    ranked_df = boxplots.rank_levels(
        dataset.sales(), dataset.codebook().categorical, PRICE
    )
    return ranked_df.selectExpr(
        "field",
        "level_name",
        "n_rows",
        "median AS median_price",
        "CAST(rank AS INT) AS price_rank",
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of price for each level of the categorical features."""
    return charts.price_box_stats(HousingDataset(spark, data_dir).sales())


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced outside the box plot whiskers for any of their category levels."""
    sales = HousingDataset(spark, data_dir).sales()
    return boxplots.box_outliers(sales, CATEGORICAL_FEATURES, PRICE, SALE_KEY)


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles within 0.5% rank error and count outliers per category level."""
    dataset = HousingDataset(spark, data_dir)
    fields = dataset.codebook().categorical
    stats = boxplots.box_stats(dataset.sales(), fields, PRICE, rank_error=0.005)
    return stats.selectExpr(
        "field", "level_name", "n_rows", "q1", "median AS q2", "q3", "n_outliers"
    )
