"""Jobs that profile the sales data before model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.housing import charts
from plumbline.housing.market import HousingDataset
from plumbline.housing.schema import PRICE, SALE_KEY
from plumbline.operators import describe, levels
from plumbline.runtime import new_scratch_path
from plumbline.sources.versions import publish_table

PREVIEW_COLUMNS = (
    SALE_KEY,
    "overall_qual",
    "gr_liv_area",
    "year_built",
    "neighborhood",
    PRICE,
)


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the table shape, price distribution and constant baseline errors."""
    profile = charts.price_profile(HousingDataset(spark, data_dir).sales())
    return publish_table(profile, output_dir or new_scratch_path(spark, "profile"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preview columns for the first five sales, ordered by ID."""
    return describe.preview(
        HousingDataset(spark, data_dir).sales(), PREVIEW_COLUMNS, order_by=SALE_KEY
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column to show where imputation is needed."""
    return describe.missing_profile(HousingDataset(spark, data_dir).sales())


def codebook_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that the codebook does not allow, such as misspelled levels."""
    dataset = HousingDataset(spark, data_dir)
    return levels.find_invalid_codes(
        dataset.sales(), dataset.codebook().codes, SALE_KEY
    )


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key variable's mean, standard deviation and range, as numbers and report text."""
    return charts.key_variable_summary(HousingDataset(spark, data_dir).sales())


def sample_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample skewness of price and every numeric field."""
    dataset = HousingDataset(spark, data_dir)
    summary = describe.column_summary(
        dataset.sales(), [*dataset.codebook().numeric, PRICE]
    )
    return summary.select("field", "n_values", "skewness")


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram with 50 equal-width bins and markers for the mean and median."""
    return charts.price_histogram(HousingDataset(spark, data_dir).sales())


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of price and every numeric field, within 0.1% rank error."""
    dataset = HousingDataset(spark, data_dir)
    fields = [*dataset.codebook().numeric, PRICE]
    medians = describe.medians(
        dataset.priced_sales(spread=False), fields, rank_error=0.001
    )
    return medians.withColumnRenamed("median", "approx_median")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to anticipate the number of encoded features."""
    return describe.approx_distinct_counts(
        HousingDataset(spark, data_dir).sales(spread=True)
    )
