"""Feature engineering jobs: derived terms, imputation and encoding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from plumbline.housing.candidates import (
    DEFAULT_MODEL_SPECS,
    DERIVED_TERMS,
    MAIN_FIELDS,
    CATEGORICAL_FEATURES,
    PREMIUM_FLAG,
)
from plumbline.housing.market import HousingDataset
from plumbline.housing.schema import LISTING_KEY, PRICE, SALE_KEY
from plumbline.operators import columns, levels
from plumbline.regression import preprocessing
from plumbline.regression.encoding import to_sparse_entries
from plumbline.regression.spec import ModelSpec
from plumbline.runtime import new_scratch_path
from plumbline.sources.versions import publish_table


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish sales with squared terms, interactions and the premium flag; return those terms."""
    terms = list(DERIVED_TERMS.values())
    terms.insert(terms.index(DERIVED_TERMS["premium_x_area"]), PREMIUM_FLAG)
    features = columns.add_terms(
        HousingDataset(spark, data_dir).sales(spread=True), terms
    )
    published_df = publish_table(
        features, output_dir or new_scratch_path(spark, "features")
    )
    return published_df.select(SALE_KEY, *(term.name for term in terms))


def select_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[ModelSpec] = DEFAULT_MODEL_SPECS,
) -> DataFrame:
    """Publish the training view with listing-time features only, and return its main fields.

    Raises:
        LeakageError: One of the ``models`` uses a field that is only available at closing.
    """
    dataset = HousingDataset(spark, data_dir)
    codebook = dataset.codebook()
    for spec in models:
        spec.refuse(codebook.closing_fields)

    training_cols = [SALE_KEY, *codebook.listing_fields().fields, PRICE]
    training_df = columns.select_features(dataset.sales(spread=True), training_cols)
    published_df = publish_table(
        training_df, output_dir or new_scratch_path(spark, "training-view")
    )
    return columns.select_columns(published_df, [SALE_KEY, *MAIN_FIELDS, PRICE])


def fill_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast categorical fields to strings and fill nulls with the ``Missing`` level."""
    dataset = HousingDataset(spark, data_dir)
    fields = dataset.codebook().categorical
    return levels.fill_category(
        columns.select_columns(dataset.sales(), [SALE_KEY, *fields]), fields
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric terms in the listings with exact medians computed from the sales."""
    dataset = HousingDataset(spark, data_dir)
    numeric_spec = replace(dataset.spec(), categorical=())
    encoder = preprocessing.fit_encoder(
        dataset.priced_sales(spread=False), numeric_spec
    )
    return encoder.impute(dataset.table("listings"), keep=[LISTING_KEY])


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's active one-hot features, using levels learned from the sales."""
    dataset = HousingDataset(spark, data_dir)
    sales = dataset.priced_sales(spread=False)
    listings = dataset.table("listings")
    return levels.one_hot_encode(
        sales, listings, CATEGORICAL_FEATURES, keep=[LISTING_KEY]
    )


def design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the listings' design matrix for the full model and return its nonzero entries."""
    dataset = HousingDataset(spark, data_dir)
    encoder = preprocessing.fit_encoder(
        dataset.priced_sales(spread=False), dataset.spec()
    )
    vectors = encoder.design_matrix(dataset.table("listings"), keep=[LISTING_KEY])
    published_df = publish_table(
        vectors, output_dir or new_scratch_path(spark, "design-matrix")
    )
    return to_sparse_entries(published_df, keep=[LISTING_KEY])


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the index and name of every encoded feature in each model."""
    dataset = HousingDataset(spark, data_dir)
    return preprocessing.build_feature_catalog(
        dataset.priced_sales(spread=False), dataset.ladder()
    )


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing levels absent from priced sales; these are scored as the reference level."""
    dataset = HousingDataset(spark, data_dir)
    unseen_df = levels.find_unseen_levels(
        dataset.priced_sales(spread=False),
        dataset.table("listings"),
        CATEGORICAL_FEATURES,
        LISTING_KEY,
    )
    return unseen_df.withColumnsRenamed(
        {"n_rows": "n_listings", "first_id": "first_listing_id"}
    )
