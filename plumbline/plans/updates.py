"""Jobs that upsert new sales and corrections into the training table and retrain the model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.housing.candidates import MAIN_FIELDS
from plumbline.housing.market import HousingDataset
from plumbline.housing.schema import CLOSING_FIELDS, PRICE, SALE_KEY, VERSION_ORDER
from plumbline.operators.columns import nullify_non_finite, select_columns
from plumbline.operators.upsert import upsert
from plumbline.regression.fitting import fit_model
from plumbline.regression.inference import compare_coefficients
from plumbline.runtime import run_concurrently, new_scratch_path
from plumbline.sources.models import save_model
from plumbline.sources.tables import materialized
from plumbline.sources.versions import (
    publish_table,
    list_published_versions,
    read_published,
)


def sale_feed_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the published training table; return each sale's main fields and origin.

    The table is initialized from the sales and tracks each row's source message, so feeds can be
    merged into the same ``output_dir`` repeatedly, incrementally and in any order.
    """
    dataset = HousingDataset(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "merged-sales")
    is_published = bool(list_published_versions(spark, output_dir))
    target_df = (
        read_published(spark, output_dir)
        if is_published
        else dataset.sales(spread=True)
    )

    merged_df = upsert(target_df, dataset.table("sale_feed"), SALE_KEY, VERSION_ORDER)
    published_df = publish_table(nullify_non_finite(merged_df), output_dir)
    return select_columns(
        published_df, [SALE_KEY, *MAIN_FIELDS, *CLOSING_FIELDS, PRICE, "origin"]
    )


def refit_after_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the full model on the merged sales and compare the old and new coefficients.

    The new model is saved as the latest version, and the old one is kept as the previous version.
    """
    dataset = HousingDataset(spark, data_dir)
    spec = dataset.spec()
    required_cols = [SALE_KEY, *spec.fields, PRICE]
    sales = select_columns(dataset.sales(spread=True), required_cols)
    feed = select_columns(dataset.table("sale_feed"), [*required_cols, *VERSION_ORDER])
    with materialized(
        select_columns(upsert(sales, feed, SALE_KEY, VERSION_ORDER), required_cols)
    ) as merged_df:
        old_model, new_model = run_concurrently(
            spark, *(partial(fit_model, df, spec, PRICE) for df in (sales, merged_df))
        )

    output_dir = output_dir or new_scratch_path(spark, "full-model")
    if not list_published_versions(spark, output_dir):
        save_model(spark, old_model, output_dir)
    save_model(spark, new_model, output_dir)
    return compare_coefficients(spark, old_model, new_model)
