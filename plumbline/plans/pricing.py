"""Jobs that train the final model and predict prices for unsold homes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.housing.candidates import (
    MAIN_FIELDS,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    SAMPLE_HOUSE,
)
from plumbline.housing.market import HousingDataset
from plumbline.housing.schema import (
    CLOSING_FIELDS,
    LISTING_KEY,
    PRICE,
    SALE_KEY,
    sale_schema,
)
from plumbline.operators.columns import select_columns
from plumbline.operators.levels import fill_category
from plumbline.operators.typical import (
    find_out_of_range_values,
    compute_medians_and_modes,
)
from plumbline.regression.explaining import explain
from plumbline.regression.model import LinearModel
from plumbline.regression.quoting import quote_requests
from plumbline.runtime import run_concurrently, new_scratch_path
from plumbline.sources.json_records import conform_json
from plumbline.sources.models import load_model, save_model
from plumbline.sources.tables import write_table
from plumbline.sources.versions import new_version, publish_table


def train_final_model(
    dataset: HousingDataset, model_dir: str | None = None
) -> LinearModel:
    """Select a model, refit it on all priced sales, save it, and return the reloaded model."""
    model_dir = model_dir or new_scratch_path(dataset.spark, "final-model")
    save_model(dataset.spark, dataset.selection().final_model(), model_dir)
    return load_model(dataset.spark, model_dir)


def final_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the final model; return its coefficients, imputation values and CV MAE."""
    model = train_final_model(HousingDataset(spark, data_dir), output_dir)
    coefficients = model.coefficient_table(spark).select(
        "feature", "model", "coefficient", "fill_value"
    )
    return coefficients.withColumn("cv_mae", F.lit(model.cv_mae).cast("double"))


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's 25 largest coefficients by magnitude, with their signs."""
    return (
        HousingDataset(spark, data_dir)
        .selection()
        .final_model()
        .top_coefficients(spark)
    )


def predict_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all listings with the full model, even those with missing values or unseen levels."""
    dataset = HousingDataset(spark, data_dir)
    return (
        dataset.full_model()
        .predict(dataset.table("listings"))
        .select(LISTING_KEY, "prediction")
    )


def price_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-field dollar contributions to each prediction, relative to the sample house."""
    dataset = HousingDataset(spark, data_dir)
    model = dataset.selection().final_model()
    contributions = explain(
        model, dataset.table("listings"), SAMPLE_HOUSE, keep=[LISTING_KEY]
    )
    return contributions.withColumnRenamed("example_prediction", "sample_price")


def extrapolated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing values outside the training range, where squared terms extrapolate poorly."""
    dataset = HousingDataset(spark, data_dir)
    sales = dataset.priced_sales(spread=False)
    return find_out_of_range_values(
        sales, dataset.table("listings"), NUMERIC_FEATURES, LISTING_KEY
    )


def typical_house_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote a typical house per neighborhood, built from numeric medians and categorical modes."""
    dataset = HousingDataset(spark, data_dir)
    group_cols = ["neighborhood"]
    sales = fill_category(dataset.priced_sales(spread=False), group_cols)
    categorical_cols = [
        field for field in CATEGORICAL_FEATURES if field not in group_cols
    ]
    houses, selection = run_concurrently(
        spark,
        lambda: compute_medians_and_modes(
            sales, group_cols, NUMERIC_FEATURES, categorical_cols
        ),
        dataset.selection,
    )
    return selection.final_model().predict_range(houses)


def conform_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform quote requests to the sale schema, publish them, and return their main fields."""
    requests = (
        HousingDataset(spark, data_dir)
        .table("quote_requests")
        .select("request_id", "payload")
    )
    fields = [field for field in sale_schema() if field.name not in (SALE_KEY, PRICE)]
    records = conform_json(requests.distinct(), "payload", fields, keep=["request_id"])
    published_df = publish_table(
        records, output_dir or new_scratch_path(spark, "conformed-requests")
    )
    output_cols = [
        "request_id",
        "is_valid",
        *MAIN_FIELDS,
        "house_style",
        "fireplaces",
        *CLOSING_FIELDS,
    ]
    return select_columns(published_df, output_cols)


def quote_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict a price and range per request; write deduplicated ``quotes`` and ``quarantine``.

    Uses the model in ``model_dir`` if given; otherwise trains and saves the final model first.
    """
    dataset = HousingDataset(spark, data_dir)
    model = load_model(spark, model_dir) if model_dir else train_final_model(dataset)
    responses = quote_requests(
        dataset.table("quote_requests"), model, keep=["request_id"]
    ).distinct()

    with new_version(
        spark, output_dir or new_scratch_path(spark, "quotes")
    ) as version_dir:
        quotes = write_table(responses, f"{version_dir}/quotes")
        rejected_df = quotes.where("status = 'rejected'").select(
            "request_id", "rejected_payload"
        )
        write_table(rejected_df, f"{version_dir}/quarantine")
    return quotes.drop("rejected_payload")
