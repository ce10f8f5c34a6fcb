"""Jobs for residual diagnostics and prediction interval coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.housing.market import HousingDataset, sale_folds
from plumbline.housing.schema import PRICE, SALE_KEY, THOUSAND
from plumbline.operators.columns import rescale
from plumbline.operators.density import scatter_density, with_common_axis
from plumbline.operators.levels import fill_category
from plumbline.regression import diagnostics
from plumbline.regression.fitting import summarize
from plumbline.regression.validation import held_out_predictions
from plumbline.runtime import checkpoint, new_scratch_path
from plumbline.sources.tables import materialized
from plumbline.sources.versions import publish_table

#: Axis padding for the predicted vs. actual plot, in thousands of dollars.
AXIS_PADDING_K = 10

#: Target coverage of held-out prices, in percent, for estimating prediction interval widths.
COVERAGE_PERCENTS = (50, 80, 95)


def residual_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the final model's prediction and residual for every priced sale."""
    scored_df = _compute_final_residuals(HousingDataset(spark, data_dir))
    return publish_table(scored_df, output_dir or new_scratch_path(spark, "residuals"))


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted prices in thousands, with shared axis limits for a y = x line."""
    scored_df = _compute_final_residuals(
        HousingDataset(spark, data_dir)
    ).withColumnRenamed("prediction", "predicted")
    pairs = rescale(
        scored_df.drop("model", "residual"), ["actual", "predicted"], THOUSAND, "_k"
    )
    plot_df = with_common_axis(pairs, "actual_k", "predicted_k", AXIS_PADDING_K)
    return plot_df.withColumnsRenamed(
        {"axis_low": "axis_low_k", "axis_high": "axis_high_k"}
    )


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the final model's two diagnostic scatter plots into counts on 50x50 grids."""
    return scatter_density(
        _compute_final_residuals(HousingDataset(spark, data_dir)),
        diagnostics.RESIDUAL_PLOTS,
    )


def residual_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the full model's residuals by prediction decile to check for heteroskedasticity."""
    dataset = HousingDataset(spark, data_dir)
    scored_df = dataset.full_model().residuals(dataset.priced_sales(spread=False))
    with materialized(
        scored_df.select(SALE_KEY, "actual", "prediction")
    ) as predictions:
        deciles = checkpoint(diagnostics.residual_spread(predictions, SALE_KEY))
    return deciles.withColumnRenamed("band", "decile")


def range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction interval coverage on held-out sales, by neighborhood."""
    dataset = HousingDataset(spark, data_dir)
    selection = dataset.selection()
    selected = selection.leaderboard.selected
    scored_df = held_out_predictions(
        dataset.priced_sales(),
        selection.summary,
        {"prediction": selected.spec},
        sale_folds(),
    )
    group_cols = ["neighborhood"]
    return diagnostics.range_coverage(
        fill_category(scored_df, group_cols), selected.mae, group_cols
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the interval widths each model needs to cover 50, 80 and 95% of held-out prices."""
    dataset = HousingDataset(spark, data_dir)
    sales = dataset.priced_sales()
    specs = dataset.ladder()
    summary = summarize(sales, specs, PRICE, sale_folds())

    specs_by_column = {f"prediction_{index}": spec for index, spec in enumerate(specs)}
    scored_df = held_out_predictions(sales, summary, specs_by_column, sale_folds())
    columns_by_model = {spec.name: column for column, spec in specs_by_column.items()}
    return diagnostics.approx_error_quantiles(
        scored_df, columns_by_model, COVERAGE_PERCENTS
    )


def _compute_final_residuals(dataset: HousingDataset) -> DataFrame:
    model = dataset.selection().final_model()
    scored_df = model.residuals(dataset.priced_sales(spread=False))
    model_name_col = F.lit(model.spec.name).alias("model")
    return scored_df.select(
        SALE_KEY, model_name_col, "actual", "prediction", "residual"
    )
