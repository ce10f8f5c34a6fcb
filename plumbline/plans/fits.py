"""Jobs for model fitting and coefficient analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plumbline.housing.candidates import CORE_FEATURES, PREMIUM_FLAG
from plumbline.housing.market import HousingDataset, sale_folds
from plumbline.housing.schema import PRICE, SALE_KEY
from plumbline.operators.correlation import pairwise_correlations
from plumbline.operators.levels import fill_category
from plumbline.regression import inference
from plumbline.regression.design import NoTrainingRowsError
from plumbline.regression.fitting import fit_complete_rows, summarize
from plumbline.regression.fixed_effects import fit_fixed_effects
from plumbline.regression.grouped import fit_by_group
from plumbline.regression.spec import ModelSpec
from plumbline.regression.trimming import fit_trimmed
from plumbline.runtime import new_scratch_path, create_local_dataframe
from plumbline.sources.models import write_model
from plumbline.sources.tables import write_table
from plumbline.sources.versions import new_version

#: Floor areas and their total, followed by basement areas and their total.
AREA_FIELDS = (
    "first_flr_sf",
    "second_flr_sf",
    "low_qual_fin_sf",
    "gr_liv_area",
    "bsmt_fin_sf1",
    "bsmt_fin_sf2",
    "bsmt_unf_sf",
    "total_bsmt_sf",
)

#: Minimum number of priced sales required to fit a per-neighborhood model.
MIN_NEIGHBORHOOD_SALES = 30


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of price on the core features, using complete cases only."""
    return _fit_complete_cases(HousingDataset(spark, data_dir), CORE_FEATURES).drop(
        "design_rank"
    )


def ols_collinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on collinear area fields; return minimum-norm coefficients and matrix rank."""
    return _fit_complete_cases(HousingDataset(spark, data_dir), AREA_FIELDS).drop(
        "n_rows"
    )


def ladder_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each candidate model on all priced sales and return the coefficients."""
    dataset = HousingDataset(spark, data_dir)
    specs = dataset.ladder()
    summary = summarize(dataset.priced_sales(), specs, PRICE)
    rows = [
        (spec.name, *named_coef)
        for spec in specs
        for named_coef in summary.fit(spec).named_coefficients()
    ]
    return create_local_dataframe(
        spark, rows, "model string, feature string, coefficient double"
    )


def neighborhood_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the core model per neighborhood to compare coefficients across locations."""
    dataset = HousingDataset(spark, data_dir)
    sales = fill_category(dataset.sales(), ["neighborhood"])
    return fit_by_group(
        sales, dataset.spec("M2"), PRICE, ["neighborhood"], MIN_NEIGHBORHOOD_SALES
    )


def trimmed_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the full model without outliers, and save the final fit and the excluded sales."""
    dataset = HousingDataset(spark, data_dir)
    trimmed_fit = fit_trimmed(dataset.priced_sales(), dataset.spec(), PRICE, SALE_KEY)
    with new_version(
        spark, output_dir or new_scratch_path(spark, "trimmed-model")
    ) as version_dir:
        write_table(trimmed_fit.set_aside, f"{version_dir}/set_aside")
        write_model(spark, trimmed_fit.model, version_dir)
    return trimmed_fit.history


def location_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit price with two-way fixed effects: neighborhood by year built, and month of sale."""
    location_cols = ["neighborhood", "year_built"]
    month_cols = ["yr_sold", "mo_sold"]
    sales = fill_category(HousingDataset(spark, data_dir).sales(), ["neighborhood"])
    fitted_df = fit_fixed_effects(
        sales.dropna(subset=location_cols + month_cols),
        PRICE,
        ["overall_qual", "gr_liv_area"],
        location_cols,
        month_cols,
    )
    return fitted_df.selectExpr(SALE_KEY, f"{PRICE} AS actual", "fitted")


def coefficient_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the full model's coefficients vary across cross-validation folds."""
    dataset = HousingDataset(spark, data_dir)
    sales = dataset.priced_sales()
    spec = dataset.spec()
    return inference.compute_coefficient_stability(sales, spec, PRICE, sale_folds())


def coefficient_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classical and heteroskedasticity-robust standard errors for the full model."""
    dataset = HousingDataset(spark, data_dir)
    return inference.compute_standard_errors(
        dataset.priced_sales(), dataset.spec(), PRICE
    )


def influential_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model's influential sales, measured by leverage and Cook's distance."""
    dataset = HousingDataset(spark, data_dir)
    influence_df = inference.compute_influence(
        dataset.priced_sales(), dataset.spec(), PRICE, SALE_KEY
    )
    return influence_df.where("is_influential").drop("is_influential")


def marginal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full model's marginal effects of quality and living area for each sale."""
    dataset = HousingDataset(spark, data_dir)
    fields = {"quality_effect": "overall_qual", "area_effect": "gr_liv_area"}
    effects = dataset.full_model().marginal_effects(
        dataset.priced_sales(spread=False), fields
    )
    return effects.select(SALE_KEY, *fields)


def term_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the full model's numeric terms to detect redundancy."""
    dataset = HousingDataset(spark, data_dir)
    return pairwise_correlations(
        dataset.priced_sales(spread=False), dataset.spec().numeric
    )


def collinearity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure collinearity in the full model plus the premium flag, marking redundant features."""
    dataset = HousingDataset(spark, data_dir)
    spec = dataset.spec().plus(ModelSpec("full model with flag", [PREMIUM_FLAG]))
    return inference.check_collinearity(dataset.priced_sales(), spec, PRICE)


def _fit_complete_cases(dataset: HousingDataset, fields: Sequence[str]) -> DataFrame:
    """Return complete-case coefficients, or an empty DataFrame if no row is complete."""
    try:
        model = fit_complete_rows(dataset.priced_sales(), fields, PRICE)
        rows = [
            (*named_coef, model.n_rows, model.rank)
            for named_coef in model.named_coefficients()
        ]
    except NoTrainingRowsError:
        rows = []
    schema = "feature string, coefficient double, n_rows bigint, design_rank int"
    return create_local_dataframe(dataset.spark, rows, schema)
