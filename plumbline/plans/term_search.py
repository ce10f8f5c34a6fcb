"""Cross-validated feature selection jobs for price models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.housing.candidates import CANDIDATE_INTERACTIONS
from plumbline.housing.market import HousingDataset, sale_folds
from plumbline.housing.schema import PRICE
from plumbline.regression import stepwise
from plumbline.regression.screening import screen_terms
from plumbline.regression.selection import is_worse_beyond_tolerance
from plumbline.regression.spec import ModelSpec
from plumbline.runtime import create_local_dataframe

#: Fields only available at closing, split into numeric and categorical terms.
CLOSING_TERMS = ModelSpec(
    "all", ["mo_sold", "yr_sold"], ["sale_type", "sale_condition"]
)


def single_predictor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank listing-time fields by the cross-validated MAE of their single-predictor models."""
    dataset = HousingDataset(spark, data_dir)
    candidates = dataset.codebook().listing_fields()
    mae_by_field = screen_terms(dataset.priced_sales(), candidates, PRICE, sale_folds())
    ranked_fields = sorted(
        mae_by_field, key=lambda field: (mae_by_field[field] or 0.0, field)
    )
    rows = [
        (field, mae_by_field[field], rank)
        for rank, field in enumerate(ranked_fields, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "field string, cv_mae double, mae_rank int"
    )


def term_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether dropping each term from the full model increases MAE beyond the tolerance."""
    dataset = HousingDataset(spark, data_dir)
    full_trial, *trials = stepwise.ablate_terms(
        dataset.priced_sales(), dataset.spec(), PRICE, sale_folds()
    )
    rows = [
        (
            trial.term,
            trial.mae,
            full_trial.mae,
            is_worse_beyond_tolerance(trial.mae, full_trial.mae),
        )
        for trial in trials
    ]
    schema = "term string, cv_mae double, full_cv_mae double, earns_keep boolean"
    return create_local_dataframe(spark, rows, schema)


def interaction_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each interaction omitted from the candidate models improves the full model."""
    dataset = HousingDataset(spark, data_dir)
    base_trial, *trials = stepwise.screen_additions(
        dataset.priced_sales(),
        dataset.spec(),
        CANDIDATE_INTERACTIONS,
        PRICE,
        sale_folds(),
    )
    rows = [
        (
            trial.term,
            trial.mae,
            base_trial.mae,
            is_worse_beyond_tolerance(base_trial.mae, trial.mae),
        )
        for trial in trials
    ]
    schema = "candidate string, cv_mae double, base_cv_mae double, earns_keep boolean"
    return create_local_dataframe(spark, rows, schema)


def leakage_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much leakage from closing-time fields would understate the full model's error."""
    dataset = HousingDataset(spark, data_dir)
    leakage_specs = [*CLOSING_TERMS.single_terms(), CLOSING_TERMS]
    trials = stepwise.screen_additions(
        dataset.priced_sales(), dataset.spec(), leakage_specs, PRICE, sale_folds()
    )
    base_mae = trials[0].mae
    rows = [
        (trial.term or "none", trial.mae, trial.mae / base_mae if base_mae else None)
        for trial in trials
    ]
    return create_local_dataframe(
        spark, rows, "added string, cv_mae double, mae_ratio double"
    )


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward selection on listing fields and derived terms until none improves MAE by 1%."""
    dataset = HousingDataset(spark, data_dir)
    candidates = dataset.codebook().listing_fields().plus(dataset.spec())
    steps = stepwise.forward_selection(
        dataset.priced_sales(), candidates, PRICE, sale_folds()
    )
    rows = [
        (round_no, step.term or "(baseline)", step.mae)
        for round_no, step in enumerate(steps)
    ]
    return create_local_dataframe(
        spark, rows, "round_no int, term string, cv_mae double"
    )


def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward elimination on the full model while MAE stays within 1% of the best so far."""
    dataset = HousingDataset(spark, data_dir)
    steps = stepwise.backward_elimination(
        dataset.priced_sales(), dataset.spec(), PRICE, sale_folds()
    )
    rows = [
        (round_no, step.term, len(step.spec.term_names), step.mae)
        for round_no, step in enumerate(steps)
    ]
    schema = "round_no int, removed_term string, n_terms int, cv_mae double"
    return create_local_dataframe(spark, rows, schema)
