"""Check that jobs have well-defined results when the training or validation set is empty."""

from __future__ import annotations

import numpy as np
import pytest

from plumbline.plans import pricing, validation
from plumbline.plans.catalog import discover_jobs
from plumbline.regression.design import NoTrainingRowsError
from tests.support.brute_force import assign_folds
from tests.support.made_up_market import generate_sales, write_market_tables

JOBS_WITH_A_ROW_PER_SALE_OR_GROUP = """
    residual_report predicted_vs_actual residual_density residual_spread range_coverage
    marginal_effects grouped_metrics out_of_fold_predictions influential_sales location_effects
    neighborhood_models typical_house_quotes equal_fold_selection monthly_backtest cv_fold_metrics
""".split()


@pytest.fixture(scope="module")
def unpriced_dir(tmp_path_factory) -> str:
    sales = [
        sale | {"sale_price": None}
        for sale in generate_sales(np.random.default_rng(0), 20)
    ]
    return write_market_tables(tmp_path_factory.mktemp("unpriced"), sales)


@pytest.mark.parametrize("job", JOBS_WITH_A_ROW_PER_SALE_OR_GROUP)
def test_returns_no_rows_without_priced_sales(spark, unpriced_dir, job):
    assert discover_jobs()[job](spark, unpriced_dir).collect() == []


def test_predictions_are_null_and_final_model_raises_without_priced_sales(
    spark, unpriced_dir
):
    predictions = pricing.predict_listings(spark, unpriced_dir).collect()
    assert predictions and all(row.prediction is None for row in predictions)
    with pytest.raises(NoTrainingRowsError):
        pricing.final_model(spark, unpriced_dir)


@pytest.mark.parametrize("empty_side", ["train", "validation"])
def test_wide_model_reports_null_metrics_for_empty_split(spark, tmp_path, empty_side):
    sales = generate_sales(np.random.default_rng(0), 60)
    folds = assign_folds([sale["id"] for sale in sales])
    filtered_sales = [
        sale
        for sale, fold in zip(sales, folds)
        if (fold == 0) == (empty_side == "train")
    ]

    result_df = validation.wide_model(
        spark, write_market_tables(tmp_path, filtered_sales)
    )
    metrics_by_split = {row.side: row for row in result_df.collect()}
    empty = metrics_by_split.pop(empty_side)
    assert (empty.n_rows, empty.mae, empty.rmse, empty.r2) == (0, None, None, None)
    assert [row.n_rows > 0 for row in metrics_by_split.values()] == [True]
