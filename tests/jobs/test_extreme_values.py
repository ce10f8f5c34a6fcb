"""Check that an extreme outlier in the training data causes no loss of numerical precision."""

from __future__ import annotations

import numpy as np
import pytest

from plumbline.housing.candidates import CORE_FEATURES
from plumbline.housing.schema import SALE_COLUMNS
from plumbline.plans import fits, streams, validation
from plumbline.sources.models import load_model
from plumbline.streaming.batches import Pace
from tests.support import brute_force
from tests.support.exact import ExactFit
from tests.support.frames import assert_rows_equal
from tests.support.made_up_market import (
    generate_sales,
    write_market_tables,
    write_parquet,
)


def sales_with_overrides(overrides: dict) -> list[dict]:
    sales = generate_sales(np.random.default_rng(1), 500)
    sales[100].update(dict.fromkeys(CORE_FEATURES, 5), sale_price=2e5, **overrides)
    return sales


def read_priced_sales(data_dir: str):
    return brute_force.prepare_priced_sales(brute_force.read(data_dir, "home_sales"))


@pytest.mark.parametrize(
    "changes",
    [
        {"year_built": 99_999_999},
        {"year_built": 999_999_999},
        {"lot_area": 10**11},
        {"lot_area": 10**12},
        {"lot_area": 10**17},
        {"lot_area": 10**11, "neighborhood": "Alone"},
    ],
    ids=str,
)
def test_full_model_matches_exact_solution(spark, tmp_path, changes):
    data_dir = write_market_tables(tmp_path, sales_with_overrides(changes))
    expected = ExactFit(
        read_priced_sales(data_dir), brute_force.ladder(data_dir)["M5"]
    ).coefficients()
    coefficients_df = (
        fits.ladder_fit(spark, data_dir).where("model = 'M5'").drop("model")
    )
    assert_rows_equal(coefficients_df, expected.items(), rel=1e-9, abs_tol=0)


def test_ols_matches_exact_solution_with_two_outliers_in_one_row(spark, tmp_path):
    data_dir = write_market_tables(
        tmp_path, sales_with_overrides({"lot_area": 10**14, "gr_liv_area": 10**13})
    )
    complete_cases = read_priced_sales(data_dir).dropna(subset=list(CORE_FEATURES))
    expected = ExactFit(complete_cases, brute_force.Spec(CORE_FEATURES)).coefficients()
    assert_rows_equal(
        fits.ols_fit(spark, data_dir).drop("n_rows"), expected.items(), rel=1e-9
    )


def test_totals_stay_collinear_with_extreme_component(spark, tmp_path):
    floors = {"first_flr_sf": 10**13, "second_flr_sf": 7, "low_qual_fin_sf": 0}
    basement = {
        "bsmt_fin_sf1": 1,
        "bsmt_fin_sf2": 2,
        "bsmt_unf_sf": 3,
        "total_bsmt_sf": 6,
    }
    data_dir = write_market_tables(
        tmp_path,
        sales_with_overrides({**floors, **basement, "gr_liv_area": 10**13 + 7}),
    )
    coefficients_df = (
        fits.ols_collinear(spark, data_dir).toPandas().set_index("feature")
    )
    assert set(coefficients_df["design_rank"]) == {6}

    # The minimum-norm solution is orthogonal to the null space of the design matrix.
    slopes = coefficients_df["coefficient"]
    assert slopes[list(floors)].sum() == pytest.approx(slopes["gr_liv_area"], rel=1e-9)


def test_cross_validation_and_streaming_refit_match_exact_solutions(spark, tmp_path):
    sales = sales_with_overrides({"lot_area": 10**12})
    sales[300].update(year_built=999_999_999, sale_price=1e5)
    data_dir = write_market_tables(tmp_path / "market", sales)
    sales_df = read_priced_sales(data_dir)
    spec = brute_force.ladder(data_dir)["M5"]

    expected = []
    for fold, test_df in sales_df.groupby("fold"):
        predictions = ExactFit(sales_df[sales_df["fold"] != fold], spec).predict(
            test_df
        )
        expected.append(
            (
                fold,
                *brute_force.compute_error_metrics(
                    test_df["sale_price"], predictions, 0
                )[:2],
            )
        )
    metrics_df = validation.cv_fold_metrics(spark, data_dir).where("model = 'M5'")
    assert_rows_equal(metrics_df.select("fold", "mae", "rmse"), expected, rel=1e-8)

    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    for batch_id in range(2):
        write_parquet(
            input_dir / f"{batch_id}.parquet",
            SALE_COLUMNS,
            sales[250 * batch_id :][:250],
        )
    streams.follow_sales(
        spark, str(input_dir), data_dir, output_dir, Pace(1)
    ).awaitTermination()
    coefficients = dict(load_model(spark, output_dir).named_coefficients())
    assert coefficients == pytest.approx(
        ExactFit(sales_df, spec).coefficients(), rel=1e-9, abs=0
    )
