"""End-to-end tests for the study, from CSV ingestion to a price quote, and its output tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from plumbline.housing.candidates import SAMPLE_HOUSE
from plumbline.housing.charts import CHART_NUMBERS
from plumbline.plans import exports, profiling, relationships, study
from plumbline.regression.spec import LeakageError, ModelSpec
from plumbline.sources.models import load_model
from plumbline.sources.tables import read_table
from plumbline.sources.versions import get_current_version_path, read_published
from tests.support import brute_force
from tests.support.exports import sanitize_for_csv, write_export
from tests.support.frames import assert_rows_equal
from tests.support.made_up_market import generate_sales

SALES = sanitize_for_csv(generate_sales(np.random.default_rng(2), 400))

# Deliberately corrupted lines: one too short, one empty and one with an unclosed quote.
BAD_LINES = '1,2,3\n\n4,"unclosed\n'


@pytest.fixture
def csv_dir(tmp_path) -> str:
    write_export(tmp_path / "csv" / "first.csv", SALES[:300], BAD_LINES)
    write_export(tmp_path / "csv" / "second.csv", SALES[280:])
    return str(tmp_path / "csv")


def test_load_exports_preserves_all_columns_and_duplicate_rows(spark, csv_dir):
    expected = [sale.values() for sale in SALES + SALES[280:300]]
    assert_rows_equal(exports.load_exports(spark, csv_dir), expected, rel=0, abs_tol=0)


def test_study_publishes_outputs_and_rerun_replaces_them(
    spark, csv_dir, ladder, tmp_path, caplog
):
    output_dir = str(tmp_path / "study")
    sales = brute_force.prepare_priced_sales(pd.DataFrame(SALES + SALES[280:300]))
    scores, best, selected = brute_force.leaderboard(sales, ladder)
    house = brute_force.with_terms(pd.DataFrame([SAMPLE_HOUSE]))
    (price,), mae = (
        brute_force.ReferenceModel(sales, ladder[selected]).predict(house),
        scores[selected][0],
    )
    lift_pct = 100 * (scores["M0"][0] - scores[best][0]) / scores["M0"][0]

    summary = (len(sales), best, selected, *scores[selected], lift_pct, True)
    quote = (price, price - mae, price + mae)
    assert_rows_equal(study.run_study(spark, csv_dir, output_dir), [summary + quote])
    assert read_published(spark, output_dir, "lines/outcome=quarantined").count() == 2
    assert read_published(spark, output_dir, "profile").first().n_priced == len(sales)
    assert read_published(spark, output_dir, "charts/target_distribution").count() == 50
    assert load_model(spark, output_dir).spec.name == selected

    # With a constant target, no model can beat the baseline, and the study must report that.
    write_export(
        tmp_path / "flat" / "a.csv", [sale | {"sale_price": 5.0} for sale in SALES[:50]]
    )
    rerun = study.run_study(spark, str(tmp_path / "flat"), output_dir)
    assert_rows_equal(
        rerun, [(50, "M0", "M0", 0.0, 0.0, 0.0, None, False, 5.0, 5.0, 5.0)]
    )
    assert "No model beats the constant guess" in caplog.text
    assert_rows_equal(
        read_published(spark, output_dir, "coefficients"),
        [("M0", "(intercept)", 5.0, None)],
    )
    assert read_published(spark, output_dir, "charts/coefficients").isEmpty()


def test_study_fails_on_leakage_before_writing_output(spark, csv_dir, tmp_path):
    with pytest.raises(LeakageError, match="yr_sold"):
        study.run_study(
            spark, csv_dir, str(tmp_path / "study"), [ModelSpec("m", ["yr_sold"])]
        )
    assert not (tmp_path / "study").exists()


def test_csv_chart_tables_match_job_output(spark, market_dir, sales, tmp_path):
    manifest = study.chart_tables(spark, market_dir, str(tmp_path), "csv")
    assert_rows_equal(manifest.drop("n_rows"), CHART_NUMBERS.items())
    row_counts = {row.table_name: row.n_rows for row in manifest.collect()}
    assert [row_counts[name] for name in ("model_mae", "model_r2", "coefficients")] == [
        7,
        7,
        20,
    ]

    version_path = get_current_version_path(spark, str(tmp_path))
    trend_filter = (
        "feature IN ('gr_liv_area', 'overall_qual', 'year_built', 'total_bsmt_sf')"
    )
    for name, job, condition in [
        ("target_distribution", profiling.price_histogram, "true"),
        ("top_predictor", relationships.scatter_density, "feature = 'overall_qual'"),
        ("summary_statistics", profiling.column_summary, "true"),
        ("correlations", relationships.trend_line, trend_filter),
        ("numeric_panels", relationships.simple_ols, "true"),
        ("category_panels", relationships.box_stats, "true"),
    ]:
        expected = job(spark, market_dir).where(condition)
        rows = expected.collect()
        assert_rows_equal(
            read_table(spark, f"{version_path}/{name}", "csv", expected.schema), rows
        )
        assert row_counts[name] == len(rows)

    for plot in ("residuals", "predicted_vs_actual"):
        cells = read_table(spark, f"{version_path}/{plot}", "csv").collect()
        assert sum(int(cell.n_rows) for cell in cells) == len(sales)
