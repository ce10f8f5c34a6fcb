"""End-to-end house price study, from raw exports to a quote, and the chart tables for its report."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plumbline.housing.candidates import DEFAULT_MODEL_SPECS, SAMPLE_HOUSE
from plumbline.housing.charts import price_profile, write_charts
from plumbline.housing.market import HousingDataset, sale_folds
from plumbline.housing.panels import describe_panels, panel_tables
from plumbline.housing.schema import CLOSING_FIELDS, PRICE, export_layout, sale_schema
from plumbline.operators.columns import conform_to_schema
from plumbline.regression.model import LinearModel
from plumbline.regression.selection import Leaderboard, Selection, select_model
from plumbline.regression.spec import ModelSpec
from plumbline.runtime import run_concurrently, new_scratch_path, create_local_dataframe
from plumbline.sources.csv import scan_csv
from plumbline.sources.models import write_model
from plumbline.sources.reports import write_report
from plumbline.sources.versions import new_version

logger = logging.getLogger(__name__)


def run_study(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    ladder: Sequence[ModelSpec] = DEFAULT_MODEL_SPECS,
    file_format: str = "parquet",
) -> DataFrame:
    """Load the exports, profile prices, select and refit a model, and quote a sample house.

    All outputs go to one new version of ``output_dir``: the parsed ``lines``, the ``profile``,
    ``leaderboard``, ``coefficients``, ``sample_quote`` and ``findings`` tables, the ``charts`` and
    the model. If no model beats the baseline, logs a warning and falls back to the baseline.

    Returns:
        The ``findings`` table as a single-row DataFrame.
    """
    for spec in ladder:
        spec.refuse(CLOSING_FIELDS)

    with new_version(spark, output_dir) as version_dir:
        sales = (
            scan_csv(spark, csv_dir, export_layout())
            .write(f"{version_dir}/lines")
            .accepted()
        )
        selection = select_model(sales, ladder, PRICE, sale_folds())
        leaderboard = selection.leaderboard
        model = selection.final_model()
        if not leaderboard.beats_baseline:
            logger.warning(
                "No model beats the constant guess, so quotes are the median price."
            )

        write_model(spark, model, version_dir)
        findings, _ = run_concurrently(
            spark,
            partial(_write_findings, sales, selection, model, version_dir, file_format),
            partial(
                write_charts, sales, selection, f"{version_dir}/charts", file_format
            ),
        )
    return findings


def chart_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the data for the study's ten charts as Parquet or CSV and return a manifest."""
    dataset = HousingDataset(spark, data_dir)
    selection = dataset.selection()
    with new_version(
        spark, output_dir or new_scratch_path(spark, "charts")
    ) as version_dir:
        return write_charts(dataset.sales(), selection, version_dir, file_format)


def feature_panels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the correlation and per-feature chart data, and summarize each panel and box plot."""
    dataset = HousingDataset(spark, data_dir)
    tables = panel_tables(dataset.sales(), dataset.spec("M3"))
    with new_version(
        spark, output_dir or new_scratch_path(spark, "panels")
    ) as version_dir:
        return describe_panels(write_report(spark, tables, version_dir, file_format))


def _write_findings(
    sales: DataFrame,
    selection: Selection,
    model: LinearModel,
    folder: str,
    file_format: str,
) -> DataFrame:
    spark = sales.sparkSession
    leaderboard = selection.leaderboard
    sample_quote = _quote_sample_house(spark, model)
    tables = {
        "profile": price_profile(sales, selection.summary.target_median()),
        "leaderboard": leaderboard.table(spark),
        "coefficients": model.coefficient_table(spark),
        "sample_quote": sample_quote,
        "findings": _build_findings(leaderboard, model, sample_quote),
    }
    return write_report(spark, tables, folder, file_format)["findings"]


def _quote_sample_house(spark: SparkSession, model: LinearModel) -> DataFrame:
    house = conform_to_schema(
        spark.createDataFrame(pa.Table.from_pylist([SAMPLE_HOUSE])), sale_schema()
    )
    return model.predict_range(house).selectExpr(
        *SAMPLE_HOUSE, "prediction", "low", "high"
    )


def _build_findings(
    leaderboard: Leaderboard, model: LinearModel, sample_quote: DataFrame
) -> DataFrame:
    selected = leaderboard.selected
    findings = (
        model.n_rows,
        leaderboard.best.spec.name,
        selected.spec.name,
        selected.mae,
        selected.rmse,
        selected.adj_r2,
        leaderboard.gain_pct,
        leaderboard.beats_baseline,
        *sample_quote.select("prediction", "low", "high").first(),
    )
    schema = (
        "n_rows bigint, best_model string, selected_model string, "
        "cv_mae double, cv_rmse double, cv_adj_r2 double, gain_pct double, beats_baseline boolean, "
        "prediction double, low double, high double"
    )
    return create_local_dataframe(sample_quote.sparkSession, [findings], schema)
