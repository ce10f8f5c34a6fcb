"""Plot data for the two faceted charts, which have one panel per field."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.housing.charts import (
    CHART_NUMBERS,
    TREND_FEATURES,
    scale_box_stats_to_thousands,
)
from plumbline.housing.schema import PRICE, SALE_KEY, THOUSAND
from plumbline.operators import boxplots, correlation, density
from plumbline.operators.columns import add_terms, rescale
from plumbline.operators.numbering import add_row_numbers
from plumbline.regression.spec import ModelSpec
from plumbline.runtime import checkpoint, run_concurrently, create_local_dataframe

CORRELATION_CHART = CHART_NUMBERS["correlations"]
FEATURE_CHART = CHART_NUMBERS["numeric_panels"]

_PANEL_KEYS = ["chart", "panel", "field"]


def panel_tables(sales: DataFrame, spec: ModelSpec) -> dict[str, DataFrame]:
    """Build tables for the correlation chart and the feature chart (one panel per ``spec`` term).

    Numeric panels use ``grids``, ``trends`` and ``labels``; categorical panels use ``boxes`` and
    ``outliers``. Every table includes ``chart``, ``panel`` (one-based) and ``field`` columns.
    """
    spark, sales = sales.sparkSession, add_terms(sales, spec.numeric)
    charts = {CORRELATION_CHART: TREND_FEATURES, FEATURE_CHART: spec.term_names}
    rows = [
        (chart, *panel)
        for chart, cols in charts.items()
        for panel in enumerate(cols, start=1)
    ]
    panels = F.broadcast(
        create_local_dataframe(spark, rows, "chart int, panel int, field string")
    )

    numeric_fields = list(
        dict.fromkeys([*TREND_FEATURES, *(term.name for term in spec.numeric)])
    )
    scaled_sales = rescale(sales, [PRICE], THOUSAND)
    grids, trend_fits, (box_stats, outliers) = run_concurrently(
        spark,
        lambda: density.scatter_density(
            sales, {field: (field, PRICE) for field in numeric_fields}
        ),
        lambda: checkpoint(correlation.simple_ols(scaled_sales, numeric_fields, PRICE)),
        lambda: boxplots.box_plots(sales, spec.categorical, PRICE, SALE_KEY),
    )
    ranked = add_row_numbers(
        checkpoint(box_stats), ["field"], ["median", "level_name"], "place"
    )

    def join_panels(df: DataFrame, join_key: str = "field") -> DataFrame:
        return panels.join(df.withColumnRenamed(join_key, "field"), "field")

    trends = correlation.trend_line(trend_fits).withColumnRenamed("fitted", "fitted_k")
    return {
        "grids": join_panels(grids, "plot"),
        "trends": join_panels(trends, "feature"),
        "labels": join_panels(trend_fits, "feature").withColumn(
            "label", _equation_label()
        ),
        "boxes": join_panels(scale_box_stats_to_thousands(ranked)),
        "outliers": join_panels(rescale(outliers, [PRICE], THOUSAND, "_k")),
    }


def describe_panels(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per numeric panel or box with its label, row and mark counts and endpoints."""
    cell_counts = (
        tables["grids"].groupBy(*_PANEL_KEYS).agg(F.count("*").alias("n_marks"))
    )
    endpoints = (
        tables["trends"]
        .groupBy(*_PANEL_KEYS)
        .agg(
            F.min_by("fitted_k", "point_no").alias("start_k"),
            F.max_by("fitted_k", "point_no").alias("end_k"),
        )
    )
    numeric_panels = (
        tables["labels"]
        .join(cell_counts, _PANEL_KEYS, "left")
        .join(endpoints, _PANEL_KEYS, "left")
    )

    box_keys = [*_PANEL_KEYS, "level_name"]
    outlier_counts = (
        tables["outliers"].groupBy(*box_keys).agg(F.count("*").alias("n_marks"))
    )
    boxes = tables["boxes"].join(outlier_counts, box_keys, "left")

    def select_summary(
        df: DataFrame, position: str, label: str, n_rows: str, *stats: str
    ) -> DataFrame:
        n_marks = "coalesce(n_marks, 0)"
        return df.selectExpr(
            "chart", "panel", position, "field", label, n_rows, n_marks, *stats
        )

    whiskers = ("whisker_low_k", "whisker_high_k")
    return (
        select_summary(
            numeric_panels, "0", "label", "n_pairs", "start_k", "end_k", "NULL"
        )
        .union(
            select_summary(
                boxes, "int(place)", "level_name", "n_rows", *whiskers, "median_k"
            )
        )
        .toDF(
            *"chart panel place field label n_rows n_marks start_k end_k median_k".split()
        )
    )


def _equation_label() -> Column:
    """Format a panel's regression annotation; null if any of its statistics is null."""
    r = F.col("r")
    slope = F.col("slope")
    intercept = F.col("intercept")
    sign = F.when(intercept >= 0, "+").otherwise("-")
    short = F.format_string("r = %.2f  |  slope = %.2f", r, slope)
    full = F.format_string(
        "y = %.1fx %s %.0f\nR2 = %.3f", slope, sign, F.abs(intercept), "r2"
    )
    return F.when(
        r.isNotNull(),
        F.when(F.col("chart") == CORRELATION_CHART, short).otherwise(full),
    )
