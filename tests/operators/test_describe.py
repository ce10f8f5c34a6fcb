"""Tests for descriptive statistics on constant, small and empty inputs."""

from __future__ import annotations

import math

import pytest

from plumbline.operators import describe
from plumbline.runtime import create_local_dataframe
from tests.support.frames import assert_rows_equal


def test_skewness_is_bias_corrected_and_handles_degenerate_columns(spark):
    df = create_local_dataframe(
        spark,
        [(x, 1e9 + x, 0.1, x if x <= 2 else None) for x in (1, 2, 4, 10)],
        "plain int, shifted double, constant double, two int",
    )
    assert_rows_equal(
        describe.column_summary(df, df.columns).select("field", "skewness"),
        [
            ("plain", 1.469334548),
            ("shifted", 1.469334548),
            ("constant", 0.0),
            ("two", None),
        ],
    )


def test_target_summary(spark):
    df = create_local_dataframe(
        spark, zip([1.0, 2.0, 4.0, 9.0, None, math.nan]), "y double"
    )
    summary_df = describe.target_summary(df, "y").drop("skewness")
    assert_rows_equal(
        summary_df,
        [(6, 4, 4.0, 3.0, math.sqrt(38 / 3), 1.0, 9.0, 2.5, math.sqrt(38 / 4))],
    )


def test_only_null_and_non_finite_values_are_missing(spark):
    values = [("", 0.0), ("NA", math.nan), ("Missing", -math.inf), (None, None)]
    df = create_local_dataframe(spark, values, "`a.b` string, `1st` double")
    assert_rows_equal(
        describe.missing_profile(df), [("a.b", 1, 4, 1, 0.25), ("1st", 2, 4, 3, 0.75)]
    )
    assert_rows_equal(
        describe.approx_distinct_counts(df), [("a.b", 3, 3), ("1st", 1, 1)]
    )


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (describe.missing_profile, ("y", 1, 0, 0, None)),
        (describe.approx_distinct_counts, ("y", 0, 0)),
        (lambda df: describe.medians(df, ["y"]), ("y", 0, None)),
        (lambda df: describe.column_summary(df, ["y"]), ("y", 0, *[None] * 5)),
        (lambda df: describe.target_summary(df, "y"), (0, 0, *[None] * 8)),
    ],
)
def test_empty_input_returns_one_summary_row(spark, operator, expected):
    assert_rows_equal(
        operator(create_local_dataframe(spark, [], "y double")), [expected]
    )


def test_approx_distinct_counts_stay_within_tolerance_beyond_sketch_size(spark):
    (row,) = describe.approx_distinct_counts(spark.range(300_000)).collect()
    assert row.approx_distinct == pytest.approx(300_000, rel=0.05)
