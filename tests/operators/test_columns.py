"""Tests for derived terms, rescaling, formatting and SQL literals."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from plumbline.functions import sql, terms
from plumbline.functions.formatting import TWO_DECIMALS, WHOLE_DOLLARS
from plumbline.operators import columns
from plumbline.runtime import create_local_dataframe
from tests.support.frames import assert_rows_equal


def test_terms_avoid_overflow_and_propagate_missing_values(spark):
    df = create_local_dataframe(
        spark,
        [
            (50_000, 2.0, "yes"),
            (None, 1.0, "no"),
            (3, math.inf, "Yes"),
            (0, math.nan, None),
        ],
        "a int, b double, c string",
    )
    derived_terms = [
        terms.square("a"),
        terms.interaction("ab", "a", "b"),
        terms.indicator_flag("flag", "c", "yes"),
        terms.level_interaction("slope", "c", "yes", "a"),
    ]
    assert_rows_equal(
        columns.add_terms(df, derived_terms).drop("a", "b"),
        [
            ("yes", 2.5e9, 1e5, 1, 5e4),
            ("no", None, None, 0, None),
            ("Yes", 9.0, None, 0, 0.0),
            (None, 0.0, None, 0, 0.0),
        ],
    )


def test_format_columns_matches_python_formatting(spark):
    values = [
        2.5,
        3.5,
        2.675,
        0.125,
        -0.3,
        1971.0,
        -1234567.891,
        2.0**63,
        -(2.0**60) - 256,
    ]
    df = create_local_dataframe(
        spark, [(x, x) for x in [*values, None]], "a double, b double"
    )
    formatted_df = columns.format_columns(df, {"a": WHOLE_DOLLARS, "b": TWO_DECIMALS})
    assert_rows_equal(
        formatted_df, [(f"${x:,.0f}", f"{x:.2f}") for x in values] + [(None, None)]
    )


def test_rescale_does_not_truncate_integers(spark):
    scaled_df = columns.rescale(
        create_local_dataframe(spark, [(1500,)], "price int"), ["price"], 1000, "_k"
    )
    assert scaled_df.first().asDict() == {"price_k": 1.5}


def test_conform_to_schema_adds_casts_and_drops_columns(spark):
    df = create_local_dataframe(spark, [(3, "dropped")], "b int, extra string")
    conformed_df = columns.conform_to_schema(
        df, StructType.fromDDL("a string, b double")
    )
    assert conformed_df.dtypes == [("a", "string"), ("b", "double")]
    assert_rows_equal(conformed_df, [(None, 3.0)])


def test_select_features_reports_missing_column(spark):
    with pytest.raises(ValueError, match="lacks nowhere"):
        columns.select_features(spark.range(1), ["id", "nowhere"])


@settings(max_examples=10)
@given(st.lists(st.text()), st.lists(st.floats(allow_nan=False)))
def test_sql_literals_round_trip_strings_and_doubles(spark, texts, numbers):
    texts = [*texts, "it's", "\\n", "${env:HOME}", "-- x", "/* y", "a:b"]
    row = spark.range(1).selectExpr(sql.texts(texts), sql.numbers(numbers)).first()
    assert tuple(row) == (texts, numbers)
