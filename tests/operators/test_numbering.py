"""Tests that row numbers stay consecutive when a large group spans range partitions."""

from __future__ import annotations

from plumbline.operators.numbering import add_row_numbers
from tests.support.frames import assert_rows_equal


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(600).selectExpr("IF(id < 590, 'hot', 'cold') AS g", "-id AS x")

    expected_hot = [("hot", -key, 590 - key) for key in range(590)]
    expected_cold = [("cold", -key, 600 - key) for key in range(590, 600)]
    assert_rows_equal(
        add_row_numbers(df, ["g"], ["x"], "place"), expected_hot + expected_cold
    )
