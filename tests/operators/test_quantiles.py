"""Tests that global and grouped quantiles are exact at every search depth for arbitrary doubles."""

from __future__ import annotations

import math
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.functions import cells
from plumbline.operators import lookup
from plumbline.operators.quantiles import QUARTILES, grouped_quantiles
from plumbline.operators.rank_search import (
    RankSearch,
    Series,
    exact_quantiles,
    quantile_ranks,
)
from plumbline.runtime import create_local_dataframe
from tests.support.frames import assert_rows_equal, get_physical_plan

RNG = np.random.default_rng(1)
SAMPLES = {
    "skewed": RNG.lognormal(12, 1, 500),
    "both signs": RNG.normal(0, 1, 501),
    "neighbouring doubles": 1 + RNG.integers(0, 400, 500) * 2.0**-52,
    "timestamps": 1.7e15 + RNG.integers(0, 10**7, 500),
    "around a cell border": 1 + 2.0**-7 + RNG.integers(-50, 50, 500) * 2.0**-30,
    "one hot value": np.append(np.full(300, 5.0), RNG.normal(5, 1e-9, 600)),
    "all magnitudes": RNG.choice([-1, 1], 500) * 10.0 ** RNG.uniform(-320, 307, 500),
    "subnormal": RNG.integers(-1000, 1000, 501) * 5e-324,
    "single": np.array([7.0]),
}


@pytest.fixture(params=["small cells", "full cells"])
def any_depth(request, monkeypatch):
    """Run once with the small-cell shortcut and once at full search depth, as for a large table."""
    if request.param == "full cells":
        monkeypatch.setattr(cells, "SMALL_CELL_ROWS", 0)


def test_exact_quantiles_interpolate_and_ignore_missing_values(spark):
    df = create_local_dataframe(
        spark, zip([1.0, 2.0, 4.0, 10.0, None, math.nan, math.inf]), "x double"
    )
    assert exact_quantiles(df, "x", [0, 0.25, 0.5, 0.75, 1]) == [1, 1.75, 3, 5.5, 10]
    assert exact_quantiles(df.where("x IS NULL"), "x", [0.5]) == [None]


def test_rank_search_is_exact_for_every_column_and_held_out_fold(spark, any_depth):
    columns = [np.resize(sample, 900) for sample in SAMPLES.values()]
    folds = np.arange(900) % 7 % 3
    values = np.column_stack(columns).tolist()
    df = create_local_dataframe(
        spark, zip(folds.tolist(), values), "fold int, xs array<double>"
    )

    def get_target_ranks(_: int, size: int) -> set[int]:
        return {0, size // 3, size // 2, size - 1}

    search = RankSearch(
        df, "xs", len(columns), get_target_ranks, fold="fold", folds=[0, 1, 2]
    ).finish()
    assert len(search.brackets) == len(columns) * 4 * 4
    for ((column, held_out), rank), bracket in search.brackets.items():
        sorted_values = np.sort(columns[column][folds != held_out])
        assert bracket.low == bracket.high == sorted_values[rank]
        assert bracket.below == (sorted_values < sorted_values[rank]).sum()


def test_grouped_quantiles_are_exact(spark, any_depth):
    groups = {None: np.array([1.0, 2.0]), **SAMPLES}
    valid_rows = [
        (name, value) for name, sample in groups.items() for value in sample.tolist()
    ]
    missing_value_rows = [
        ("skewed", None),
        ("skewed", math.nan),
        ("nothing finite", math.inf),
    ]
    df = create_local_dataframe(
        spark, valid_rows + missing_value_rows, "`the.group` string, x double"
    )

    expected = [
        (name, len(sample), *np.quantile(sample, [0.25, 0.5, 0.75]))
        for name, sample in groups.items()
    ]
    quantiles_df = grouped_quantiles(df, ["the.group"], "x", QUARTILES)
    assert_rows_equal(quantiles_df, expected, rel=3e-16, abs_tol=0)


@pytest.mark.parametrize("hot_bytes", [0, lookup.MAX_HOT_BYTES])
def test_grouped_quantiles_do_not_require_broadcast(spark, monkeypatch, hot_bytes):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "MAX_HOT_BYTES", hot_bytes)
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, -1, id % 50) AS g", "1e6 + id AS x"
    )
    expected = df.toPandas().groupby("g")["x"].agg(["size", "median"]).itertuples()

    quantiles_df = grouped_quantiles(df, ["g"], "x", {"median": 0.5})
    assert ("Broadcast" in get_physical_plan(quantiles_df)) == (hot_bytes > 0)
    assert_rows_equal(quantiles_df, expected, rel=0, abs_tol=0)


@settings(max_examples=12)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40)
)
def test_rank_search_matches_sort_order_for_finite_doubles(spark, values):
    values = [*values, sys.float_info.max, -sys.float_info.max, 0.0, -0.0]
    df = create_local_dataframe(spark, zip(values), "x double")
    brackets = (
        RankSearch(df, "array(x)", 1, lambda _, size: range(size)).finish().brackets
    )
    assert [brackets[Series(), rank].low for rank in range(len(values))] == sorted(
        values
    )


def test_weights_count_as_repeated_rows(spark):
    df = create_local_dataframe(
        spark, [(1.0, 2), (2.0, 1), (9.0, 3)], "x double, n bigint"
    )
    search = RankSearch(df, "array(x)", 1, quantile_ranks(0.5), weight="n").finish()
    assert search.quantile(Series(), 0.5) == 5.5


def test_approximate_quantiles_stay_within_rank_error(spark):
    df = spark.range(100_000).selectExpr("0 AS g", "CAST(id AS DOUBLE) AS x")
    search = RankSearch(df, "array(x)", 1, quantile_ranks(0.5)).finish(rank_error=0.01)
    (group_row,) = grouped_quantiles(
        df, ["g"], "x", {"median": 0.5}, rank_error=0.01
    ).collect()
    for estimate in (search.quantile(Series(), 0.5), group_row.median):
        assert 0 < abs(estimate - 49_999.5) <= 1000


def test_rejects_probability_outside_unit_interval(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(3), "id", [50])
