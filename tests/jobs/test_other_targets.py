"""Tests for model selection on a fact table built from order data."""

from __future__ import annotations

import numpy as np

from plumbline.plans.other_targets import order_revenue_study
from tests.support import brute_force
from tests.support.brute_force import Spec, read
from tests.support.frames import assert_rows_equal


def test_order_revenue_study(spark, market_dir):
    line_items = read(market_dir, "lineitem").eval(
        "net = l_extendedprice * (1 - l_discount)"
    )
    by_order = line_items.assign(returned=line_items["l_returnflag"] == "R").groupby(
        "l_orderkey"
    )
    totals = (
        by_order.size()
        .to_frame("n_lines")
        .assign(
            revenue=by_order["net"].sum(min_count=1),
            n_returned=by_order["returned"].sum(),
            total_qty=by_order["l_quantity"].sum(min_count=1),
            max_qty=by_order["l_quantity"].max(),
            avg_disc=100 * by_order["l_discount"].mean(),
            avg_tax=100 * by_order["l_tax"].mean(),
        )
    )
    facts = (
        totals[np.isfinite(totals["revenue"])]
        .merge(read(market_dir, "orders"), left_index=True, right_on="o_orderkey")
        .merge(read(market_dir, "customer"), left_on="o_custkey", right_on="c_custkey")
        .merge(
            read(market_dir, "nation"), left_on="c_nationkey", right_on="n_nationkey"
        )
    )
    year = facts["o_orderdate"].dt.year.astype(float)
    squared_terms = {
        "a": facts["total_qty"] ** 2,
        "b": year**2,
        "c": facts["o_totalprice"] ** 2,
    }
    interactions = {
        "d": facts["n_lines"] * facts["avg_disc"],
        "e": year * facts["n_returned"],
        "f": facts["total_qty"] * (facts["n_name"] == "NATION_7"),
    }
    folds = brute_force.assign_folds(facts["o_orderkey"])
    facts = facts.assign(year=year, fold=folds, **squared_terms, **interactions)

    numeric_cols = (
        "n_lines total_qty avg_disc avg_tax year o_totalprice c_acctbal max_qty".split()
    )
    with_categories = Spec(
        numeric_cols, ["n_name", "c_mktsegment", "o_orderpriority", "o_orderstatus"]
    )
    model_specs = {
        "M1": Spec(["n_lines"]),
        "M2": Spec(numeric_cols),
        "M3": with_categories,
        "M4": with_categories.plus(Spec([*squared_terms])),
        "M5": with_categories.plus(Spec([*squared_terms, *interactions])),
        "M5_alt": with_categories.plus(Spec([*interactions])),
    }
    scores, best, selected = brute_force.leaderboard(facts, model_specs, "revenue")
    expected = [
        (name, model_index, *scores[name], name == best, name == selected)
        for model_index, name in enumerate(scores)
    ]
    assert_rows_equal(order_revenue_study(spark, market_dir), expected)
