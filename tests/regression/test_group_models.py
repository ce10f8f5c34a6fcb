"""Tests for per-group and fixed-effects models on sparse, collinear and disconnected designs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from plumbline.operators import lookup
from plumbline.regression import fixed_effects
from plumbline.regression.fixed_effects import fit_fixed_effects
from plumbline.regression.grouped import fit_by_group
from plumbline.regression.spec import ModelSpec
from plumbline.runtime import create_local_dataframe
from tests.support.frames import assert_rows_equal


def test_fit_by_group_imputes_medians_and_drops_terms_per_group(spark):
    df = create_local_dataframe(
        spark,
        [
            *(("own median", x, None, 2.0 * (x or 3) + 1) for x in (1, 2, 4, 10, None)),
            *((None, x, 7, 5.0 - x) for x in (1, 2, 3)),
            ("too small", 1, 1, 1.0),
        ],
        "g string, x int, z int, y double",
    )
    assert_rows_equal(
        fit_by_group(df, ModelSpec("m", ["x", "z"]), "y", ["g"], min_rows=3),
        [
            ("own median", "(intercept)", 1.0, 5, 0.0),
            ("own median", "x", 2.0, 5, 0.0),
            (None, "(intercept)", 5.0, 3, 0.0),
            (None, "x", -1.0, 3, 0.0),
            (None, "z", 0.0, 3, 0.0),
        ],
    )


@pytest.fixture(scope="module")
def panel() -> pd.DataFrame:
    """Build a place-month panel with two disconnected components, a hot key and a feature collinear with place."""
    rng = np.random.default_rng(5)
    place = np.where(rng.random(240) < 1 / 3, 0, rng.integers(0, 70, 240))
    month = rng.integers(0, 6, 240) + 6 * (place % 2)
    x = rng.normal(1e6, 1, 240)
    y = 3 * x + 10 * np.sin(place) + month + rng.normal(0, 1, 240)
    pdf = pd.DataFrame(
        {"id": range(240), "place": place, "month": month, "x": x, "y": y}
    )

    dummies = pd.get_dummies(pdf[["place", "month"]].astype(str), dtype=float)
    design = np.column_stack([dummies, x - x.mean()])
    fitted = y.mean() + design @ np.linalg.lstsq(design, y - y.mean())[0]
    return pdf.assign(absorbed=0.1 * place, expected=fitted)


@pytest.mark.parametrize("size", ["small", "too large to broadcast", "several tasks"])
def test_fixed_effects_match_dummy_variable_regression(spark, panel, monkeypatch, size):
    if size == "too large to broadcast":
        monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    if size == "several tasks":
        monkeypatch.setattr(fixed_effects, "_CELLS_PER_TASK", 50)
        spark = spark.newSession()
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.createDataFrame(panel)
    fitted_df = fit_fixed_effects(df, "y", ["x", "absorbed"], ["month"], ["place"])
    assert_rows_equal(
        fitted_df.select("id", "fitted"), zip(panel["id"], panel["expected"]), rel=1e-12
    )


def test_fixed_effects_return_empty_result_without_valid_rows(spark):
    df = create_local_dataframe(
        spark, [(1, 1, 1.0, None)], "a int, b int, x double, y double"
    )
    assert fit_fixed_effects(df, "y", ["x"], ["a"], ["b"]).isEmpty()
