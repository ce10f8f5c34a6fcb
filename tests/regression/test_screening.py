"""Tests that screening by level means gives the same errors as OLS on dummy variables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plumbline.regression.screening import screen_terms
from plumbline.regression.spec import ModelSpec
from plumbline.regression.validation import cross_validate


def test_screening_matches_dummy_regression_for_high_cardinality_column(spark):
    df = spark.range(120).selectExpr(
        "id",
        "concat('note ', id DIV 2) AS free_text",
        "CASE WHEN id = 5 THEN '(only once)' WHEN id % 4 > 0 THEN string(id % 4) END AS zone",
        "id * id + pmod(hash(id), 50) AS y",
    )
    candidates = ModelSpec("pool", ["id"], ["free_text", "zone"])
    folds = F.expr("pmod(hash(id), 3)")
    scores = cross_validate(df, candidates.single_terms(), "y", folds)
    expected_maes = {score.spec.name: score.mae for score in scores}
    assert screen_terms(df, candidates, "y", folds) == pytest.approx(
        expected_maes, rel=1e-9
    )
