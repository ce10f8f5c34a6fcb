"""Tests that jobs persist all columns even when returning a subset, and that scans use pushdown."""

from __future__ import annotations

import pytest

from plumbline.housing.schema import CLOSING_FIELDS
from plumbline.plans import features, relationships, validation
from plumbline.regression.spec import LeakageError, ModelSpec
from plumbline.sources.versions import read_published
from tests.support.exports import EXPORT_COLUMNS
from tests.support.frames import get_physical_plan


def test_feature_table_adds_seven_columns(spark, market_dir, tmp_path):
    derived_cols = features.feature_table(spark, market_dir, str(tmp_path)).columns[1:]
    assert len(derived_cols) == 7
    assert read_published(spark, str(tmp_path)).columns == EXPORT_COLUMNS + derived_cols


def test_training_view_drops_only_closing_fields(spark, market_dir, tmp_path):
    features.select_features(spark, market_dir, str(tmp_path))
    expected_cols = [name for name in EXPORT_COLUMNS if name not in CLOSING_FIELDS]
    assert read_published(spark, str(tmp_path)).columns == expected_cols


def test_training_view_rejects_model_with_leakage(spark, market_dir):
    leaky_spec = ModelSpec("leaking", ["lot_area"], ["sale_condition"])
    with pytest.raises(LeakageError, match="leaking reads sale_condition"):
        features.select_features(spark, market_dir, models=[leaky_spec])


def test_fold_split_persists_all_columns(spark, market_dir, tmp_path):
    validation.fold_split(spark, market_dir, str(tmp_path))
    assert read_published(spark, str(tmp_path)).columns == [*EXPORT_COLUMNS, "fold"]


def test_design_matrix_persists_all_features(spark, market_dir, full_fit, tmp_path):
    features.design_matrix(spark, market_dir, str(tmp_path))
    rows = read_published(spark, str(tmp_path)).collect()
    assert {len(row.features) for row in rows} == {len(full_fit.features)}


def test_level_and_price_filters_are_pushed_down(spark, given_dir):
    plan = get_physical_plan(relationships.filter_level(spark, given_dir))
    assert "EqualTo(neighborhood,Marrowfen)" in plan
    assert "Or(EqualTo(kitchen_qual,Missing),IsNull(kitchen_qual))" in plan
    assert "struct<id:bigint,neighborhood:string,sale_price:double>" in plan

    plan = get_physical_plan(relationships.complete_pairs(spark, given_dir))
    assert "LessThan(sale_price,Infinity)" in plan
    assert "Exchange" not in plan
