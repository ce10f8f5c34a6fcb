"""Tests for model specification validation and data leakage checks."""

from __future__ import annotations

import pytest

from plumbline.functions.terms import interaction, square
from plumbline.regression.spec import CategoricalInteraction, LeakageError, ModelSpec


def test_reports_leakage_through_derived_term():
    spec = ModelSpec(
        "m", ["area", interaction("timing", "area", "yr_sold")], ["sale_type"]
    )
    with pytest.raises(LeakageError, match="m reads yr_sold, sale_type"):
        spec.refuse(["mo_sold", "yr_sold", "sale_type"])


def test_removing_feature_keeps_derived_terms_and_drops_categorical_interactions():
    spec = ModelSpec(
        "m",
        ["area", square("area")],
        ["zone"],
        [CategoricalInteraction("zone", "area")],
    )
    assert spec.without("area") == ModelSpec("m", [square("area")], ["zone"])


def test_rejects_conflicting_terms_with_same_name():
    with pytest.raises(ValueError, match="same name"):
        ModelSpec("a", ["x_sq"]).plus(ModelSpec("b", [square("x")]))


def test_categorical_interaction_requires_both_main_effects():
    with pytest.raises(ValueError, match="does not declare"):
        ModelSpec("m", ["area"], crosses=[CategoricalInteraction("zone", "area")])
