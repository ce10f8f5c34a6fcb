"""Tests that reparameterizing the design matrix for numerical accuracy preserves the solution."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.operators.exact_products import _HALF_BITS, Products, _chunk_products
from plumbline.regression.design import Design, Moments
from plumbline.regression.encoding import Encoder
from plumbline.regression.fitting import build_layout_spec
from plumbline.regression.layout import Layout
from plumbline.regression.spec import CategoricalInteraction, ModelSpec
from tests.support.brute_force import ReferenceModel, Spec


def fit_design(encoder: Encoder, *weighted_batches: tuple[int, list[tuple]]) -> Design:
    """Fit a design on (weight, rows) pairs, counting each (x, zone, y) row `weight` times."""
    layout = Layout(build_layout_spec([encoder.spec], "y"), encoder.levels)
    partial_products = []
    for weight, rows in weighted_batches:
        records = [
            {"fold": 0, "values": [x, y], "levels": [zone]} for x, zone, y in rows
        ]
        expanded = layout.expander()(pa.RecordBatch.from_pylist(records))
        for _, cells, totals in _chunk_products(*expanded, layout.width):
            limbs = np.column_stack(np.divmod(totals, 1 << _HALF_BITS))
            partial_products.append(Products(layout.width, cells, weight * limbs))
    moments = Moments(
        layout, Products.total(layout.width, partial_products), encoder.medians
    )
    return Design(moments, encoder, "y")


def test_fit_is_accurate_with_extremely_rare_reference_level():
    spec = ModelSpec("m", ["x"], ["zone"])
    effects = {"(rare)": 0, "a": 31_000.5, "b": -7_000.25}
    areas = np.random.default_rng(0).uniform(500, 3000, 1001)
    zones = ["(rare)"] + ["a"] * 800 + ["b"] * 200
    rare_row, *common_rows = (
        (x, zone, 5e4 + 90 * x + effects[zone]) for x, zone in zip(areas, zones)
    )

    encoder = Encoder(spec, {"x": 1500.0}, {"zone": list(effects)})
    model = fit_design(encoder, (10**9, common_rows), (1, [rare_row])).model()
    assert model.rank == 3
    assert [model.intercept, *model.coefficients] == pytest.approx(
        [5e4, 90, 31_000.5, -7_000.25]
    )


_ROW_STRATEGY = st.tuples(
    st.sampled_from([None, 0.0, 0.0, 1.0, 2.0, 5.0]),
    st.sampled_from("abcd"),
    st.integers(-9, 9).map(float),
)


@given(st.lists(_ROW_STRATEGY, max_size=14))
def test_sparse_interactions_have_minimum_norm_in_original_feature_space(rows):
    rows = [*rows, (0.0, "c", 1.0)]
    pdf = pd.DataFrame(rows, columns=["x", "zone", "y"])
    expected = ReferenceModel(pdf, Spec(["x"], ["zone"], [("zone", "x")]), "y")

    spec = ModelSpec("m", ["x"], ["zone"], [CategoricalInteraction("zone", "x")])
    model = fit_design(
        Encoder(spec, expected.medians, expected.levels), (1, rows)
    ).model()
    assert dict(model.named_coefficients()) == pytest.approx(
        expected.coefficients(), abs=1e-8
    )


@pytest.mark.parametrize("n_zeros", range(1, 12))
def test_all_zero_interaction_has_zero_coefficient(n_zeros):
    rows = [(x, "a", 2.0 * x) for x in range(20)] + [
        (0.0, "b", y) for y in range(n_zeros)
    ]
    spec = ModelSpec("m", ["x"], ["zone"], [CategoricalInteraction("zone", "x")])
    levels = {"zone": ["a", "b"]}
    design = fit_design(Encoder(spec, {"x": 1.1}, levels), (1, rows))
    assert design.model().coefficients == pytest.approx(
        [2, (n_zeros - 1) / 2, 0], abs=1e-9
    )
