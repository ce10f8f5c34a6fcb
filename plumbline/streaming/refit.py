"""Incrementally refit a model on all rows seen so far, without storing or rescanning them.

The state holds the layout's additive cross-products and the values near each term's median. Missing
values are tracked with indicator columns and every level has its own column. Earlier missing values
are thus imputed with the latest exact medians, and a new level gets a dummy variable or becomes the
reference level. Each saved model therefore equals a single fit on all rows up to its batch.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plumbline.functions import sql
from plumbline.operators.exact_products import Products, sum_products
from plumbline.regression.design import Design, Moments
from plumbline.regression.encoding import Encoder
from plumbline.regression.fitting import build_layout_spec
from plumbline.regression.layout import Layout
from plumbline.regression.packing import pack_terms
from plumbline.regression.preprocessing import Vocabulary
from plumbline.regression.spec import ModelSpec
from plumbline.runtime import run_concurrently
from plumbline.sources import storage
from plumbline.sources.models import write_model
from plumbline.streaming.batches import AVAILABLE_NOW, MicroBatch, Pace, start_batches
from plumbline.streaming.medians import UNBOUNDED_BAND, Bounds, update_medians

_STATE_FILE = "state.json"


def start_refit(
    stream_df: DataFrame,
    spec: ModelSpec,
    target: str,
    output_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Refit ``spec`` after each micro-batch.

    Call ``load_model`` on ``output_dir`` to get the latest model.
    """
    packed_df = pack_terms(
        stream_df.where(sql.is_finite(target)), build_layout_spec([spec], target)
    )
    return start_batches(
        packed_df, output_dir, lambda batch: _refit(batch, spec, target), pace
    )


def _refit(batch: MicroBatch, spec: ModelSpec, target: str) -> None:
    spark = batch.rows.sparkSession
    layout_spec = build_layout_spec([spec], target)
    old_layout, old_products, bounds = _load_state(spark, batch, layout_spec)

    vocabulary = Vocabulary(batch.rows, layout_spec.categorical)
    levels = {
        field: sorted({*known_levels, *vocabulary.levels(field)})
        for field, known_levels in old_layout.levels.items()
    }
    layout = Layout(layout_spec, levels)
    batch_products, (slot_medians, bounds) = run_concurrently(
        spark,
        lambda: sum_products(batch.rows, layout.expander(), layout.width).values(),
        lambda: update_medians(batch, sum(vocabulary.fold_sizes.values()), bounds),
    )
    products = Products.total(
        layout.width, [layout.adopt(old_products, old_layout), *batch_products]
    )

    state = {
        "bounds": dict(zip(layout.terms[None], bounds)),
        "levels": levels,
        "products": np.column_stack([products.cells, products.halves]).tolist(),
    }
    storage.write_text(spark, f"{batch.folder}/{_STATE_FILE}", json.dumps(state))
    medians = {
        term: median
        for term, median in zip(layout.terms[None], slot_medians)
        if median is not None
    }
    if medians.pop(target, None) is not None:
        design = Design(
            Moments(layout, products, medians), Encoder(spec, medians, levels), target
        )
        write_model(spark, design.model(), batch.folder)


def _load_state(
    spark: SparkSession, batch: MicroBatch, layout_spec: ModelSpec
) -> tuple[Layout, Products, Bounds]:
    if not batch.earlier:
        layout = Layout(layout_spec, dict.fromkeys(layout_spec.categorical, ()))
        return (
            layout,
            Products.total(layout.width),
            [UNBOUNDED_BAND] * len(layout_spec.numeric),
        )

    state = json.loads(storage.read_text(spark, f"{batch.earlier[-1]}/{_STATE_FILE}"))
    if (*state["bounds"], *state["levels"]) != layout_spec.term_names:
        raise ValueError(
            "This output folder holds the state of a model with other terms."
        )
    layout = Layout(layout_spec, state["levels"])
    sums = np.array(state["products"], np.int64)
    cells, halves = np.split(sums.reshape(-1, 3), [1], axis=1)
    return (
        layout,
        Products(layout.width, cells.ravel(), halves),
        list(state["bounds"].values()),
    )
