"""Regression diagnostics: standard errors, collinearity, coefficient stability and influence."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from decimal import localcontext
from statistics import fmean, stdev

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.functions import sql
from plumbline.operators.exact_products import Block, Products, sum_products
from plumbline.operators.gram import split_batches
from plumbline.operators.sparse import SparseMatrix, decimals
from plumbline.regression.design import DECIMAL_CONTEXT, Design
from plumbline.regression.fitting import TrainingSet, summarize, training_set
from plumbline.regression.model import LinearModel
from plumbline.regression.packing import pack_terms
from plumbline.regression.spec import ModelSpec
from plumbline.runtime import create_local_dataframe

#: A feature with a variance inflation factor (VIF) above this is treated as perfectly collinear.
MAX_VIF = 1e10

# Leverage within this tolerance of 1 is treated as 1 to allow for rounding error.
_LEVERAGE_TOLERANCE = 1e-7


def compute_standard_errors(df: DataFrame, spec: ModelSpec, target: str) -> DataFrame:
    """Fit ``spec`` and compute classical and robust standard errors for each coefficient.

    ``std_error`` assumes constant residual variance. ``robust_error`` does not: it is the HC1
    sandwich estimate (MacKinnon and White, 1985), which costs one more pass. Both are null if the
    features are collinear or there are no residual degrees of freedom.
    """
    with training_set(df, [spec], target) as training:
        design = training.summary.design(spec)
        model = design.model()
        n_parameters = len(model.coefficients) + 1
        if model.n_rows > n_parameters and model.rank + 1 == n_parameters:
            errors = _standard_errors(
                design, _residual_weighted_products(training, design)
            )
        else:
            errors = [(None, None)] * n_parameters

    records = [
        (*named_coef, *error_pair)
        for named_coef, error_pair in zip(model.named_coefficients(), errors)
    ]
    schema = "feature string, coefficient double, std_error double, robust_error double"
    return create_local_dataframe(df.sparkSession, records, schema)


def check_collinearity(df: DataFrame, spec: ModelSpec, target: str) -> DataFrame:
    """Return each encoded feature's ``is_redundant`` flag and VIF (``inflation``, null if redundant).

    A feature is redundant if it is constant or a linear combination of other features. All features
    in a linear dependency are flagged, and they do not distort the VIFs of the remaining features.
    """
    design = summarize(df, [spec], target).design(spec)
    vifs = _unscaled_variances(design) * design.feature_spreads()
    vifs[design.free_directions().rows] = np.inf
    records = [
        (feature.name, vif > MAX_VIF, None if vif > MAX_VIF else vif)
        for feature, vif in zip(design.encoder.features(), vifs[1:].tolist())
    ]
    schema = "feature string, is_redundant boolean, inflation double"
    return create_local_dataframe(df.sparkSession, records, schema)


def compute_coefficient_stability(
    df: DataFrame, spec: ModelSpec, target: str, folds: Column
) -> DataFrame:
    """Summarize each coefficient across the ``n_fits`` leave-one-fold-out fits that include it."""
    coefs_by_feature: dict[str, list[float]] = defaultdict(list)
    for model in summarize(df, [spec], target, folds).fit_folds(spec).values():
        for feature, coefficient in model.named_coefficients():
            coefs_by_feature[feature].append(coefficient)

    records = [
        (
            name,
            len(coefs),
            fmean(coefs),
            stdev(coefs) if len(coefs) > 1 else None,
            min(coefs),
            max(coefs),
        )
        for name, coefs in coefs_by_feature.items()
    ]
    schema = (
        "feature string, n_fits int, mean_coef double, std_coef double, "
        "min_coef double, max_coef double"
    )
    return create_local_dataframe(df.sparkSession, records, schema)


def compute_influence(
    df: DataFrame, spec: ModelSpec, target: str, key: str
) -> DataFrame:
    """Fit ``spec`` and compute influence diagnostics for each training row.

    Returns:
        ``key``, ``residual``, ``leverage`` and ``cooks_distance`` (Cook, 1977), which measures how
        much the predictions would change if the row were removed. ``is_influential`` flags
        distances above the conventional 4 / n threshold. A row that alone determines a coefficient
        has leverage 1 and a null distance, and is also flagged.
    """
    summary = summarize(df, [spec], target)
    if not summary.folds:
        metric_exprs = (
            f"0D AS {name}" for name in ("residual", "leverage", "cooks_distance")
        )
        return df.selectExpr(
            sql.quote_identifier(key), *metric_exprs, "false AS is_influential"
        ).limit(0)

    design = summary.design(spec)
    layout = summary.layout
    expand = layout.expander()
    whitening = _whitening_matrix(design)
    compute_residuals = layout.multiplier(layout.residual_weights([design.model()]))
    whiten = layout.multiplier(whitening)
    width = whitening.shape[1]
    schema = (
        StructType([df.schema[key]]).add("residual", "double").add("leverage", "double")
    )

    def compute_diagnostics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, width):
            _, blocks = expand(batch)
            leverage = np.square(whiten(blocks)).sum(axis=1)
            yield pa.record_batch(
                [batch[key], compute_residuals(blocks)[:, 0], leverage], schema.names
            )

    n_rows = design.moments.n_rows
    n_parameters = design.rank + 1
    scale = n_parameters * design.squared_error / max(n_rows - n_parameters, 1)
    residual = F.col("residual")
    leverage = F.col("leverage")
    has_unit_leverage = leverage > 1 - _LEVERAGE_TOLERANCE
    raw_distance = F.try_divide(residual**2 * leverage, scale * (1 - leverage) ** 2)
    cooks_distance = F.when(~has_unit_leverage, raw_distance)
    is_influential = F.coalesce(cooks_distance > 4 / n_rows, has_unit_leverage)

    packed_df = pack_terms(df.where(sql.is_finite(target)), layout.spec, keep=[key])
    diagnostics_df = packed_df.mapInArrow(compute_diagnostics, schema)
    return diagnostics_df.withColumns(
        {"cooks_distance": cooks_distance, "is_influential": is_influential}
    )


def compare_coefficients(
    spark: SparkSession, old_model: LinearModel, new_model: LinearModel
) -> DataFrame:
    """Compare two models' coefficients by feature, with null where a model lacks the feature."""
    old_coefs = dict(old_model.named_coefficients())
    new_coefs = dict(new_model.named_coefficients())
    records = [
        (feature, old_coefs.get(feature), new_coefs.get(feature))
        for feature in old_coefs | new_coefs
    ]
    schema = "feature string, old_coefficient double, new_coefficient double"
    return create_local_dataframe(spark, records, schema)


def _whitening_matrix(design: Design) -> SparseMatrix:
    """Build the matrix that maps a layout row to a vector whose squared norm is its leverage.

    A row has at most one nonzero absorbed column per feature block, so each block's absorbed
    columns share one coordinate.
    """
    (diagonal, factor), layout = design.inverse(), design.moments.layout
    blocks = design.encoder.blocks()
    block_ids = np.zeros(layout.width, np.int64)
    for block_id, block in enumerate(blocks, start=1):
        block_ids[layout.columns(*block)] = block_id
    sparse_factor, (absorbed,) = SparseMatrix.from_dense(factor), diagonal.nonzero()
    whitening = SparseMatrix.of(
        (len(factor), factor.shape[1] + len(blocks) + 1),
        (sparse_factor.rows, sparse_factor.columns, sparse_factor.values),
        (
            absorbed,
            factor.shape[1] + block_ids[design.columns[absorbed]],
            np.sqrt(diagonal[absorbed]),
        ),
    )
    return design.moments.recipe.take(columns=design.columns) @ whitening


def _unscaled_variances(design: Design) -> np.ndarray:
    """Return the variances of the intercept and slopes, assuming unit residual variance."""
    (diagonal, factor), to_features = design.inverse(), design.to_features
    absorbed_variances = to_features.with_values(to_features.values**2) @ diagonal
    return absorbed_variances + np.square(to_features @ factor).sum(axis=1)


def _residual_weighted_products(training: TrainingSet, design: Design) -> Products:
    """Compute ``X.T @ diag(e**2) @ X`` for the layout matrix X and the design's residuals e."""
    layout = training.summary.layout
    expand = layout.expander()
    compute_residuals = layout.multiplier(layout.residual_weights([design.model()]))

    def weight_by_residual(batch: pa.RecordBatch) -> tuple[np.ndarray, list[Block]]:
        folds, blocks = expand(batch)
        weights = compute_residuals(blocks)
        return folds, [Block(block.starts, block.values * weights) for block in blocks]

    products_by_fold = sum_products(training.rows, weight_by_residual, layout.width)
    return Products.total(layout.width, products_by_fold.values())


def _standard_errors(
    design: Design, weighted_products: Products
) -> list[tuple[float, float]]:
    """Return the classical and HC1 standard errors of each coefficient.

    Each coefficient's row of the inverse Gram matrix is a sparse part plus a low-rank part, which
    is stored as loadings on ``factor``.
    """
    (diagonal, factor), to_features = design.inverse(), design.to_features
    sparse = to_features.with_values(to_features.values * diagonal[to_features.columns])
    sparse = sparse.where(sparse.values != 0)
    loadings = to_features @ factor

    # As in the fit, use decimals: one extreme outlier causes catastrophic cancellation in doubles.
    with localcontext(DECIMAL_CONTEXT):
        meat = design.moments.precise_products(design.columns, weighted_products)
        meat_factor = meat @ decimals(factor)
        projected_meat = (decimals(factor).T @ meat_factor).astype(float)
    robust_variances = (
        loadings
        * (loadings @ projected_meat + 2 * (sparse @ meat_factor.astype(float)))
    ).sum(axis=1)

    absorbed = np.flatnonzero(diagonal)
    meat = meat.take(absorbed, absorbed)
    sparse = sparse.take(columns=absorbed)
    robust_variances += sparse.row_products(
        sparse @ meat.with_values(meat.values.astype(float))
    )

    n_rows = design.moments.n_rows
    residual_dof = n_rows - len(design.columns)
    variances = [
        _unscaled_variances(design) * design.squared_error,
        robust_variances * n_rows,
    ]
    return list(zip(*np.sqrt(np.maximum(variances, 0.0) / residual_dof).tolist()))
