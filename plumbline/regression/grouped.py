"""Fit a separate small model per group, regardless of group count or skew.

No task materializes a group's rows. Spark sums each group's cross-products with partial
aggregation, and only one aggregated row per group reaches the solver, which runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.operators.lookup import Lookup
from plumbline.operators.melt import melt
from plumbline.operators.quantiles import grouped_quantiles
from plumbline.regression.model import INTERCEPT
from plumbline.regression.solver import LeastSquares
from plumbline.regression.spec import ModelSpec


def fit_by_group(
    df: DataFrame,
    spec: ModelSpec,
    target: str,
    group_cols: Sequence[str],
    min_rows: int = 1,
) -> DataFrame:
    """Fit the numeric terms of ``spec`` within each group that has at least ``min_rows`` valid rows.

    Missing values are imputed with the group's exact medians. A term with no values in a group is
    dropped from that group's model. Groups are fitted independently.

    Returns:
        One row per group and ``feature``, including the intercept, with ``coefficient`` and the
        group's ``n_rows`` and in-sample ``mae``.
    """
    if spec.categorical:
        raise ValueError(
            "Models by group take numeric terms only; group by categories instead."
        )

    # Slot 0 is the target and the other slots are the terms; slot i is stored in column _i.
    expressions = [sql.double(target), *(term.filled() for term in spec.numeric)]
    slots = range(len(expressions))
    values_df = df.where(sql.is_finite(target)).selectExpr(
        *sql.quote_identifiers(group_cols),
        *(f"{expressions[slot]} AS _{slot}" for slot in slots),
    )
    median_lookup = Lookup(
        _compute_group_medians(values_df, group_cols, slots).where(
            F.col("n_rows") >= min_rows
        ),
        group_cols,
    )

    # Center on the group median so imputed values are 0 and the sums are numerically stable.
    y, *xs = (f"coalesce(_{slot} - _medians[{slot}], 0D)" for slot in slots)
    columns = {f"_column_{i}": expr for i, expr in enumerate(["1D", *xs, y])}
    products = sql.array(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(columns, 2)
    )
    fits_df = (
        median_lookup.attach(values_df)
        .selectExpr(*sql.quote_identifiers(group_cols), *sql.alias_expressions(columns))
        .groupBy(*sql.quote_identifiers(group_cols))
        .agg(_solve_normal_equations(F.expr(products), len(columns)).alias("_fit"))
    )
    fit_lookup = Lookup(median_lookup.attach(fits_df, skewed=False), group_cols)

    fitted_expr = " + ".join(f"_fit[{i}] * {x}" for i, x in enumerate(["1D", *xs]))
    mae = F.expr(f"avg(abs({y} - ({fitted_expr}))) AS mae")
    mae_df = (
        fit_lookup.attach(values_df)
        .groupBy(*sql.quote_identifiers(group_cols))
        .agg(mae)
    )
    coefficients_df = _explode_coefficients(
        fit_lookup.attach(mae_df, skewed=False), spec
    )
    return coefficients_df.select(
        *sql.quote_identifiers(group_cols), "feature", "coefficient", "n_rows", "mae"
    )


def _compute_group_medians(
    values_df: DataFrame, group_cols: Sequence[str], slots: range
) -> DataFrame:
    """Compute each group's ``n_rows`` and ``_medians``, an array of each slot's median or null."""
    long_df = melt(
        values_df, (f"_{slot}" for slot in slots), "_slot", "value", keep=group_cols
    )
    slot_medians_df = grouped_quantiles(
        long_df, [*group_cols, "_slot"], "value", {"median": 0.5}
    )
    medians_expr = sql.array(f"max(IF(_slot = {slot}, median, NULL))" for slot in slots)
    return slot_medians_df.groupBy(*sql.quote_identifiers(group_cols)).agg(
        F.max("n_rows").alias("n_rows"), F.expr(medians_expr).alias("_medians")
    )


def _explode_coefficients(fits_df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Explode each fit into one row per feature, adjusting the intercept to undo median centering."""
    names = [INTERCEPT, *(term.name for term in spec.numeric)]
    offsets = (
        f" - _fit[{slot}] * coalesce(_medians[{slot}], 0D)"
        for slot in range(1, len(names))
    )
    intercept = "_fit[0] + _medians[0]" + "".join(offsets)
    return (
        fits_df.selectExpr("*", f"posexplode({sql.texts(names)}) AS (_slot, feature)")
        .where("_medians[_slot] IS NOT NULL")
        .withColumn("coefficient", F.expr(f"IF(_slot = 0, {intercept}, _fit[_slot])"))
    )


def _solve_normal_equations(upper_triangle: Column, width: int) -> Column:
    """Solve for the coefficients from the upper triangle of the ``[1, terms, target]`` Gram matrix."""

    def solve_group(products: np.ndarray) -> np.ndarray:
        upper = np.zeros((width, width))
        upper[np.triu_indices(width)] = products
        return LeastSquares(upper + np.triu(upper, 1).T).coefficients

    @F.pandas_udf("array<double>")
    def solve(groups: pd.Series) -> pd.Series:
        return groups.map(solve_group)

    return solve(upper_triangle)
