"""Least squares with two-way fixed effects that have too many levels to dummy-encode.

Rows are aggregated once into cells, one per observed pair of levels. The higher-cardinality factor,
whose levels are called groups here, is absorbed: by the Frisch-Waugh-Lovell theorem, demeaning
every column by group leaves the other coefficients unchanged. The other factor's effects on each
column come from one linear system, solved by conjugate gradients. The cells are partitioned by
group once; each iteration scans them and transfers only a vector with one entry per level.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.operators.gram import as_matrix, sum_arrays
from plumbline.operators.lookup import Lookup
from plumbline.operators.numbering import add_row_numbers
from plumbline.operators.sparse import SparseMatrix
from plumbline.regression.solver import NormalEquations
from plumbline.runtime import checkpoint, run_concurrently, create_local_dataframe

#: Convergence tolerance for the conjugate gradient residual, relative to each column's norm.
TOLERANCE = 1e-11

_CELLS_PER_TASK = 1 << 20


def fit_fixed_effects(
    df: DataFrame,
    target: str,
    feature_cols: Sequence[str],
    first_factor: Sequence[str],
    second_factor: Sequence[str],
) -> DataFrame:
    """Regress ``target`` jointly on ``feature_cols`` and the fixed effects of two factors.

    Args:
        df: The input DataFrame. Rows with a null or non-finite target or feature are dropped.
        target: The column to predict.
        feature_cols: Numeric columns that have one slope each.
        first_factor: Columns whose combinations define the first factor. Null counts as a value.
        second_factor: Columns that define the second factor in the same way.

    Returns:
        The valid rows with ``fitted`` added. The effects are not unique, but the fitted values are.
    """
    columns = [*feature_cols, target]
    valid_df = df.where(" AND ".join(map(sql.is_finite, columns)))
    factors = [
        f"struct({', '.join(sql.quote_identifiers(factor))})"
        for factor in (first_factor, second_factor)
    ]
    means_df = valid_df.selectExpr(
        *(f"coalesce(avg({sql.double(name)}), 0D)" for name in columns)
    )
    count_tasks = (valid_df.selectExpr(factor).distinct().count for factor in factors)
    means, n_first, n_second = run_concurrently(
        df.sparkSession, means_df.first, *count_tasks
    )
    group_expr, level_expr = factors if n_first >= n_second else reversed(factors)

    keyed_df = valid_df.selectExpr(
        "*", f"{group_expr} AS _group", f"{level_expr} AS _level"
    )
    centered_exprs = [
        f"({sql.double(name)} - {sql.number(mean)})"
        for name, mean in zip(columns, means)
    ]
    cells = _CellAggregates(keyed_df, centered_exprs)
    effects_df = _solve_level_effects(cells)

    # Partialling out both factors leaves a small ordinary least-squares problem.
    residual_gram = cells.products_within_groups() - cells.sum_outer(
        effects_df, "sums", "effects"
    )
    equations = NormalEquations(residual_gram[:-1, :-1], np.diag(cells.products)[:-1])
    slopes = equations.solve(residual_gram[:-1, -1])

    def build_residual_expr(exprs: Iterable[str]) -> str:
        weights = [*-slopes, 1.0]
        return f"({' + '.join(f'{sql.number(w)} * {expr}' for w, expr in zip(weights, exprs))})"

    level_lookup = Lookup(
        effects_df.selectExpr(
            "_level",
            f"{build_residual_expr(cells.each('effects[#]'))} AS _level_effect",
        ),
        ["_level"],
    )
    cell_residual = f"{build_residual_expr(cells.each('sums[#]'))} - n * _level_effect"
    group_effect = F.expr(f"sum({cell_residual}) / sum(n) AS _group_effect")
    group_lookup = Lookup(
        level_lookup.attach(cells.table).groupBy("_group").agg(group_effect), ["_group"]
    )

    residual = f"{build_residual_expr(centered_exprs)} - _level_effect - _group_effect"
    return (
        group_lookup.attach(level_lookup.attach(keyed_df))
        .withColumn("fitted", F.expr(f"{sql.double(target)} - ({residual})"))
        .drop("_group", "_level", "_level_effect", "_group_effect")
    )


class _CellAggregates:
    """Column aggregates by cell, group and level. Arrays have one entry per column.

    Attributes:
        table: Row count ``n`` and column ``sums`` per ``_group`` and ``_level``.
        groups: Row count ``group_n`` and column ``means`` per ``_group``.
        levels: Row count ``n`` and ``sums`` of the group-demeaned columns per ``_level``.
        products: The columns' cross-products over all rows.
    """

    def __init__(self, keyed_df: DataFrame, columns: Sequence[str]) -> None:
        self._width = len(columns)
        product_exprs = [f"sum({a} * {b})" for a, b in product(columns, columns)]
        cells_df = checkpoint(
            keyed_df.groupBy("_group", "_level").agg(
                F.count("*").alias("n"),
                F.expr(sql.array(f"sum({column})" for column in columns)).alias("sums"),
                F.expr(sql.array(product_exprs)).alias("products"),
            )
        )
        self.table = cells_df.drop("products")
        self.products = self._sum_square(
            cells_df, (f"products[{i}]" for i in range(len(product_exprs)))
        )

        means = self.array("sum(sums[#]) / sum(n)").alias("means")
        group_stats_df = self.table.groupBy("_group").agg(
            F.sum("n").alias("group_n"), means
        )
        self.groups = Lookup(group_stats_df, ["_group"])
        demeaned_sums = self.array("sum(sums[#] - n * means[#])").alias("sums")
        by_level = self.groups.attach(self.table).groupBy("_level")
        self.levels = checkpoint(by_level.agg(F.sum("n").alias("n"), demeaned_sums))

    def each(self, template: str) -> list[str]:
        """Expand ``template`` once per column, replacing ``#`` with the column index."""
        return [template.replace("#", str(i)) for i in range(self._width)]

    def array(self, template: str) -> Column:
        """Return the expressions from :meth:`each` as an array column."""
        return F.expr(sql.array(self.each(template)))

    def total(self, df: DataFrame, template: str) -> np.ndarray:
        """Sum the expressions from :meth:`each` over ``df``."""
        return _collect_sums(df, self.each(template))

    def sum_outer(self, df: DataFrame, left: str, right: str) -> np.ndarray:
        """Sum the outer product of two arrays over ``df``."""
        pairs = product(self.each(f"{left}[#]"), self.each(f"{right}[#]"))
        return self._sum_square(df, (f"{a} * {b}" for a, b in pairs))

    def products_within_groups(self) -> np.ndarray:
        """Return the cross-products of the group-demeaned columns."""
        return self.products - self.sum_outer(
            self.groups.table, "group_n * means", "means"
        )

    def _sum_square(self, df: DataFrame, exprs: Iterable[str]) -> np.ndarray:
        return _collect_sums(df, exprs).reshape(self._width, self._width)


def _solve_level_effects(cells: _CellAggregates) -> DataFrame:
    """Return each level with its ``effects`` on the group-demeaned columns."""
    numbered_df = checkpoint(add_row_numbers(cells.levels, [], ["_level"], "number"))
    levels = numbered_df.select("number", "n", "sums").toArrow().sort_by("number")
    if not levels.num_rows:
        return cells.levels.withColumn("effects", F.col("sums"))

    # A group has at most one cell per level, so collect_list is bounded regardless of row count.
    groups_df = checkpoint(
        Lookup(numbered_df.select("_level", "number"), ["_level"])
        .attach(cells.table)
        .groupBy("_group")
        .agg(F.collect_list(F.struct("number", "n")).alias("counts"))
        .select("counts")
    ).coalesce(math.ceil(cells.table.count() / _CELLS_PER_TASK))

    def apply_gram(effects: np.ndarray) -> np.ndarray:
        return sum_arrays(
            groups_df, partial(_apply_demeaned_gram, effects=effects), effects.shape
        )

    sums = as_matrix(levels["sums"].combine_chunks())
    level_counts = levels["n"].to_numpy()[:, None]
    effects = _conjugate_gradients(
        apply_gram, sums, level_counts, TOLERANCE**2 * np.diag(cells.products)
    )
    schema = "number long, effects array<double>"
    return numbered_df.join(
        create_local_dataframe(groups_df.sparkSession, enumerate(effects, 1), schema),
        "number",
    )


def _apply_demeaned_gram(groups: pa.RecordBatch, effects: np.ndarray) -> np.ndarray:
    """Multiply this batch's Gram matrix of group-demeaned level dummies by ``effects``."""
    count_lists = groups["counts"]
    level_numbers, counts = (
        field.to_numpy() for field in count_lists.flatten().flatten()
    )
    group_indices = np.repeat(
        np.arange(len(count_lists)), count_lists.value_lengths().to_numpy()
    )
    cells = SparseMatrix(
        group_indices,
        level_numbers - 1,
        counts.astype(float),
        (len(count_lists), len(effects)),
    )
    group_means = cells @ effects / cells.row_sums()[:, None]
    return cells.T.row_sums()[:, None] * effects - cells.T @ group_means


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    sums: np.ndarray,
    preconditioner: np.ndarray,
    squared_tolerance: np.ndarray,
) -> np.ndarray:
    """Solve ``matvec(effects) = sums`` for all columns at once, with a diagonal preconditioner."""
    effects = np.zeros(sums.shape)
    direction = 0.0
    residual = sums.copy()
    prev_norm_sq = 0.0
    while True:
        norm_sq = (residual**2 / preconditioner).sum(axis=0)
        norm_sq = np.where(norm_sq > squared_tolerance, norm_sq, 0.0)
        if not norm_sq.any():
            return effects
        direction = (
            residual / preconditioner + _safe_divide(norm_sq, prev_norm_sq) * direction
        )
        gram_direction = matvec(direction)
        step = _safe_divide(norm_sq, (direction * gram_direction).sum(axis=0))
        prev_norm_sq = norm_sq
        effects += step * direction

        # A zero step means only rounding error remains, so clear that column's residual.
        residual = (residual - step * gram_direction) * (step > 0)


def _collect_sums(df: DataFrame, expressions: Iterable[str]) -> np.ndarray:
    return np.array(
        df.selectExpr(*(f"coalesce(sum({e}), 0D)" for e in expressions)).first()
    )


def _safe_divide(values: np.ndarray, below: np.ndarray | float) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is not positive (converged columns)."""
    return np.divide(
        values, below, out=np.zeros_like(values), where=np.greater(below, 0)
    )
