"""Exact quantiles per group, for any number of groups of any size.

Uses the algorithm from :mod:`plumbline.operators.rank_search` with its state in a DataFrame.
Rows are only counted, with map-side partial aggregation, and windows run over histogram buckets
rather than raw values, so even a group containing a third of the table causes no task skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions import cells, sql
from plumbline.operators.lookup import Lookup

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def grouped_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's finite values.

    Args:
        df: The input, which must be deterministic because it is scanned multiple times.
        group_by: The grouping columns.
        column: The numeric column.
        quantiles: Mapping of output column name to probability.
        rank_error: Allowed rank error as a fraction of the group's row count. Larger values can
            save passes; 0 gives exact quantiles.

    Returns:
        One row per group with a finite value: the grouping columns, ``n_rows`` and the quantiles.
    """
    group_cols = sql.quote_identifiers(group_by)

    # The coalesce changes no values. It marks the column non-nullable, allowing a cheaper join.
    values_df = (
        df.where(sql.is_finite(column))
        .selectExpr(*group_cols, f"coalesce({sql.double(column)}, 0D) AS _value")
        .selectExpr("*", f"{cells.cell('_value', 0)} AS _root")
    )
    contains_target_rank = _contains_any_rank_expr(quantiles.values())
    needs_refinement = f"_low < _high AND _size > {sql.number(rank_error)} * n_rows"

    buckets_df = (
        _aggregate_buckets(values_df, [*group_cols, "_root"])
        .withColumn("n_rows", F.sum("_size").over(Window.partitionBy(*group_cols)))
        .withColumn("_below", _preceding_row_count(group_cols))
        .where(contains_target_rank)
    )
    depth = 0
    while depth < cells.EXACT_DEPTH:
        bucket_lookup = Lookup(
            buckets_df,
            [*group_by, "_root"],
            probes=[f"max(IF({needs_refinement}, _size, NULL))"],
        )
        buckets_df, (max_bucket_size,) = bucket_lookup.table, bucket_lookup.probed
        if max_bucket_size is None:
            break
        depth = cells.next_depth(depth, max_bucket_size)
        candidates_df = (
            bucket_lookup.attach(values_df)
            .where("_value >= _low AND _value <= _high")
            .selectExpr("*", f"{cells.cell('_value', depth)} AS _cell")
        )
        buckets_df = (
            _aggregate_buckets(
                candidates_df, [*group_cols, "_root", "n_rows", "_below", "_cell"]
            )
            .withColumn(
                "_below",
                F.col("_below") + _preceding_row_count([*group_cols, "_below"]),
            )
            .where(contains_target_rank)
            .drop("_cell")
        )

    return buckets_df.groupBy(*group_cols, "n_rows").agg(
        *(F.expr(_interpolation_expr(p)).alias(name) for name, p in quantiles.items())
    )


def _aggregate_buckets(values_df: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    return values_df.groupBy(*bucket_keys).agg(
        F.count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _preceding_row_count(partition_cols: Sequence[str]) -> Column:
    """Return the total row count of the preceding buckets in the window partition."""
    window = Window.partitionBy(*partition_cols).orderBy("_low")
    return F.sum("_size").over(window) - F.col("_size")


def _quantile_position_expr(probability: float) -> str:
    if not 0 <= probability <= 1:
        raise ValueError("Probabilities must lie between 0 and 1.")
    return f"({sql.number(probability)} * (n_rows - 1))"


def _contains_rank_expr(rank: str) -> str:
    return f"({rank} >= _below AND {rank} < _below + _size)"


def _contains_any_rank_expr(probabilities: Iterable[float]) -> str:
    rank_exprs = [
        f"{round_fn}({_quantile_position_expr(p)})"
        for p in probabilities
        for round_fn in ("floor", "ceil")
    ]
    return " OR ".join(map(_contains_rank_expr, rank_exprs))


def _interpolation_expr(probability: float) -> str:
    position = _quantile_position_expr(probability)
    lower = f"max(IF({_contains_rank_expr(f'floor({position})')}, _low, NULL))"
    upper = f"max(IF({_contains_rank_expr(f'ceil({position})')}, _low, NULL))"
    fraction = f"({position} - floor({position}))"
    return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
