"""Compute per-group medians and modes, and detect values outside the training range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.operators.melt import label, melt
from plumbline.operators.quantiles import grouped_quantiles


def compute_medians_and_modes(
    df: DataFrame,
    group_by: Sequence[str],
    numeric_fields: Sequence[str],
    categorical_fields: Sequence[str],
) -> DataFrame:
    """Compute each group's ``n_rows``, exact numeric medians and categorical modes.

    Ties for the mode go to the first level in byte order. Both field lists must be nonempty.
    """
    group_cols = sql.quote_identifiers(group_by)
    values_df = melt(df, map(sql.double, numeric_fields), "_slot", "value", group_by)
    medians_df = grouped_quantiles(
        values_df, [*group_by, "_slot"], "value", {"_median": 0.5}
    ).drop("n_rows")
    levels_df = melt(
        df, map(sql.level, categorical_fields), "_slot", "_level", group_by
    )
    counts_df = levels_df.groupBy(*group_cols, "_slot", "_level").agg(
        F.count("*").alias("_count")
    )

    agg_exprs = {"n_rows": "sum(_count) FILTER (WHERE _slot = 0)"}
    for index, field in enumerate(numeric_fields):
        agg_exprs[field] = f"max(_median) FILTER (WHERE _slot = {index})"
    for index, field in enumerate(categorical_fields):
        matches_field = f"_slot = {index} AND _level IS NOT NULL"
        agg_exprs[field] = (
            f"min_by(_level, struct(-_count, _level)) FILTER (WHERE {matches_field})"
        )

    combined_df = medians_df.unionByName(counts_df, allowMissingColumns=True)
    return combined_df.groupBy(*group_cols).agg(
        *map(F.expr, sql.alias_expressions(agg_exprs))
    )


def find_out_of_range_values(
    train_df: DataFrame, df: DataFrame, fields: Sequence[str], key: str
) -> DataFrame:
    """Find finite values in ``df`` that fall outside their field's range in ``train_df``.

    Returns:
        ``key``, ``field``, ``value``, ``training_min`` and ``training_max``.
    """
    value_exprs = [sql.finite(field) for field in fields]
    min_values, max_values = train_df.selectExpr(
        sql.array(f"coalesce(min({expr}), double('-inf'))" for expr in value_exprs),
        sql.array(f"coalesce(max({expr}), double('inf'))" for expr in value_exprs),
    ).first()
    with_bounds_df = melt(df, value_exprs, "field", "value", [key]).selectExpr(
        "*",
        f"{sql.numbers(min_values)}[field] AS training_min",
        f"{sql.numbers(max_values)}[field] AS training_max",
    )
    return label(
        with_bounds_df.where("value < training_min OR value > training_max"),
        "field",
        fields,
    )
