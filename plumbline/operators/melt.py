"""Unpivot columns into rows to apply the same logic to all of them.

Grouping by column index handles any number of columns in one scan and keeps the generated code
small enough for the JVM to compile. Indices hash faster than names, so :func:`label` restores the
names only at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql


def melt(
    df: DataFrame,
    value_exprs: Iterable[str],
    index_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot SQL expressions into rows of ``keep``, ``index_col`` and ``value_col``."""
    explode_expr = f"posexplode({sql.array(value_exprs)}) AS ({sql.quote_identifier(index_col)}, {sql.quote_identifier(value_col)})"
    return df.selectExpr(*sql.quote_identifiers(keep), explode_expr)


def label(df: DataFrame, index_col: str, names: Iterable[str]) -> DataFrame:
    """Replace each index in ``index_col`` with the corresponding entry of ``names``."""
    return df.withColumn(
        index_col, F.expr(f"{sql.texts(names)}[{sql.quote_identifier(index_col)}]")
    )


def aggregate_columns(
    df: DataFrame,
    value_exprs: Mapping[str, str],
    name_col: str,
    aggregates: Sequence[Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply the same ``aggregates`` to each named SQL expression of type double.

    The aggregates can reference the ``keep`` columns and ``value``, which is null unless finite.
    They must ignore nulls: an all-null row is appended so that every name appears in ``name_col``
    even when the input is empty.
    """
    packed_df = df.selectExpr(
        *sql.quote_identifiers(keep), f"{sql.array(value_exprs.values())} AS _values"
    )
    null_row_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["NULL"] * len(keep), f"array_repeat(NULL, {len(value_exprs)})"
    )
    explode_expr = (
        f"posexplode_outer(_values) AS ({sql.quote_identifier(name_col)}, value)"
    )
    long_df = packed_df.union(null_row_df).selectExpr(
        *sql.quote_identifiers(keep), explode_expr
    )
    long_df = long_df.withColumn("value", F.expr(sql.finite("value")))
    return label(
        long_df.groupBy(sql.quote_identifier(name_col)).agg(*aggregates),
        name_col,
        value_exprs,
    )


def melt_with_types(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` along with their data types, for validating a table's schema.

    Returns:
        ``row_id`` (``key`` as a string), the column's ``header`` and ``stored_type``, and the value
        in whichever of ``bigint_value``, ``double_value`` or ``string_value`` matches that type.
    """

    def build_struct_expr(column: str) -> str:
        stored_type = df.schema[column].dataType.simpleString()
        value_exprs = {
            f"{dtype}_value": (
                sql.quote_identifier(column)
                if dtype == stored_type
                else f"{dtype}(NULL)"
            )
            for dtype in ("bigint", "double", "string")
        }
        metadata_exprs = {
            "header": sql.text(column),
            "stored_type": sql.text(stored_type),
        }
        return (
            f"struct({', '.join(sql.alias_expressions(metadata_exprs | value_exprs))})"
        )

    inline_expr = f"inline({sql.array(map(build_struct_expr, columns))})"
    return df.selectExpr(f"string({sql.quote_identifier(key)}) AS row_id", inline_expr)
