"""Row-wise transformations. Each is a single projection with no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from plumbline.functions import sql
from plumbline.functions.formatting import NumberFormat
from plumbline.functions.terms import Term


def present_value(field: StructField) -> str:
    """Return a SQL expression for a column of any type, replacing NaN and infinity with null."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return (
            f"IF({sql.is_finite(field.name)}, {sql.quote_identifier(field.name)}, NULL)"
        )
    return sql.quote_identifier(field.name)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null so that missing values have a single representation."""
    return df.selectExpr(
        *sql.alias_expressions(
            {field.name: present_value(field) for field in df.schema}
        )
    )


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns``, preserving the DataFrame's column order."""
    requested = set(columns)
    if missing := requested - set(df.columns):
        raise ValueError(f"The table lacks {', '.join(sorted(missing))}.")
    return df.selectExpr(
        *sql.quote_identifiers(name for name in df.columns if name in requested)
    )


def select_features(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Select ``fields`` for training, replacing non-finite values with null."""
    return nullify_non_finite(select_columns(df, fields))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    source_columns = {name: sql.quote_identifier(name) for name in df.columns}
    casts = {
        field.name: f"CAST({source_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
        for field in schema
    }
    return df.selectExpr(*sql.alias_expressions(casts))


def with_column_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive SQL expression as a column that is evaluated only once per row.

    The optimizer inlines an ordinary projection into every filter that references it. Generators
    are not inlined, so the expression is wrapped in one that yields a single row.
    """
    return df.selectExpr(
        "*", f"explode(array({expression})) AS {sql.quote_identifier(name)}"
    )


def add_terms(df: DataFrame, terms: Iterable[Term]) -> DataFrame:
    """Add one column per term: an integer for a plain 0/1 indicator, otherwise a double."""
    return df.withColumns(
        {
            term.name: F.expr(term.filled()).cast("double" if term.factors else "int")
            for term in terms
        }
    )


def rescale(
    df: DataFrame, columns: Sequence[str], divisor: float, suffix: str = ""
) -> DataFrame:
    """Divide ``columns`` by ``divisor`` as doubles and append ``suffix`` to their names."""
    scaled = {
        name: F.expr(f"{sql.double(name)} / {sql.number(divisor)}") for name in columns
    }
    return df.withColumns(scaled).withColumnsRenamed(
        {name: name + suffix for name in columns}
    )


def format_columns(df: DataFrame, formats: Mapping[str, NumberFormat]) -> DataFrame:
    """Replace numeric columns with formatted strings."""
    return df.withColumns(
        {name: fmt(F.col(sql.quote_identifier(name))) for name, fmt in formats.items()}
    )
