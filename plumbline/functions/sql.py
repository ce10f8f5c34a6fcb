"""Spark SQL fragments for expressions that repeat over many columns.

Each ``Column`` operation makes several calls from Python into the JVM. A projection of eighty
columns takes a second to build that way and a few milliseconds as SQL strings, so wide
projections use SQL strings. All identifiers and literals are escaped through this module.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

MISSING_LEVEL = "Missing"

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .,:()<>&#/+-]*")


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote_identifier(name) for name in names]


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build ``expression AS name`` for each entry, for use in ``selectExpr``."""
    return [
        f"{expression} AS {quote_identifier(name)}"
        for name, expression in expressions.items()
    ]


def number(value: float) -> str:
    """Build a double literal that preserves the full precision of ``value``."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"


def text(value: str) -> str:
    """Build a string literal. Hex-encode unsafe text to avoid escapes and variable substitution."""
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def array(expressions: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(expressions)})"


def numbers(values: Iterable[float]) -> str:
    """Build an array literal of doubles, possibly empty."""
    return f"CAST({array(map(number, values))} AS ARRAY<DOUBLE>)"


def texts(values: Iterable[str]) -> str:
    """Build an array literal of strings, possibly empty."""
    return f"CAST({array(map(text, values))} AS ARRAY<STRING>)"


def array_map_literal(entries: Mapping[str, Iterable[float]]) -> str:
    """Build a map literal from strings to arrays of doubles, possibly empty."""
    pairs = ", ".join(
        f"{text(key)}, {array(map(number, vals))}" for key, vals in entries.items()
    )
    return f"CAST(map({pairs}) AS MAP<STRING, ARRAY<DOUBLE>>)"


def is_one_of(expression: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate for a string expression, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(text, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def double(name: str) -> str:
    """Cast a column to double to avoid integer overflow in arithmetic."""
    return f"CAST({quote_identifier(name)} AS DOUBLE)"


def is_finite(name: str) -> str:
    """Build a range predicate for finite values that can be pushed down to Parquet scans.

    Spark orders NaN above infinity, so the range excludes it as well.
    """
    return f"({quote_identifier(name)} > {number(-math.inf)} AND {quote_identifier(name)} < {number(math.inf)})"


def finite_or(expression: str, default: str = "NULL") -> str:
    """Replace null, NaN and infinite values of a double expression with ``default``."""
    return f"IF(abs({expression}) < {number(math.inf)}, {expression}, {default})"


def finite(name: str) -> str:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    return finite_or(double(name))


def level(name: str) -> str:
    """Cast a categorical column to string without normalizing it; fill nulls with ``Missing``."""
    return f"coalesce(CAST({quote_identifier(name)} AS STRING), {text(MISSING_LEVEL)})"
