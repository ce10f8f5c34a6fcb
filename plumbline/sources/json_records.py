"""Conform partial JSON records to a table schema without coercing values of the wrong type."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from plumbline.functions import sql
from plumbline.operators.columns import with_column_once

# Spark's parser limits nesting depth and number, key and string lengths. The lowest limit is 1,000.
_MIN_OVERSIZED_LENGTH = 1000

_STRING_OR_BRACKET = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[\[\]{}]')
_REPARSED_SCHEMA = "struct<numbers: map<string, double>, texts: map<string, string>>"


def conform_json(
    df: DataFrame,
    payload_col: str,
    fields: Iterable[StructField],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract ``fields`` from the JSON objects in ``payload_col``, parsing each payload once.

    Numeric fields accept any JSON number, as a double; all other fields accept a JSON string.
    A missing key, a JSON null or a type mismatch yields null for that field only.

    Returns:
        The ``keep`` columns, ``is_valid`` and the extracted fields. ``is_valid`` is true if the
        payload is exactly one JSON object; otherwise all fields are null.
    """
    # Spark's parser ignores content after the first JSON value. To detect it, wrap the payload in
    # an array with its hash as a sentinel: only a single, complete value leaves it at index 1.
    quoted_col = sql.quote_identifier(payload_col)
    sentinel = f"xxhash64({quoted_col})"
    wrapped = f"try_parse_json(concat('[', {quoted_col}, ',', {sentinel}, ']'))"
    is_single_value = f"try_variant_get(_wrapped, '$[1]', 'bigint') = {sentinel}"
    record = "try_variant_get(_wrapped, '$[0]', 'map<string, variant>')"

    fields = list(fields)
    needs_reparse = F.expr(
        f"_wrapped IS NULL AND octet_length({quoted_col}) >= {_MIN_OVERSIZED_LENGTH}"
    )
    reparsed = _reparse(
        F.when(needs_reparse, F.col(quoted_col)), {field.name for field in fields}
    )

    parsed_df = with_column_once(df, "_wrapped", wrapped).withColumn(
        "_reparsed", reparsed
    )
    return with_column_once(
        parsed_df, "_record", f"IF({is_single_value}, {record}, NULL)"
    ).selectExpr(
        *sql.quote_identifiers(keep),
        "_record IS NOT NULL OR _reparsed.numbers IS NOT NULL AS is_valid",
        *sql.alias_expressions(
            {field.name: _json_field_expr(field) for field in fields}
        ),
    )


def _json_field_expr(field: StructField) -> str:
    key = sql.text(field.name)
    value = f"try_element_at(_record, {key})"
    json_type = f"schema_of_variant({value})"
    if isinstance(field.dataType, NumericType):
        is_number = f"{json_type} NOT IN ('STRING', 'BOOLEAN')"
        return f"IF({is_number}, try_cast({value} AS DOUBLE), _reparsed.numbers[{key}])"
    return (
        f"IF({json_type} = 'STRING', CAST({value} AS STRING), _reparsed.texts[{key}])"
    )


def _reparse(rejected_payload: Column, keys: Collection[str]) -> Column:
    """Extract the numeric and string values for ``keys`` with a fallback Python parser.

    ``rejected_payload`` is null except for the few payloads that need reparsing.
    """

    def extract_fields(payload: str | None) -> tuple:
        record = None if payload is None else _parse_top_level(payload)
        if not isinstance(record, dict):
            return None, None
        items = [(key, record.get(key)) for key in keys]
        strings = [
            (key, value.encode(errors="replace"))
            for key, value in items
            if type(value) is str
        ]
        return [(key, value) for key, value in items if type(value) is float], strings

    @F.arrow_udf(_REPARSED_SCHEMA)
    def reparse(payloads: pa.Array) -> pa.Array:
        map_types = (
            pa.map_(pa.string(), dtype) for dtype in (pa.float64(), pa.string())
        )
        rows = [extract_fields(payload) for payload in payloads.to_pylist()]
        return pa.array(rows, pa.struct(zip(["numbers", "texts"], map_types)))

    return reparse(F.make_valid_utf8(rejected_payload))


def _parse_top_level(payload: str) -> object:
    """Parse the top level of arbitrarily nested JSON, or return ``None`` if it is invalid.

    Nested arrays and objects are validated, then replaced with empty lists.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON.")

    parse = json.JSONDecoder(parse_int=float, parse_constant=reject_constant).decode
    stack, position = [[]], 0
    try:
        for token in _STRING_OR_BRACKET.finditer(payload):
            if token[0] in "[{":
                stack[-1].append(payload[position : token.start()])
                stack.append([])
                position = token.start()
            elif token[0] in "]}" and len(stack) > 1:
                value = "".join([*stack.pop(), payload[position : token.end()]])
                parse(value)
                stack[-1].append(value if len(stack) == 1 else "[]")
                position = token.end()
        return (
            parse("".join([*stack[0], payload[position:]])) if len(stack) == 1 else None
        )
    except ValueError:
        return None
