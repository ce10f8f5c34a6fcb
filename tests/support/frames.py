"""Helpers for asserting DataFrame contents and inspecting query plans."""

from __future__ import annotations

import contextlib
import io
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def assert_rows_equal(
    df: DataFrame,
    expected: Iterable[Sequence],
    rel: float = 1e-7,
    abs_tol: float = 1e-9,
) -> None:
    """Assert that ``df`` has the ``expected`` rows in any order, with a tolerance for doubles."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for name, a, b in zip(df.columns, actual_row, expected_row, strict=True):
            if isinstance(a, float) and b is not None:
                is_equal = math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
            else:
                is_equal = a == b
            assert is_equal, f"{name} is {a!r} instead of {b!r} in {actual_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point rounding cannot change the order."""
    non_floats = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_floats, [value for value in row if isinstance(value, float)]
