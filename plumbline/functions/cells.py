"""Hierarchical, ordered histogram buckets (cells) used to narrow exact quantile searches.

A cell is a value rounded to a number of significant bits. This works without knowing the data's
range and bounds histogram size regardless of row count: the first level has 64 cells per power
of two, and each further level splits a cell into about 2**15, until cells are single values.
"""

from __future__ import annotations

from plumbline.functions import sql

_DOUBLE_BITS = 53
_SIGNIFICANT_BITS = (7, 22, 37)

#: The depth at which every distinct value has its own cell.
EXACT_DEPTH = len(_SIGNIFICANT_BITS)

#: Cells with at most this many rows are split directly into distinct values.
SMALL_CELL_ROWS = 1 << 16

# Scaling by a power of two keeps the rounding below from overflowing on the largest doubles.
_HEADROOM = 2.0**-48

# Rounded values have trailing zero bits, which cause collisions in Spark's first-level hash map.
# Multiplying by a full-precision fraction fills those bits and preserves ordering.
_GOLDEN_RATIO_CONJUGATE = 0.6180339887498949


def cell(value: str, depth: int) -> str:
    """Build SQL for the cell key of a finite ``value`` at ``depth``, an order-preserving double.

    The key sums the rounded values up to ``depth``, so no cell crosses a coarser cell's boundary.
    """
    if depth >= EXACT_DEPTH:
        return value
    scaled = f"({value} * {sql.number(_HEADROOM)})"
    sum_expr = " + ".join(
        _round_to_bits(scaled, bits) for bits in _SIGNIFICANT_BITS[: depth + 1]
    )
    return f"(({sum_expr}) * {sql.number(_GOLDEN_RATIO_CONJUGATE)})"


def approximate_value(value: str) -> str:
    """Round a finite ``value`` to first-level precision, with a relative error under 1%."""
    rounded = _round_to_bits(
        f"({value} * {sql.number(_HEADROOM)})", _SIGNIFICANT_BITS[0]
    )
    return f"({rounded} / {sql.number(_HEADROOM)})"


def next_depth(depth: int, max_cell_rows: int) -> int:
    """Return the next histogram depth, given the row count of the largest cell to split."""
    return EXACT_DEPTH if max_cell_rows <= SMALL_CELL_ROWS else depth + 1


def _round_to_bits(value: str, bits: int) -> str:
    """Round to ``bits`` significant bits by Veltkamp's splitting (Dekker, 1971)."""
    scaled = f"({value} * {sql.number(2.0 ** (_DOUBLE_BITS - bits) + 1)})"
    return f"({scaled} - ({scaled} - {value}))"
