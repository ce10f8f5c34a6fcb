"""Equal-width binning with edge comparisons that match exact arithmetic."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_edges(low: float, high: float, bins: int) -> list[float]:
    """Return the ``bins + 1`` edges from ``low`` to ``high``.

    Each exact edge is rounded up to the nearest double, so comparing a double with it gives the
    same result as comparing with the exact edge.
    """
    width = (Fraction(high) - Fraction(low)) / bins
    return [_ceil_to_double(Fraction(low) + width * i) for i in range(bins + 1)]


def bin_index(value: Column, edges: Column, bins: int) -> Column:
    """Return the zero-based bin index of ``value``, given edges from :func:`bin_edges`.

    Bins include their lower edge, and the last bin also includes the maximum. If all edges are
    equal, the value is assigned to the middle bin.
    """
    low, high = edges[0], edges[bins]
    ratio = F.try_divide(value / 2 - low / 2, high / 2 - low / 2)
    nearest_edge = F.greatest(
        F.least(F.rint(ratio * bins).cast("int"), F.lit(bins - 1)), F.lit(0)
    )
    index = nearest_edge - (value < F.get(edges, nearest_edge)).cast("int")
    return F.when(low == high, bins // 2).otherwise(index)


def _ceil_to_double(exact: Fraction) -> float:
    nearest = float(exact)
    return nearest if nearest >= exact else math.nextafter(nearest, math.inf)
