"""Statistical aggregates that handle constant or very small groups without raising errors."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Distance from the quartiles to the outlier bounds, in interquartile ranges.
IQR_MULTIPLIER = 1.5

#: A column is constant if the ratio of its centred to uncentred sum of squares is below this.
CONSTANT_TOLERANCE = 1e-12

Number = TypeVar("Number", Column, float)


def is_non_constant(value: Column) -> Column:
    """Check for at least two distinct values. Unlike a variance check, it has no rounding error."""
    return F.min(value) < F.max(value)


def sample_skewness(value: Column) -> Column:
    """Compute bias-corrected skewness: null for fewer than three values, 0 if all are equal."""
    n = F.count(value).cast("double")
    corrected = F.skewness(value) * F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    return F.when(n >= 3, F.when(is_non_constant(value), corrected).otherwise(0.0))


def outlier_bounds(
    q1: Number, q3: Number, multiplier: float = IQR_MULTIPLIER
) -> tuple[Number, Number]:
    """Return the lower and upper Tukey fences. Values strictly outside them are outliers."""
    margin = (q3 - q1) * multiplier
    return q1 - margin, q3 + margin
