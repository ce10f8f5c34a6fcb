"""Number formatting for reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NumberFormat:
    """A locale-independent number format that rounds half to even and preserves nulls."""

    decimals: int = 0
    thousands: bool = True
    prefix: str = ""

    def __call__(self, value: Column) -> Column:
        # The JVM zero-pads large doubles. Within bigint range, cast to decimal for exact digits.
        is_large = F.abs(value).between(2.0**53, 2.0**63)
        exact = (value / 2).cast("bigint").cast("decimal(20, 0)") * 2
        text = F.when(is_large, F.format_number(exact, self.decimals))
        text = text.otherwise(F.format_number(value, self.decimals))
        if not self.thousands:
            text = F.translate(text, ",", "")
        return F.concat(F.lit(self.prefix), text) if self.prefix else text


WHOLE_NUMBER = NumberFormat()
WHOLE_DOLLARS = NumberFormat(prefix="$")
TWO_DECIMALS = NumberFormat(decimals=2, thousands=False)
THREE_DECIMALS = NumberFormat(decimals=3, thousands=False)
