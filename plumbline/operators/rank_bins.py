"""Bin rows by exact rank, like ``ntile`` but without shuffling all rows to one partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.operators.rank_search import RankBucket, RankSearch, Series


def rank_bin(
    df: DataFrame,
    order_by: Sequence[str],
    key: str,
    get_start_ranks: Callable[[int], Sequence[int]],
) -> Column:
    """Return each row's 0-based bin index, with ``df`` sorted by ``order_by`` and then ``key``.

    Only the bin boundaries are looked up. The returned expression compares each row against them,
    so it needs no shuffle and is unaffected by skew, even if a third of the rows share one value.

    Args:
        df: The input, which must be deterministic because it is scanned multiple times.
        order_by: The sort columns, which must contain finite numbers.
        key: A column of unique integers, used to break ties.
        get_start_ranks: Maps the row count to the 0-based start rank of each bin after the first.
    """
    # A double represents 32-bit but not 64-bit integers exactly, so search the key in two halves.
    key_expr = f"CAST({sql.quote_identifier(key)} AS BIGINT)"
    key_halves = [f"shiftright({key_expr}, 32)", f"{key_expr} & {2**32 - 1}"]
    sort_exprs = [
        *map(sql.double, order_by),
        *(f"CAST({half} AS DOUBLE)" for half in key_halves),
    ]

    def get_valid_start_ranks(_: int, n_rows: int) -> list[int]:
        return [rank for rank in get_start_ranks(n_rows) if rank < n_rows]

    search = RankSearch(
        df, sql.array(sort_exprs[:1]), 1, get_valid_start_ranks
    ).finish()
    boundaries = [
        _BinBoundary(rank) for rank in get_valid_start_ranks(0, search.sizes[Series()])
    ]
    for boundary in boundaries:
        boundary.extend(search.brackets[Series(), boundary.rank])

    for tie_breaker in sort_exprs[1:]:
        _break_ties(
            df,
            sort_exprs,
            tie_breaker,
            [boundary for boundary in boundaries if boundary.rank],
        )
    if any(boundary.rank for boundary in boundaries):
        raise ValueError("Rows cannot be ranked: their key is not unique.")
    return F.expr(
        " + ".join(
            [
                "0",
                *(
                    f"CAST({boundary.reached(sort_exprs)} AS INT)"
                    for boundary in boundaries
                ),
            ]
        )
    )


@dataclass
class _BinBoundary:
    """A bin's first row, identified by a sort key prefix and its rank among rows sharing it."""

    rank: int
    leading: list[str] = field(default_factory=list)

    def extend(self, bucket: RankBucket) -> None:
        self.leading.append(sql.number(bucket.low))
        self.rank -= bucket.below

    def tied(self, sort_exprs: Sequence[str]) -> str:
        return " AND ".join(
            f"{expr} = {value}" for expr, value in zip(sort_exprs, self.leading)
        )

    def reached(self, sort_exprs: Sequence[str]) -> str:
        condition = "true"
        for expr, value in reversed(list(zip(sort_exprs, self.leading))):
            condition = f"({expr} > {value} OR ({expr} = {value} AND {condition}))"
        return condition


def _break_ties(
    df: DataFrame,
    sort_exprs: Sequence[str],
    tie_breaker: str,
    boundaries: Sequence[_BinBoundary],
) -> None:
    """Extend each tied boundary with its next sort value, using one shared search."""
    tied_values_expr = sql.array(
        f"IF({boundary.tied(sort_exprs)}, {tie_breaker}, NULL)"
        for boundary in boundaries
    )
    search = RankSearch(
        df, tied_values_expr, len(boundaries), lambda index, _: [boundaries[index].rank]
    ).finish()
    for index, boundary in enumerate(boundaries):
        boundary.extend(search.brackets[Series(index), boundary.rank])
