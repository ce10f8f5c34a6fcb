"""Exact order statistics of a few columns, without sorting or shuffling their rows.

Spark's built-in ``median`` collects every distinct value of a column in one task. This search
instead builds a histogram, finds the bucket containing each target rank, and refines only those
buckets. It takes two passes on millions of rows and never more than four. The passes are shared
across all columns and held-out folds.

For quantiles grouped by a high-cardinality key, see :mod:`plumbline.operators.quantiles`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import cells, sql


class Series(NamedTuple):
    """Identifies the values of one searched column, optionally excluding a held-out fold."""

    column: int = 0
    held_out: int | None = None


class RankBucket(NamedTuple):
    """A histogram bucket containing a target rank.

    Across all folds, it contains ``size`` values ranging from ``low`` to ``high``. ``below`` is
    the number of values preceding the bucket, counting only those in the series.
    """

    cell: float
    low: float
    high: float
    below: int
    size: int


_UNBOUNDED_BUCKET = RankBucket(
    cell=math.nan, low=-math.inf, high=math.inf, below=0, size=0
)


class _Histogram:
    """One column's row counts by bucket and fold, with each bucket's minimum and maximum value."""

    def __init__(self, table: pa.Table, chronological: bool) -> None:
        table = table.sort_by("fold")
        self.cells, self._cell_at = np.unique(
            table["cell"].to_numpy(), return_inverse=True
        )
        self.folds = table["fold"].to_numpy()
        self._sizes = table["size"].to_numpy()
        self.lows = np.full(len(self.cells), math.inf)
        self.highs = np.full(len(self.cells), -math.inf)
        np.minimum.at(self.lows, self._cell_at, table["low"].to_numpy())
        np.maximum.at(self.highs, self._cell_at, table["high"].to_numpy())
        self._chronological, self._totals = chronological, self._counts(slice(None))

    def counts_without(self, held_out: int | None) -> np.ndarray:
        """Count rows per bucket, excluding any held-out fold (and later folds if chronological)."""
        if held_out is None:
            return self._totals
        start, end = (
            self.folds.searchsorted(held_out, side) for side in ("left", "right")
        )
        return self._totals - self._counts(
            slice(start, None if self._chronological else end)
        )

    def narrow(self, bucket: RankBucket, held_out: int | None, rank: int) -> RankBucket:
        """Return the sub-bucket of ``bucket`` that contains ``rank``."""
        in_bucket = (self.lows >= bucket.low) & (self.highs <= bucket.high)
        counts = self.counts_without(held_out) * in_bucket
        cumulative_counts = bucket.below + counts.cumsum()
        index = cumulative_counts.searchsorted(rank, side="right")
        return RankBucket(
            cell=float(self.cells[index]),
            low=float(self.lows[index]),
            high=float(self.highs[index]),
            below=int(cumulative_counts[index] - counts[index]),
            size=int(self._totals[index]),
        )

    def _counts(self, entry_slice: slice) -> np.ndarray:
        counts = np.bincount(
            self._cell_at[entry_slice], self._sizes[entry_slice], len(self.cells)
        )
        return counts.astype(np.int64)


class RankSearch:
    """Find values at target ranks. The constructor runs the first pass; :meth:`finish` the rest.

    Args:
        df: The input, which must be deterministic because it is scanned multiple times.
        values: SQL expression for an array of doubles, one per searched column. Non-finite values
            are ignored.
        n_columns: The length of that array.
        ranks: Maps a series' column index and value count to the 0-based target ranks.
        fold: A non-null integer column containing each row's fold.
        folds: The folds to hold out in turn. The full dataset is always searched as well.
        chronological: Whether holding out a fold also excludes all later folds.
        weight: An integer column of frequency weights.

    Attributes:
        sizes: The exact number of values in each series.
        brackets: The narrowest bucket found so far for each series and target rank.
    """

    def __init__(
        self,
        df: DataFrame,
        values: str,
        n_columns: int,
        ranks: Callable[[int, int], Iterable[int]],
        *,
        fold: str | None = None,
        folds: Sequence[int] = (),
        chronological: bool = False,
        weight: str | None = None,
    ) -> None:
        self._rows = df
        self._chronological = chronological
        self._values, self._n_columns = values, n_columns
        self._fold = "0L" if fold is None else sql.quote_identifier(fold)
        self._weight = "1L" if weight is None else sql.quote_identifier(weight)
        self._depth = 0
        self.sizes: dict[Series, int] = {}
        self.brackets: dict[tuple[Series, int], RankBucket] = {}

        for column_index, histogram in enumerate(self._histograms()):
            for held_out in (None, *folds):
                series = Series(column_index, held_out)
                size = self.sizes[series] = int(
                    histogram.counts_without(held_out).sum()
                )
                for rank in ranks(column_index, size) if size else ():
                    self.brackets[series, rank] = histogram.narrow(
                        _UNBOUNDED_BUCKET, held_out, rank
                    )

    def finish(self, rank_error: float = 0.0) -> RankSearch:
        """Refine each bucket to one distinct value, or a ``rank_error`` fraction of its series."""
        while pending := self._open_brackets(rank_error):
            pending_bucket_ids: list[set[float]] = [
                set() for _ in range(self._n_columns)
            ]
            for (series, _), bucket in pending.items():
                pending_bucket_ids[series.column].add(bucket.cell)
            bucket_ids_expr = sql.array(
                sql.numbers(sorted(ids)) for ids in pending_bucket_ids
            )
            predicate = f"array_contains({bucket_ids_expr}[position], {cells.cell('value', self._depth)})"

            self._depth = cells.next_depth(
                self._depth, max(b.size for b in pending.values())
            )
            histograms = self._histograms(predicate)
            for (series, rank), bucket in pending.items():
                histogram = histograms[series.column]
                self.brackets[series, rank] = histogram.narrow(
                    bucket, series.held_out, rank
                )
        return self

    def quantile(self, series: Series, probability: float) -> float | None:
        """Interpolate at position ``probability * (n - 1)``; return ``None`` for an empty series.

        The result is exact after :meth:`finish`, and within about 2% relative error before.
        """
        if not self.sizes[series]:
            return None
        position = probability * (self.sizes[series] - 1)
        lower = self.brackets[series, math.floor(position)].low
        upper = self.brackets[series, math.ceil(position)].low
        fraction = position % 1
        return lower if lower == upper else lower * (1 - fraction) + upper * fraction

    def _open_brackets(self, rank_error: float) -> dict[tuple[Series, int], RankBucket]:
        return {
            (series, rank): bucket
            for (series, rank), bucket in self.brackets.items()
            if bucket.low < bucket.high
            and bucket.size > rank_error * self.sizes[series]
        }

    def _histograms(self, predicate: str = "true") -> list[_Histogram]:
        """Build all histograms in one pass, collecting one row per nonempty bucket and fold."""
        if not self._n_columns:
            return []
        table = (
            self._rows.selectExpr(
                f"{self._fold} AS fold",
                f"{self._weight} AS weight",
                f"posexplode_outer({self._values}) AS (position, value)",
            )
            .where(f"{sql.is_finite('value')} AND {predicate}")
            .selectExpr("*", f"{cells.cell('value', self._depth)} AS cell")
            .groupBy("position", "fold", "cell")
            .agg(
                *map(
                    F.expr,
                    ("sum(weight) AS size", "min(value) AS low", "max(value) AS high"),
                )
            )
            .toArrow()
        )
        return [
            _Histogram(
                table.filter(pc.equal(table["position"], position)), self._chronological
            )
            for position in range(self._n_columns)
        ]


def quantile_ranks(*probabilities: float) -> Callable[[int, int], set[int]]:
    """Return a callback giving the ranks :meth:`RankSearch.quantile` needs for these quantiles."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("Probabilities must lie between 0 and 1.")

    def get_ranks(_: int, size: int) -> set[int]:
        positions = [probability * (size - 1) for probability in probabilities]
        return {*map(math.floor, positions), *map(math.ceil, positions)}

    return get_ranks


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute exact, linearly interpolated quantiles of a column's finite values."""
    values_expr = sql.array([sql.double(column)])
    search = RankSearch(df, values_expr, 1, quantile_ranks(*probabilities)).finish()
    return [search.quantile(Series(), probability) for probability in probabilities]
