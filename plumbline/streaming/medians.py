"""Compute exact running medians over a stream, at a cost proportional to the batch size.

Per-value counts are kept only for a *band* around each median. Values outside the band are clamped
to its bounds, which preserves ranks. The band extends twice the batch size on each side, so the
median rarely leaves it. Values from earlier batches are rescanned only when it does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.operators.rank_search import RankSearch, Series, quantile_ranks
from plumbline.streaming.batches import MicroBatch

#: Bounds of a band that includes all values.
UNBOUNDED_BAND = (-math.inf, math.inf)

_BAND_MARGIN_BATCHES = 2

Bounds = Sequence[Sequence[float]]


def update_medians(
    batch: MicroBatch, n_rows: int, bounds: Bounds
) -> tuple[list[float | None], Bounds]:
    """Merge the batch's ``n_rows`` packed rows and return each slot's median and updated bounds."""
    exploded_df = batch.rows.selectExpr(
        "posexplode_outer(values) AS (slot, value)", "1L AS n"
    )
    new_counts_df = batch.write(
        "values", _merge_counts(exploded_df.where(sql.is_finite("value")))
    )
    margin = _BAND_MARGIN_BATCHES * n_rows or math.inf

    counts_df = batch.previous("band", new_counts_df).union(
        _clamp_values(new_counts_df, bounds)
    )
    search = _search(counts_df, len(bounds), margin)
    if not all(
        _contains_median(search, slot, *band) for slot, band in enumerate(bounds)
    ):
        counts_df, bounds = batch.history("values", new_counts_df).union(
            new_counts_df
        ), [UNBOUNDED_BAND] * len(bounds)
        search = _search(counts_df, len(bounds), margin)

    bounds = [
        _narrow_bounds(search, slot, margin, *band) for slot, band in enumerate(bounds)
    ]
    batch.write("band", _merge_counts(_clamp_values(counts_df, bounds)))
    return [search.quantile(Series(slot), 0.5) for slot in range(len(bounds))], bounds


def _search(counts_df: DataFrame, n_slots: int, margin: float) -> RankSearch:
    def get_target_ranks(slot: int, size: int) -> set[int]:
        edge_ranks = {
            rank
            for rank in (size // 2 - margin, size // 2 + margin)
            if 0 <= rank < size
        }
        return quantile_ranks(0.5)(slot, size) | edge_ranks

    values_expr = sql.array(
        f"IF(slot = {slot}, value, NULL)" for slot in range(n_slots)
    )
    return RankSearch(
        counts_df, values_expr, n_slots, get_target_ranks, weight="n"
    ).finish()


def _contains_median(search: RankSearch, slot: int, low: float, high: float) -> bool:
    size = search.sizes[Series(slot)]
    median_ranks = quantile_ranks(0.5)(slot, size) if size else ()
    return all(
        low < search.brackets[Series(slot), rank].low < high for rank in median_ranks
    )


def _narrow_bounds(
    search: RankSearch, slot: int, margin: float, low: float, high: float
) -> list[float]:
    """Narrow the bounds to just outside the band's edge values, so their counts stay exact."""
    median_rank = search.sizes[Series(slot)] // 2
    if lower_bracket := search.brackets.get((Series(slot), median_rank - margin)):
        low = max(low, math.nextafter(lower_bracket.low, -math.inf))
    if upper_bracket := search.brackets.get((Series(slot), median_rank + margin)):
        high = min(high, math.nextafter(upper_bracket.low, math.inf))
    return [low, high]


def _clamp_values(counts_df: DataFrame, bounds: Bounds) -> DataFrame:
    lower_bounds, upper_bounds = map(sql.numbers, zip(*bounds))
    clamp_expr = f"least(greatest(value, {lower_bounds}[slot]), {upper_bounds}[slot])"
    return counts_df.withColumn("value", F.expr(clamp_expr))


def _merge_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("slot", "value").agg(F.sum("n").alias("n"))
