"""Box plot statistics of the target for each level of categorical fields.

Every function processes all fields in the same passes, uses only rows with a finite target, and
groups by ``field`` and ``level_name``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.functions.statistics import IQR_MULTIPLIER, outlier_bounds
from plumbline.operators.levels import melt_categories
from plumbline.operators.lookup import Lookup
from plumbline.operators.melt import label
from plumbline.operators.numbering import add_row_numbers
from plumbline.operators.quantiles import QUARTILES, grouped_quantiles

_GROUP_KEYS = ["field", "level_name"]


def group_median(df: DataFrame, fields: Sequence[str], target: str) -> DataFrame:
    """Compute ``n_rows`` and the exact ``median`` for each level."""
    medians_df = grouped_quantiles(
        _values(df, fields, target), _GROUP_KEYS, "value", {"median": 0.5}
    )
    return label(medians_df, "field", fields)


def rank_levels(df: DataFrame, fields: Sequence[str], target: str) -> DataFrame:
    """Return :func:`group_median` with a 1-based ``rank`` within each field by ascending median."""
    medians_df = group_median(df, fields, target)
    return add_row_numbers(medians_df, ["field"], ["median", "level_name"], "rank")


def box_stats(
    df: DataFrame,
    fields: Sequence[str],
    target: str,
    iqr_multiplier: float = IQR_MULTIPLIER,
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute box plot statistics for each level.

    Whiskers end at the most extreme values within the outlier bounds, but never inside the box.
    With a nonzero ``rank_error`` the quartiles are approximate, and the other statistics are exact
    given those quartiles.

    Returns:
        ``n_rows``, ``q1``, ``median``, ``q3``, ``whisker_low``, ``whisker_high``, ``n_outliers``.
    """
    return _aggregate_box_stats(
        _flag_outliers(_values(df, fields, target), iqr_multiplier, rank_error), fields
    )


def box_outliers(
    df: DataFrame,
    fields: Sequence[str],
    target: str,
    key: str,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return rows strictly outside their level's bounds, with ``side`` as ``low`` or ``high``."""
    return box_plots(df, fields, target, key, iqr_multiplier)[1]


def box_plots(
    df: DataFrame,
    fields: Sequence[str],
    target: str,
    key: str,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> tuple[DataFrame, DataFrame]:
    """Return both :func:`box_stats` and :func:`box_outliers`, computing the quartiles once."""
    flagged_df = _flag_outliers(_values(df, fields, target, [key]), iqr_multiplier)
    outliers_df = flagged_df.where("side IS NOT NULL").select(
        "field",
        sql.quote_identifier(key),
        "level_name",
        F.col("value").alias(target),
        "side",
    )
    return _aggregate_box_stats(flagged_df, fields), label(outliers_df, "field", fields)


def _aggregate_box_stats(flagged_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    inlier = F.when(F.col("side").isNull(), F.col("value"))
    stats_df = flagged_df.groupBy(*_GROUP_KEYS).agg(
        F.count("*").alias("n_rows"),
        *(F.max(quartile).alias(quartile) for quartile in QUARTILES),
        F.least(F.min(inlier), F.max("q1")).alias("whisker_low"),
        F.greatest(F.max(inlier), F.max("q3")).alias("whisker_high"),
        F.count("side").alias("n_outliers"),
    )
    return label(stats_df, "field", fields)


def _values(
    df: DataFrame, fields: Sequence[str], target: str, keep: Sequence[str] = ()
) -> DataFrame:
    melted_df = melt_categories(
        df.where(sql.is_finite(target)), fields, [*keep, target]
    )
    return melted_df.selectExpr(
        *sql.quote_identifiers(keep), *_GROUP_KEYS, f"{sql.double(target)} AS value"
    )


def _flag_outliers(
    values_df: DataFrame, iqr_multiplier: float, rank_error: float = 0.0
) -> DataFrame:
    """Join each value to its level's quartiles and set ``side`` for outliers."""
    quartiles_df = grouped_quantiles(
        values_df, _GROUP_KEYS, "value", QUARTILES, rank_error
    )
    low, high = outlier_bounds(F.col("q1"), F.col("q3"), iqr_multiplier)
    side = F.when(F.col("value") < low, "low").when(F.col("value") > high, "high")
    return Lookup(quartiles_df, _GROUP_KEYS).attach(values_df).withColumn("side", side)
