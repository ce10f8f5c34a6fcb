"""Profile a table and its target before modeling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.functions.metrics import mae
from plumbline.functions.statistics import sample_skewness
from plumbline.operators.columns import nullify_non_finite, present_value
from plumbline.operators.lookup import Lookup
from plumbline.operators.melt import aggregate_columns
from plumbline.operators.quantiles import grouped_quantiles
from plumbline.operators.rank_search import (
    RankSearch,
    Series,
    exact_quantiles,
    quantile_ranks,
)
from plumbline.runtime import create_local_dataframe


def preview(
    rows: DataFrame, columns: Sequence[str], order_by: str, limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, using a per-task top-k, not a full sort."""
    top_df = rows.orderBy(sql.quote_identifier(order_by)).limit(limit)
    return nullify_non_finite(top_df.selectExpr(*sql.quote_identifiers(columns)))


def missing_profile(rows: DataFrame) -> DataFrame:
    """Count null, NaN and infinite values per column. Empty strings do not count as missing."""
    counts_sql = sql.array(f"count({present_value(field)})" for field in rows.schema)
    return (
        rows.selectExpr("count(*) AS n_rows", f"{counts_sql} AS counts")
        .selectExpr("n_rows", "posexplode(counts) AS (position, n_present)")
        .selectExpr(
            f"{sql.texts(rows.columns)}[position] AS column_name",
            "position + 1 AS ordinal",
            "n_rows",
            "n_rows - n_present AS n_missing",
            "try_divide(n_rows - n_present, n_rows) AS missing_share",
        )
    )


def column_summary(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, range and skewness of finite values per numeric field."""
    value = F.col("value")
    statistics = [
        F.count(value).alias("n_values"),
        F.avg(value).alias("mean_value"),
        F.stddev_samp(value).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        sample_skewness(value).alias("skewness"),
    ]
    return aggregate_columns(
        rows, {field: sql.double(field) for field in fields}, "field", statistics
    )


def target_summary(
    rows: DataFrame, target: str, by: Sequence[str] = (), median: float | None = None
) -> DataFrame:
    """Compute exact summary statistics and constant-baseline errors for the target.

    ``baseline_mae`` is the error of always predicting the median, and ``baseline_rmse`` that of
    always predicting the mean. ``n_rows`` counts all rows; the other statistics use the
    ``n_values`` finite values. Returns exactly one row without ``by``, and otherwise one row per
    group that has a finite value. Pass a precomputed overall ``median`` to skip the quantile search.
    """
    values_df = rows.selectExpr(
        *sql.quote_identifiers(by), f"{sql.finite(target)} AS _target"
    )
    if by:
        medians_df = grouped_quantiles(values_df, by, "_target", {"_median": 0.5}).drop(
            "n_rows"
        )
        values_df = Lookup(medians_df, by).attach(values_df)
    else:
        if median is None:
            (median,) = exact_quantiles(values_df, "_target", [0.5])
        values_df = values_df.withColumn("_median", F.lit(median).cast("double"))

    value = F.col("_target")
    return values_df.groupBy(*sql.quote_identifiers(by)).agg(
        F.count("*").alias("n_rows"),
        F.count(value).alias("n_values"),
        F.avg(value).alias("mean_value"),
        F.max("_median").alias("median_value"),
        F.stddev_samp(value).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        sample_skewness(value).alias("skewness"),
        mae(value, F.col("_median")).alias("baseline_mae"),
        F.stddev_pop(value).alias("baseline_rmse"),
    )


def medians(
    rows: DataFrame, fields: Sequence[str], rank_error: float = 0.0
) -> DataFrame:
    """Compute the exact count of finite values and their ``median`` for each numeric ``field``.

    With a nonzero ``rank_error``, the search stops at any value within that relative rank error of
    the median, which halves the number of passes on very large tables.
    """
    values_sql = sql.array(map(sql.double, fields))
    search = RankSearch(rows, values_sql, len(fields), quantile_ranks(0.5)).finish(
        rank_error
    )
    records = [
        (field, search.sizes[Series(i)], search.quantile(Series(i), 0.5))
        for i, field in enumerate(fields)
    ]
    return create_local_dataframe(
        rows.sparkSession, records, "field string, n_values bigint, median double"
    )


def approx_distinct_counts(rows: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Compute the exact non-missing count and a HyperLogLog distinct count for each column.

    The standard error is about ``2 ** (-sketch_bits / 2)``, under 1% by default.
    """
    hash_exprs = {
        f"_{i}": f"IF({value} IS NULL, NULL, xxhash64({value}))"
        for i, value in enumerate(map(present_value, rows.schema))
    }
    counts_sql = sql.array(
        f"struct({sql.text(column)} AS column_name, count({alias}) AS n_present, "
        f"hll_sketch_estimate(hll_sketch_agg({alias}, {sketch_bits:d})) AS approx_distinct)"
        for column, alias in zip(rows.columns, hash_exprs)
    )
    hashed_df = rows.selectExpr(*sql.alias_expressions(hash_exprs))
    return hashed_df.selectExpr(f"{counts_sql} AS counts").selectExpr("inline(counts)")
