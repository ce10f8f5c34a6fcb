"""Idempotent, order-independent upserts of a full-row change feed into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql


def get_latest_records(
    df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``version_cols``.

    Map-side aggregation deduplicates each partition first, so a key with many versions or
    duplicates shuffles only one row per task.
    """
    latest_expr = f"max_by(struct(*), struct({', '.join(sql.quote_identifiers(version_cols))})) AS newest"
    return (
        df.groupBy(sql.quote_identifier(key))
        .agg(F.expr(latest_expr))
        .select("newest.*")
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Upsert the latest records from ``source_df`` into ``target_df``. No rows are deleted.

    The result has the target's columns, the ``version_cols`` of each row's source record, and
    ``origin``: ``kept``, ``updated`` or ``inserted``, relative to the target before its first
    upsert. Because the result stores each row's version, it can be the target of later upserts,
    which ignore records older than the stored row.
    """
    if not set(version_cols) <= set(target_df.columns):
        null_versions = {
            name: F.lit(None).cast(source_df.schema[name].dataType)
            for name in version_cols
        }
        target_df = target_df.withColumns({**null_versions, "origin": F.lit("kept")})

    # Nulls sort first, so any source record is newer than a row that has never been updated.
    version_expr = f"struct({', '.join(sql.quote_identifiers(version_cols))})"
    join_condition = f"{sql.quote_identifier(key)} = _key"
    target_versions_df = target_df.selectExpr(
        f"{sql.quote_identifier(key)} AS _key", f"{version_expr} AS _stored", "origin"
    )
    source_versions_df = source_df.groupBy(
        F.col(sql.quote_identifier(key)).alias("_key")
    ).agg(F.expr(f"max({version_expr}) AS _offered"))

    # Join each side to only the other's keys and versions, rather than its full-width rows.
    unchanged_df = target_df.join(
        source_versions_df,
        F.expr(f"{join_condition} AND _offered > {version_expr}"),
        "left_anti",
    )
    upserted_df = (
        get_latest_records(source_df, key, version_cols)
        .join(target_versions_df, F.expr(join_condition), "left")
        .where(f"_key IS NULL OR {version_expr} > _stored")
        .withColumn(
            "origin", F.expr("IF(origin IN ('kept', 'updated'), 'updated', 'inserted')")
        )
    )
    return unchanged_df.union(
        upserted_df.selectExpr(*sql.quote_identifiers(target_df.columns))
    )
