"""Count, validate and encode the levels of categorical fields.

Levels are compared as exact strings, sensitive to case, whitespace and Unicode normalization form.
Nulls map to the level ``Missing``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.operators.lookup import Lookup, anti_join_aggregated
from plumbline.operators.melt import label, melt
from plumbline.operators.numbering import add_row_numbers


def fill_category(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Cast ``fields`` to strings and fill nulls with the level ``Missing``."""
    return df.withColumns({field: F.expr(sql.level(field)) for field in fields})


def filter_level(df: DataFrame, field: str, level: str) -> DataFrame:
    """Filter to one level, using a predicate that can be pushed down for string columns."""
    predicate = f"CAST({sql.quote_identifier(field)} AS STRING) = {sql.text(level)}"
    if level == sql.MISSING_LEVEL:
        predicate += f" OR {sql.quote_identifier(field)} IS NULL"
    return df.where(predicate)


def melt_categories(
    df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``fields`` into rows of ``keep``, ``field`` (its index) and ``level_name``."""
    return melt(df, map(sql.level, fields), "field", "level_name", keep)


def level_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the row count ``n_rows`` for each observed ``field`` and ``level_name``."""
    counts_df = (
        melt_categories(df, fields)
        .groupBy("field", "level_name")
        .agg(F.count("*").alias("n_rows"))
    )
    return label(counts_df, "field", fields)


def find_invalid_codes(
    df: DataFrame, allowed_codes: Mapping[str, Sequence[str]], key: str
) -> DataFrame:
    """Find values that are not in their field's ``allowed_codes``. Nulls are always valid.

    Returns:
        ``field``, ``bad_value``, ``n_rows`` and ``first_id``, the minimum ``key`` of those rows.
    """
    string_exprs = [
        f"CAST({sql.quote_identifier(field)} AS STRING)" for field in allowed_codes
    ]
    codes_expr = sql.array(map(sql.texts, allowed_codes.values()))
    invalid_df = (
        melt(df, string_exprs, "field", "bad_value", [key])
        .where(f"NOT array_contains({codes_expr}[field], bad_value)")
        .groupBy("field", "bad_value")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(sql.quote_identifier(key)).alias("first_id"),
        )
    )
    return label(invalid_df, "field", allowed_codes)


def one_hot_encode(
    train_df: DataFrame, df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One-hot encode ``df`` in sparse form using the levels in ``train_df``, at any cardinality.

    Each field's first training level in byte order is dropped as the reference level. The other
    levels each get a dummy variable, indexed from 0.

    Returns:
        One row per input row and field: ``keep``, ``field``, ``level_name``, the active ``dummy``,
        its index ``dummy_no``, and the field's ``n_dummies``. Both ``dummy`` and ``dummy_no`` are
        null for reference and unseen levels.
    """
    train_levels_df = add_row_numbers(
        melt_categories(train_df, fields).distinct(), ["field"], ["level_name"], "place"
    )
    dummy_lookup = Lookup(train_levels_df.where("place > 1"), ["field", "level_name"])
    dummy_counts = dict(dummy_lookup.table.groupBy("field").count().collect())
    n_dummies_expr = sql.array(
        str(dummy_counts.get(index, 0)) for index in range(len(fields))
    )

    encoded_df = dummy_lookup.attach(melt_categories(df, fields, keep), how="left")
    with_counts_df = encoded_df.withColumn(
        "n_dummies", F.expr(f"{n_dummies_expr}[field]")
    )
    return label(with_counts_df, "field", fields).selectExpr(
        *sql.quote_identifiers(keep),
        "field",
        "level_name",
        "IF(place IS NULL, NULL, concat(field, '_', level_name)) AS dummy",
        "CAST(place - 2 AS INT) AS dummy_no",
        "n_dummies",
    )


def find_unseen_levels(
    train_df: DataFrame, df: DataFrame, fields: Sequence[str], key: str
) -> DataFrame:
    """Find levels in ``df`` absent from ``train_df``, which a model scores as the reference level.

    Both inputs are reduced to their distinct levels before the join.

    Returns:
        ``field``, ``level_name``, ``n_rows``, ``first_id`` and ``scored_as``, the field's first
        training level.
    """
    train_levels_df = melt_categories(train_df, fields).distinct()
    reference_levels_df = train_levels_df.groupBy("field").agg(
        F.min("level_name").alias("scored_as")
    )
    observed_levels_df = (
        melt_categories(df, fields, [key])
        .groupBy("field", "level_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(sql.quote_identifier(key)).alias("first_id"),
        )
    )
    unseen_df = anti_join_aggregated(
        observed_levels_df, train_levels_df, ["field", "level_name"]
    )
    # Safe to broadcast: there is only one row per field.
    return label(
        unseen_df.join(F.broadcast(reference_levels_df), "field", "left"),
        "field",
        fields,
    )
