"""Split a table into folds for cross-validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.functions.folds import (
    DEFAULT_FOLDS,
    DEFAULT_SEED,
    hash_digits_sql,
    hash_fold,
)
from plumbline.operators.rank_bins import rank_bin
from plumbline.runtime import create_local_dataframe


def kfold_assign(
    df: DataFrame, key: str, n_folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a hash-based ``fold``, independent of other rows. Fold sizes are only roughly equal."""
    return df.withColumn("fold", hash_fold(key, n_folds, seed))


def kfold_balanced(
    df: DataFrame, key: str, n_folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a pseudorandom ``fold`` such that sizes differ by at most one, with larger folds first.

    Rows are ordered by MD5("<seed>:<key>") of their unique integer ``key`` and split at exact
    ranks, so the assignment depends only on the seed and the set of keys.
    """

    def get_fold_boundaries(n_rows: int) -> list[int]:
        fold_size, remainder = divmod(n_rows, n_folds)
        return [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]

    # Compare the digest in three parts so that each is exactly representable as a double.
    hash_cols = {
        f"_draw_{start}": F.expr(hash_digits_sql(key, seed, start, 11))
        for start in (0, 11, 22)
    }
    hashed_df = df.withColumns(hash_cols)
    return hashed_df.withColumn(
        "fold", rank_bin(hashed_df, list(hash_cols), key, get_fold_boundaries)
    ).drop(*hash_cols)


def fold_split(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation splits for one fold.

    If the table is stored partitioned by ``fold``, each split reads only its own partitions.
    """
    return df.where(F.col("fold") != fold), df.where(F.col("fold") == fold)


def summarize_folds(
    df: DataFrame, key: str, target: str, n_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Compute ``n_rows``, the target's ``total``, ``min_id`` and ``max_id`` per fold and split.

    Rows are aggregated once by fold, and the training and validation statistics are rolled up from
    those partial aggregates.
    """
    fold_totals_df = df.groupBy(F.col("fold").alias("own_fold")).agg(
        F.count("*").alias("n_rows"),
        F.sum(sql.quote_identifier(target)).alias("total"),
        F.min(sql.quote_identifier(key)).alias("min_id"),
        F.max(sql.quote_identifier(key)).alias("max_id"),
    )
    exploded_df = fold_totals_df.selectExpr(
        "*", f"explode(sequence(0, {n_folds - 1:d})) AS fold"
    ).withColumn("side", F.expr("IF(own_fold = fold, 'validation', 'train')"))
    empty_splits_df = create_local_dataframe(
        df.sparkSession,
        [
            (fold, split, 0)
            for fold in range(n_folds)
            for split in ("train", "validation")
        ],
        "fold int, side string, n_rows bigint",
    )
    return (
        exploded_df.unionByName(empty_splits_df, allowMissingColumns=True)
        .groupBy("fold", "side")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("total").alias("total"),
            F.min("min_id").alias("min_id"),
            F.max("max_id").alias("max_id"),
        )
    )
