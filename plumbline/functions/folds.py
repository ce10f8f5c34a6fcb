"""Folds that depend only on a row's key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions import sql

DEFAULT_FOLDS = 5
DEFAULT_SEED = 42


def hash_fold(
    key: str, n_folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> Column:
    """A shuffled fold from 0: the first eight hex digits of MD5("<seed>:<key>") modulo ``n_folds``.

    Row order, partitioning and other rows play no part, so a row keeps its fold as the table
    grows, and any other tool can work the fold out again.
    """
    if n_folds < 1:
        raise ValueError("n_folds must be at least 1.")
    return F.expr(f"CAST({hash_digits_sql(key, seed, 0, 8)} % {n_folds:d} AS INT)")


def hash_digits_sql(key: str, seed: int, start: int, count: int) -> str:
    """Up to 15 hex digits of MD5("<seed>:<key>"), from position ``start`` on, as a SQL integer."""
    digest = f"md5(concat({sql.text(f'{seed}:')}, {sql.level(key)}))"
    return f"CAST(conv(substr({digest}, {start + 1:d}, {count:d}), 16, 10) AS BIGINT)"
