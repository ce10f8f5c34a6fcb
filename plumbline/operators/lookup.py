"""Lookup joins that keep partitions balanced when a large table's join keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.runtime import checkpoint, create_local_dataframe

#: Maximum size in bytes of a lookup table that is broadcast in full.
MAX_BROADCAST_BYTES = 64 << 20

#: Maximum size in bytes of the hot-key entries broadcast from a larger lookup table.
MAX_HOT_BYTES = 64 << 20

#: Limits on level count and total level string size for using a map literal instead of a join.
MAX_LITERAL_LEVELS = 64
MAX_LITERAL_BYTES = 16 << 10

# A key is hot if its row count exceeds both this fraction of an average partition and this minimum.
_HOT_KEY_FRACTION = 0.25
_MIN_HOT_KEY_ROWS = 100

_ROW_BYTES_EXPR = "octet_length(to_json(struct(*))) + 32"


class Lookup:
    """A checkpointed lookup table with a few rows per key, whose size determines the join strategy.

    A small table is broadcast to avoid shuffling the input. For a large table, the input's keys are
    counted first to detect skew. The few hot keys use a broadcast join, so their rows are never
    shuffled, even when heavily duplicated. The remaining rows use a sort-merge join.

    Attributes:
        table: The checkpointed table.
        probed: Results of the SQL aggregates ``probes``, computed in the size estimation pass.
    """

    def __init__(
        self, lookup_df: DataFrame, join_keys: Sequence[str], probes: Sequence[str] = ()
    ) -> None:
        self.table = checkpoint(lookup_df)
        self._keys = join_keys

        # Estimate row size from JSON to account for long strings and arrays.
        size_expr = f"coalesce(sum({_ROW_BYTES_EXPR}), 0)"
        self._n_bytes, *self.probed = self.table.selectExpr(size_expr, *probes).first()

    def attach(
        self, df: DataFrame, how: str = "inner", skewed: bool = True
    ) -> DataFrame:
        """Join ``df`` to the lookup table with a null-safe ``inner`` or ``left`` join.

        Pass ``skewed=False`` to skip hot-key detection if ``df`` is aggregated by the join keys.
        """
        if self._n_bytes <= MAX_BROADCAST_BYTES:
            return self._join(df, self.table, how, "broadcast")

        cast_key_exprs = (
            f"try_cast({sql.quote_identifier(key)} AS {df.schema[key].dataType.simpleString()})"
            for key in self._keys
        )
        key_hash_expr = f"xxhash64({', '.join(cast_key_exprs)})"
        hot_hashes = (
            self._hot_hashes(df, key_hash_expr) if skewed and not df.isStreaming else []
        )
        if not hot_hashes:
            return self._join(df, self.table, how, "merge")

        is_hot = F.expr(f"{key_hash_expr} IN ({', '.join(map(str, hot_hashes))})")
        hot_joined_df = self._join(
            df.where(is_hot), self.table.where(is_hot), how, "broadcast"
        )
        return self._join(df.where(~is_hot), self.table, how, "merge").union(
            hot_joined_df
        )

    def _hot_hashes(self, df: DataFrame, key_hash_expr: str) -> list[int]:
        """Return the hottest key hashes whose entries fit in a broadcast, at most four per task."""
        key_counts_df = checkpoint(
            df.groupBy(F.expr(key_hash_expr).alias("key")).count()
        )
        n_rows = key_counts_df.agg(F.sum("count")).first()[0] or 0
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_keys_df = key_counts_df.where(
            F.col("count")
            > max(_HOT_KEY_FRACTION * n_rows / n_partitions, _MIN_HOT_KEY_ROWS)
        )

        entry_sizes_df = self.table.selectExpr(
            f"{key_hash_expr} AS key", f"{_ROW_BYTES_EXPR} AS n_bytes"
        )
        key_sizes_df = (
            hot_keys_df.join(entry_sizes_df, "key", "left")
            .groupBy("count", "key")
            .sum("n_bytes")
        )
        ranked_keys = sorted(key_sizes_df.collect(), reverse=True)
        cumulative_bytes = accumulate(n_bytes or 0 for _, _, n_bytes in ranked_keys)
        return [
            row.key
            for row, total in zip(ranked_keys, cumulative_bytes)
            if total < MAX_HOT_BYTES
        ]

    def _join(
        self, df: DataFrame, lookup_df: DataFrame, how: str, hint: str
    ) -> DataFrame:
        key_aliases = {key: f"_lookup_{index}" for index, key in enumerate(self._keys)}
        join_conditions = [
            f"{sql.quote_identifier(key)} {'<=>' if df.schema[key].nullable else '='} {alias}"
            for key, alias in key_aliases.items()
        ]
        right_df = lookup_df.withColumnsRenamed(key_aliases).hint(hint)
        return df.join(right_df, F.expr(" AND ".join(join_conditions)), how).drop(
            *key_aliases.values()
        )


def lookup_level_values(
    df: DataFrame, field: str, values_by_level: Mapping[str, Sequence[float]]
) -> tuple[DataFrame, str]:
    """Look up an array of doubles by the level of ``field``. Unmapped levels yield null.

    Spark scans map literals linearly, so they only outperform a hash join for small mappings.

    Returns:
        The DataFrame, possibly with a helper column appended, and a SQL expression that selects
        the array from it.
    """
    level_expr = sql.level(field)
    if (
        len(values_by_level) <= MAX_LITERAL_LEVELS
        and sum(map(len, values_by_level)) <= MAX_LITERAL_BYTES
    ):
        return (
            df,
            f"try_element_at({sql.array_map_literal(values_by_level)}, {level_expr})",
        )

    values_col = f"_numbers_{len(df.columns)}"
    lookup_df = create_local_dataframe(
        df.sparkSession,
        values_by_level.items(),
        f"_level string, {values_col} array<double>",
    )
    joined_df = Lookup(lookup_df, ["_level"]).attach(
        df.withColumn("_level", F.expr(level_expr)), "left"
    )
    return joined_df.drop("_level"), values_col


def anti_join_aggregated(
    aggregated_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``aggregated_df`` with no match in ``lookup_df`` on ``join_keys``.

    Uses a left join and a null filter because the optimizer would push an anti join below the
    aggregation, sending all raw rows of a hot key to one task.
    """
    flagged_keys_df = lookup_df.selectExpr(
        *sql.quote_identifiers(join_keys), "true AS _known"
    )
    return (
        aggregated_df.join(flagged_keys_df, list(join_keys), "left")
        .where("_known IS NULL")
        .drop("_known")
    )
