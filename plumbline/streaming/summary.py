"""Incrementally maintain grouped statistics over a stream of upserts.

The state store holds the latest version of each row and converts every batch into *changes*: -1 to
retract a superseded value and +1 to add a new one. Work is proportional to the batch size:

* Counts, means and standard deviations come from running sums bucketed by magnitude. An extreme
  outlier gets its own bucket, so retracting it leaves no rounding error in the others.
* An update can retract a group's minimum or maximum, so its lowest and highest few values are
  buffered. The change history is rescanned only when one of these buffers is exhausted.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from plumbline.functions import cells, sql
from plumbline.runtime import run_concurrently
from plumbline.sources.versions import read_published
from plumbline.streaming.batches import AVAILABLE_NOW, MicroBatch, Pace, start_batches

#: Number of distinct values kept in each of a group's minimum and maximum buffers.
RESERVE = 32

# Adjacent keys share one state store entry, which avoids most Python UDF calls.
_KEYS_PER_PAGE = 256

_CHANGES_SCHEMA = "level_name string, value double, n long"
_EXTREMA_KEYS = ["level_name", "sign"]


def start_summary(
    messages_df: DataFrame,
    output_dir: str,
    *,
    key: str,
    order: Sequence[str],
    by: str,
    value: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Summarize ``value`` grouped by ``by``, using the latest version of each ``key``.

    The latest version is the message with the greatest ``order`` columns, regardless of arrival
    order. It is included only if its value is finite. Keys must be integers, and ``order`` columns
    must be integers or timestamps.
    """
    versions_df = messages_df.selectExpr(
        f"{sql.quote_identifier(key)} DIV {_KEYS_PER_PAGE} AS page",
        f"string({sql.quote_identifier(key)}) AS key",
        f"{sql.level(by)} AS level_name",
        f"{sql.finite(value)} AS value",
        *(
            f"{_integer_sort_key(messages_df.schema[name])} AS order_{i}"
            for i, name in enumerate(order)
        ),
    )
    changes_df = versions_df.groupBy("page").applyInPandasWithState(
        _upsert_state,
        _CHANGES_SCHEMA,
        "versions string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return start_batches(changes_df, output_dir, _apply_changes, pace)


def read_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read ``n_values``, mean, sample standard deviation, min and max for each ``level_name``."""
    return read_published(spark, output_dir, "summary")


def _integer_sort_key(field: StructField) -> str:
    """Return an integer SQL expression that preserves the column's sort order, with nulls first."""
    expr = sql.quote_identifier(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        expr = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {expr})"
    elif isinstance(field.dataType, TimestampType):
        expr = f"unix_micros({expr})"
    return f"coalesce(CAST({expr} AS BIGINT), {-(2**63)}L)"


def _upsert_state(
    page: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest_by_key = json.loads(state.get[0]) if state.exists else {}
    changes: Counter[tuple[str, float]] = Counter()
    for chunk in chunks:
        for _, key, level, value, *sort_key in zip(
            *(chunk[name].tolist() for name in chunk)
        ):
            existing = latest_by_key.get(str(key))
            if existing is None or sort_key > existing[2]:
                if existing is not None:
                    changes[existing[0], existing[1]] -= 1
                changes[level, value] += 1
                latest_by_key[str(key)] = [level, value, sort_key]
    state.update((json.dumps(latest_by_key),))
    if rows := [
        (*pair, n) for pair, n in changes.items() if n and not math.isnan(pair[1])
    ]:
        yield pd.DataFrame(rows, columns=["level_name", "value", "n"])


def _apply_changes(batch: MicroBatch) -> None:
    changes_df = batch.write("changes", batch.rows)
    sums, buffers_df = run_concurrently(
        changes_df.sparkSession,
        lambda: _update_sums(batch, changes_df),
        lambda: _update_extrema_buffers(batch, changes_df),
    )
    batch.write("summary", _summarize(sums, buffers_df))


def _update_sums(batch: MicroBatch, changes_df: DataFrame) -> DataFrame:
    """Update each group's sums of deviations and squared deviations from each bucket centre."""
    deltas_df = changes_df.withColumn(
        "centre", F.expr(cells.approximate_value("value"))
    ).selectExpr(
        "level_name",
        "centre",
        "n",
        "n * (value - centre) AS distance",
        "n * (value - centre) * (value - centre) AS squares",
    )
    return batch.write(
        "sums",
        batch.accumulate("sums", deltas_df, deltas_df.columns[:2]).where("n > 0"),
    )


def _update_extrema_buffers(batch: MicroBatch, changes_df: DataFrame) -> DataFrame:
    signed_df = _expand_by_sign(changes_df)
    buffers_df = _select_extrema_candidates(
        batch.previous("reserves", signed_df).union(signed_df)
    )
    if (
        not buffers_df.groupBy(*_EXTREMA_KEYS)
        .agg(F.max("n").alias("n"))
        .where("n = 0")
        .isEmpty()
    ):
        buffers_df = _select_extrema_candidates(
            _expand_by_sign(batch.history("changes", changes_df).union(changes_df))
        )
    return batch.write("reserves", buffers_df)


def _expand_by_sign(changes_df: DataFrame) -> DataFrame:
    """Emit each change once per ``sign``. For -1, ``signed`` sorts the highest values first."""
    exploded_df = changes_df.selectExpr("*", "explode(array(1, -1)) AS sign")
    return exploded_df.selectExpr(
        *_EXTREMA_KEYS, "sign * value AS signed", "n", "false AS is_limit"
    )


def _select_extrema_candidates(counts_df: DataFrame) -> DataFrame:
    """Keep each buffer's lowest ``signed`` values up to its cutoff.

    Counts beyond the cutoff are incomplete.
    """
    rank_window = Window.partitionBy(*_EXTREMA_KEYS).orderBy("signed")
    cutoff = F.min(F.when(F.col("is_limit"), F.col("signed"))).over(
        Window.partitionBy(*_EXTREMA_KEYS)
    )
    return (
        counts_df.groupBy(*_EXTREMA_KEYS, "signed")
        .agg(F.sum("n").alias("n"), F.bool_or("is_limit").alias("is_limit"))
        .where("n > 0 OR is_limit")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= RESERVE)
        .withColumn("is_complete", F.coalesce(F.col("signed") <= cutoff, F.lit(True)))
        .where("is_complete")
        .selectExpr(
            *_EXTREMA_KEYS, "signed", "n", f"is_limit OR place = {RESERVE} AS is_limit"
        )
    )


def _summarize(sums: DataFrame, buffers_df: DataFrame) -> DataFrame:
    """Combine each group's bucketed sums and join its min and max from the extrema buffers."""
    level_window = Window.partitionBy("level_name")
    group_mean = F.sum(F.expr("n * centre + distance")).over(level_window) / F.sum(
        "n"
    ).over(level_window)
    within_ss = "squares - distance * distance / n"
    mean_offset = "(centre - mean + distance / n)"
    moments_df = (
        sums.withColumn("mean", group_mean)
        .groupBy("level_name")
        .agg(
            F.sum("n").alias("n_values"),
            F.max("mean").alias("mean_value"),
            F.expr(
                f"sum(greatest({within_ss}, 0D) + n * {mean_offset} * {mean_offset}) AS squares"
            ),
        )
    )
    extrema_df = (
        buffers_df.where("n > 0")
        .groupBy("level_name")
        .agg(
            *(
                F.expr(f"{agg}(sign * signed) + 0D AS {agg}_value")
                for agg in ("min", "max")
            )
        )
    )
    return moments_df.join(extrema_df, "level_name").selectExpr(
        "level_name",
        "n_values",
        "mean_value",
        "sqrt(try_divide(IF(min_value < max_value, squares, 0D), n_values - 1)) AS std_value",
        "min_value",
        "max_value",
    )
