"""Distributed ``row_number`` for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.runtime import checkpoint


def add_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``. Keys must not be null.

    Rows are split into range partitions of similar size and numbered by ``order_by`` within each.
    Each number is then offset by the group's row count in the preceding partitions.
    """
    group_cols = sql.quote_identifiers(group_by)
    order_cols = sql.quote_identifiers(order_by)

    # Range boundaries are sampled, so checkpoint to keep the partition IDs stable downstream.
    repartitioned_df = df.repartitionByRange(*group_cols, *order_cols)
    checkpointed_df = checkpoint(
        repartitioned_df.withColumn("_range", F.spark_partition_id())
    )

    offset = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - F.col("_size")
    counts_df = checkpointed_df.groupBy(*group_cols, "_range").agg(
        F.count("*").alias("_size")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*group_cols, "_range").orderBy(*order_cols)
    )
    return (
        checkpointed_df.join(
            counts_df.withColumn("_before", offset), [*group_by, "_range"]
        )
        .withColumn(output_col, F.col("_before") + local_row_number)
        .drop("_range", "_size", "_before")
    )
