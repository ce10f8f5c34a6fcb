"""Write a set of named tables under one output directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.runtime import run_concurrently
from plumbline.sources.tables import write_table


def write_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``<output_dir>/<name>`` and read them back."""

    def write(name: str, table: DataFrame) -> DataFrame:
        if (
            table.isLocal()
        ):  # Coalesce small local tables to avoid writing one file per core.
            table = table.coalesce(1)
        return write_table(table, f"{output_dir}/{name}", file_format)

    written_dfs = run_concurrently(
        spark, *(partial(write, *item) for item in tables.items())
    )
    return dict(zip(tables, written_dfs))
