"""Read input tables, and write Parquet or CSV tables that round-trip without loss."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.runtime import prepare_for_wide_tables, set_defaults, temporary_defaults
from plumbline.sources.storage import get_file_count_and_size, scratch_folder

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_DIALECT}

# Nulls are written as empty fields and empty strings as "". The reader distinguishes them only if
# nullValue is non-empty, so it is set to a sentinel that never occurs in the files.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "multiLine": True, "nullValue": "\0null\0"},
}

FORMATS = tuple(_WRITE_OPTIONS)

#: Input split size for expensive per-row processing. Codes and small numbers grow to about ten
#: times their Parquet size when cached or shuffled.
SPLIT_BYTES = 16 << 20

# By default a task keeps only one output file open, so it must first sort its rows by partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 16}


def read_input_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory.

    Set ``spread_by`` to a unique key column to prepare for expensive per-row processing. The
    session's split size then defaults to :data:`SPLIT_BYTES`, so more rows produce more tasks
    rather than larger ones. A small table with too few splits to use all cores is repartitioned
    by the key. Other tables are not shuffled.
    """
    prepare_for_wide_tables(spark)
    table = read_table(spark, f"{data_dir}/{name}.parquet", schema=schema)
    return table if spread_by is None else _repartition_if_small(table, spread_by)


def write_table(
    table: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``table`` to ``path``, which must not exist yet, and read it back.

    With ``partition_by``, concurrent writers send each row directly to its partition's file. A
    task falls back to sorting its remaining rows only if it reaches the limit on open writers.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"The format must be one of {', '.join(FORMATS)}, not {file_format}."
        )
    writer = table.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    if partition_by:
        with temporary_defaults(table.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            writer.partitionBy(*partition_by).save(path)
    else:
        writer.save(path)
    return read_table(table.sparkSession, path, file_format, table.schema)


def read_table(
    spark: SparkSession,
    paths: str | list[str],
    file_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a table written by :func:`write_table`. CSV needs ``schema`` to restore column types."""
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    return reader.load(paths, schema=schema)


@contextmanager
def materialized(table: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large intermediate table in the shared directory, and delete it on exit.

    Like a checkpoint, it survives executor loss, but Parquet is more compact and supports column
    pruning.
    """
    with scratch_folder(table.sparkSession) as scratch_dir:
        yield write_table(table, f"{scratch_dir}/table")


def _repartition_if_small(table: DataFrame, key: str) -> DataFrame:
    spark = table.sparkSession
    set_defaults(spark, {"spark.sql.files.maxPartitionBytes": SPLIT_BYTES})
    n_cores = spark.sparkContext.defaultParallelism
    if not 1 < table.select().rdd.getNumPartitions() < n_cores:
        return table
    # With large splits Spark targets one per core, so even a large table can have slightly fewer.
    n_bytes = sum(
        get_file_count_and_size(spark, unquote(file))[1] for file in table.inputFiles()
    )
    return (
        table.repartition(n_cores, key) if n_bytes <= n_cores * SPLIT_BYTES else table
    )
