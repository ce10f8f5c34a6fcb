"""Incrementally ingest CSV files with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumbline.sources.csv import CsvLayout, ParsedLines, parse_lines, source_file
from plumbline.streaming.batches import AVAILABLE_NOW, Pace


def start_ingest(
    spark: SparkSession,
    input_dir: str,
    layout: CsvLayout,
    output_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the parsed rows and rejected lines of each new file in ``input_dir``.

    Files must be complete when they appear. The query is stateless. Both outputs are partitions of
    one file sink, whose metadata log commits them atomically and exactly once.
    """
    parsed = parse_lines(_label_lines(pace.reader(spark).text(input_dir)), layout)
    writer = pace.writer(parsed.lines, output_dir).partitionBy("outcome")
    return writer.start(f"{output_dir}/lines", format="parquet")


def read_ingested(
    spark: SparkSession, layout: CsvLayout, output_dir: str
) -> ParsedLines:
    """Read all lines committed by :func:`start_ingest`."""
    return ParsedLines(
        spark.read.schema(layout.parsed_schema()).parquet(f"{output_dir}/lines")
    )


def _label_lines(text_df: DataFrame) -> DataFrame:
    """Return ``source_file``, ``line`` and ``is_header`` without stateful line numbering.

    A task reads each split in order, so the header is the first line of a file's first split.
    """

    @F.arrow_udf("boolean")
    def is_first_in_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = None
        for batch in batches:
            split_ids = batch.to_numpy()
            yield pa.array(
                np.append(split_ids[0] != previous_id, split_ids[1:] != split_ids[:-1])
            )
            previous_id = split_ids[-1]

    split_id = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    is_first = is_first_in_split.asNondeterministic()(split_id)
    is_header = is_first & (F.col("_metadata.file_block_start") == 0)
    return text_df.select(
        source_file(), F.col("value").alias("line"), is_header.alias("is_header")
    )
