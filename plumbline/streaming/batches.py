"""Run a streaming query with exactly-once micro-batch processing.

Micro-batch n atomically publishes its output as version n of the output directory. A replayed
batch is skipped if its version already exists, and partial writes are never visible to readers.

Input can arrive arbitrarily late, so per-key state cannot be evicted with a watermark. Unless the
session configures a state store provider, state is kept in RocksDB with changelog checkpointing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from plumbline.functions import sql
from plumbline.runtime import set_defaults
from plumbline.sources.tables import read_table, write_table
from plumbline.sources.versions import new_version, list_published_versions

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        interval: Processing-time trigger interval, such as ``"1 minute"``. By default the query
            processes all available data and then stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that discovers files recursively."""
        reader = spark.readStream.option("recursiveFileLookup", True)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def writer(self, stream_df: DataFrame, output_dir: str) -> DataStreamWriter:
        """Return a stream writer that checkpoints to, and resumes from, ``output_dir``."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{output_dir}/_progress"
        )
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, its output directory, and the directories of all earlier batches."""

    rows: DataFrame
    folder: str
    earlier: Sequence[str]

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as this batch's table ``name`` and return the stored table."""
        return write_table(df, f"{self.folder}/{name}")

    def previous(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read the previous batch's table ``name`` with the schema of ``template_df``.

        Returns an empty DataFrame for the first batch.
        """
        return _read_batch_tables(self.earlier[-1:], name, template_df)

    def history(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read table ``name`` from all earlier batches. The cost grows with every batch."""
        return _read_batch_tables(self.earlier, name, template_df)

    def accumulate(
        self, name: str, deltas_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Add ``deltas_df`` to the previous batch's table ``name``, summing by ``keys``."""
        sum_columns = [column for column in deltas_df.columns if column not in keys]
        combined_df = self.previous(name, deltas_df).union(deltas_df)
        return combined_df.groupBy(*sql.quote_identifiers(keys)).agg(
            *(
                F.sum(sql.quote_identifier(column)).alias(column)
                for column in sum_columns
            )
        )


def start_batches(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[MicroBatch], None],
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch not yet in ``output_dir``."""
    set_defaults(stream_df.sparkSession, _STATE_SETTINGS)
    published = list_published_versions(stream_df.sparkSession, output_dir)

    def process_if_unpublished(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in published:
            # Consume the replayed batch: the state store only commits after its rows are read.
            batch_df.write.format("noop").mode("append").save()
            return
        with new_version(batch_df.sparkSession, output_dir, batch_id) as batch_dir:
            process_batch(MicroBatch(batch_df, batch_dir, list(published.values())))
        published[batch_id] = batch_dir

    return (
        pace.writer(stream_df, output_dir).foreachBatch(process_if_unpublished).start()
    )


def read_appended(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the union of table ``name`` across all published batches."""
    batch_dirs = list_published_versions(spark, output_dir).values()
    if not batch_dirs:
        raise FileNotFoundError(f"Nothing has been published in {output_dir}.")
    return read_table(spark, [f"{batch_dir}/{name}" for batch_dir in batch_dirs])


def _read_batch_tables(
    batch_dirs: Sequence[str], name: str, template_df: DataFrame
) -> DataFrame:
    paths = [f"{batch_dir}/{name}" for batch_dir in batch_dirs]
    return (
        read_table(template_df.sparkSession, paths, schema=template_df.schema)
        if paths
        else template_df.limit(0)
    )
