"""Generate exactly one quote for each request in a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plumbline.regression.model import LinearModel
from plumbline.regression.quoting import QUOTE_COLUMNS, quote_requests
from plumbline.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    read_appended,
    start_batches,
)


def start_quotes(
    requests_df: DataFrame,
    model: LinearModel,
    output_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Quote the first ``payload`` received for each ``request_id`` and drop later duplicates."""

    def process_batch(batch: MicroBatch) -> None:
        batch.write("quotes", quote_requests(batch.rows, model, keep=["request_id"]))

    deduplicated_df = requests_df.select("request_id", "payload").dropDuplicates(
        ["request_id"]
    )
    return start_batches(deduplicated_df, output_dir, process_batch, pace)


def read_quotes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all published quotes."""
    return read_appended(spark, output_dir, "quotes").select(
        "request_id", *QUOTE_COLUMNS
    )
