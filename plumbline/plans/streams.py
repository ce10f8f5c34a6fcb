"""Streaming jobs that read sales, corrections and requests from Parquet source directories.

Each job returns its running query and resumes when restarted with the same ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from plumbline.housing import schema
from plumbline.housing.market import HousingDataset
from plumbline.regression.fitting import summarize
from plumbline.sources.models import load_model
from plumbline.streaming.batches import AVAILABLE_NOW, Pace
from plumbline.streaming.ingest import start_ingest
from plumbline.streaming.monitor import start_monitor
from plumbline.streaming.quotes import start_quotes
from plumbline.streaming.refit import start_refit
from plumbline.streaming.summary import start_summary


def follow_exports(
    spark: SparkSession, csv_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Stream CSV exports into the typed sales table, quarantining invalid lines."""
    return start_ingest(spark, csv_dir, schema.export_layout(), output_dir, pace)


def follow_requests(
    spark: SparkSession,
    inbox: str,
    model_dir: str,
    output_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score each incoming quote request once, using the model saved in ``model_dir``."""
    requests = pace.reader(spark).schema(schema.REQUEST_COLUMNS).parquet(inbox)
    return start_quotes(requests, load_model(spark, model_dir), output_dir, pace)


def follow_prices(
    spark: SparkSession, inbox: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Update each neighborhood's price summary as sales and corrections arrive."""
    return start_summary(
        pace.reader(spark).schema(schema.FEED_COLUMNS).parquet(inbox),
        output_dir,
        key=schema.SALE_KEY,
        order=schema.VERSION_ORDER,
        by="neighborhood",
        value=schema.PRICE,
        pace=pace,
    )


def follow_errors(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Monitor monthly error on the feed for the full model and median baseline fit on ``data_dir``."""
    dataset = HousingDataset(spark, data_dir)
    spec = dataset.spec()
    summary = summarize(dataset.priced_sales(), [spec], schema.PRICE)
    return start_monitor(
        pace.reader(spark).schema(schema.FEED_COLUMNS).parquet(inbox),
        summary.fit(spec),
        summary.target_median(),
        output_dir,
        key="message_id",
        time="recorded_at",
        pace=pace,
    )


def follow_sales(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Continually retrain the full model specified in ``data_dir`` on all sales received so far."""
    sales = pace.reader(spark).schema(schema.SALE_COLUMNS).parquet(inbox)
    return start_refit(
        sales, HousingDataset(spark, data_dir).spec(), schema.PRICE, output_dir, pace
    )
