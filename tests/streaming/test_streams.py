"""Test that streaming results match batch results despite reordering, duplicates and failures."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from plumbline.housing.schema import export_layout
from plumbline.plans import pricing, streams
from plumbline.regression.fitting import fit_model
from plumbline.regression.spec import CategoricalInteraction, ModelSpec
from plumbline.sources.models import load_model
from plumbline.sources.versions import new_version, list_published_versions
from plumbline.streaming import batches
from plumbline.streaming.batches import Pace
from plumbline.streaming.ingest import read_ingested
from plumbline.streaming.monitor import read_monitor
from plumbline.streaming.quotes import read_quotes
from plumbline.streaming.refit import start_refit
from plumbline.streaming.summary import read_summary
from tests.support import brute_force
from tests.support.exports import sanitize_for_csv, write_export
from tests.support.frames import assert_rows_equal
from tests.support.made_up_market import generate_sales, write_parquet

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def replay(spark, market_dir, tmp_path, monkeypatch) -> Callable[..., str]:
    """Provide a function that streams a table in random order and returns the output directory.

    The rows are split into three micro-batches, with two injected failures. The second batch fails
    after writing its output but before publishing it. The third fails after publishing, before
    Spark commits the batch to the checkpoint.
    """
    pending_failures = [(1, "before"), (2, "after")]

    def fail_once(*failure_point) -> None:
        if failure_point in pending_failures:
            pending_failures.remove(failure_point)
            raise InterruptedError

    @contextmanager
    def failing_new_version(session, root: str, batch_id: int):
        with new_version(session, root, batch_id) as version_dir:
            yield version_dir
            fail_once(batch_id, "before")
        fail_once(batch_id, "after")

    monkeypatch.setattr(batches, "new_version", failing_new_version)

    def run_stream(table_name: str, start_query: Callable[..., StreamingQuery]) -> str:
        input_dir = tmp_path / "inbox"
        output_dir = str(tmp_path / "output")
        input_dir.mkdir()
        table = pq.read_table(f"{market_dir}/{table_name}.parquet")
        shuffled_indices = np.random.default_rng(0).permutation(len(table))
        for file_index, indices in enumerate(np.array_split(shuffled_indices, 3)):
            pq.write_table(
                table.take(pa.array(indices)), input_dir / f"{file_index}.parquet"
            )

        resume = partial(
            start_query,
            spark,
            str(input_dir),
            output_dir=output_dir,
            pace=ONE_FILE_PER_BATCH,
        )
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                resume().awaitTermination()
        resume().awaitTermination()
        assert list(list_published_versions(spark, output_dir)) == [0, 1, 2]
        return output_dir

    return run_stream


def test_streaming_quotes_match_batch_quotes(spark, market_dir, replay, tmp_path):
    model_dir = str(tmp_path / "model")
    pricing.final_model(spark, market_dir, model_dir)
    output_dir = replay(
        "quote_requests", partial(streams.follow_requests, model_dir=model_dir)
    )
    expected = pricing.quote_batch(spark, market_dir, model_dir=model_dir).collect()
    assert_rows_equal(read_quotes(spark, output_dir), expected, rel=0, abs_tol=0)


def test_price_summary_excludes_superseded_records(spark, market_dir, replay):
    feed = brute_force.read(market_dir, "sale_feed")
    latest_sales = brute_force.prepare_priced_sales(
        brute_force.get_latest_records(feed)
    )
    neighborhoods = brute_force.to_categorical_array(latest_sales["neighborhood"])
    expected = [
        (name, *brute_force.compute_summary_stats(prices))
        for name, prices in latest_sales["sale_price"].groupby(neighborhoods)
    ]
    assert_rows_equal(
        read_summary(spark, replay("sale_feed", streams.follow_prices)), expected
    )


def test_error_monitor_scores_each_message_exactly_once(spark, market_dir, replay):
    sales = brute_force.prepare_priced_sales(brute_force.read(market_dir, "home_sales"))
    reference = brute_force.ReferenceModel(sales, brute_force.ladder(market_dir)["M5"])
    raw_feed = brute_force.read(market_dir, "sale_feed")
    feed = brute_force.prepare_priced_sales(raw_feed.drop_duplicates("message_id"))

    expected = []
    for month, group in feed.groupby(feed["recorded_at"].dt.strftime("%Y-%m")):
        mae, rmse, *_ = brute_force.compute_error_metrics(
            group["sale_price"], reference.predict(group), 0
        )
        baseline_mae = (group["sale_price"] - sales["sale_price"].median()).abs().mean()
        expected.append(
            (month, len(group), mae, rmse, baseline_mae, mae < baseline_mae)
        )

    output_dir = replay(
        "sale_feed", partial(streams.follow_errors, data_dir=market_dir)
    )
    assert_rows_equal(read_monitor(spark, output_dir), expected)


def test_final_refit_matches_batch_fit(spark, market_dir, replay):
    sales = brute_force.prepare_priced_sales(brute_force.read(market_dir, "home_sales"))
    reference = brute_force.ReferenceModel(sales, brute_force.ladder(market_dir)["M5"])

    output_dir = replay(
        "home_sales", partial(streams.follow_sales, data_dir=market_dir)
    )
    model = load_model(spark, output_dir)
    assert dict(model.named_coefficients()) == pytest.approx(
        reference.coefficients(), rel=1e-7
    )
    assert (model.n_rows, model.encoder.medians) == (len(sales), reference.medians)


def test_each_refit_matches_batch_fit_as_levels_and_medians_change(spark, tmp_path):
    schema = "x double, k string, y double"
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    spec = ModelSpec("m", ["x"], ["k"], [CategoricalInteraction("k", "x")])
    input_batches = [
        [{"x": 1.0, "k": "never priced"}],
        [{"k": "mn"[n % 2], "y": float(n * n)} for n in range(6)],
        [{"x": 1e3 + n * n, "k": "amn"[n % 3], "y": float(n % 5)} for n in range(12)],
        [{"x": 900.0 + n, "k": "amz"[n % 3], "y": float(n % 7)} for n in range(20)],
    ]
    for batch_id, rows in enumerate(input_batches):
        write_parquet(input_dir / f"{batch_id}.parquet", schema, rows)
        stream_df = spark.readStream.schema(schema).parquet(str(input_dir))
        start_refit(stream_df, spec, "y", output_dir).awaitTermination()
        if batch_id:
            model = load_model(spark, output_dir)
            expected = fit_model(spark.read.parquet(str(input_dir)), spec, "y")
            assert model.encoder == expected.encoder
            assert model.coefficients == pytest.approx(expected.coefficients)

    write_parquet(input_dir / "more.parquet", schema, input_batches[-1])
    with pytest.raises(StreamingQueryException, match="other terms"):
        start_refit(
            stream_df, ModelSpec("other", ["x"]), "y", output_dir
        ).awaitTermination()


def test_exports_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    sales = sanitize_for_csv(generate_sales(np.random.default_rng(4), 30))
    start_query = partial(
        streams.follow_exports, spark, str(input_dir), output_dir, ONE_FILE_PER_BATCH
    )

    write_export(input_dir / "a.csv", sales[:20], "a made-up line that is too short\n")
    write_export(input_dir / "only a header.csv", [])
    start_query().awaitTermination()

    # Delete the last commit log entry so that Spark treats the batch as incomplete and replays it.
    for commit_file in Path(output_dir, "_progress", "commits").glob("*1*"):
        commit_file.unlink()
    write_export(input_dir / "b.csv", sales[10:])
    start_query().awaitTermination()

    ingested = read_ingested(spark, export_layout(), output_dir)
    assert_rows_equal(
        ingested.accepted(), [sale.values() for sale in sales + sales[10:20]]
    )
    file_counts_df = ingested.accounts("sale_price").select(
        "file_name", "n_accepted", "n_rejected"
    )
    assert_rows_equal(file_counts_df, [("a.csv", 20, 1), ("b.csv", 20, 0)])
