"""Tests that micro-batch work stays bounded, rescanning history only when needed for exact results."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.dataset as ds
import pytest

from plumbline.regression.spec import ModelSpec
from plumbline.sources.models import model_from_json
from plumbline.sources.versions import list_published_versions
from plumbline.streaming import summary
from plumbline.streaming.batches import MicroBatch, Pace
from plumbline.streaming.refit import start_refit
from tests.support import brute_force
from tests.support.frames import assert_rows_equal
from tests.support.made_up_market import write_parquet


@pytest.fixture
def history_reads(monkeypatch) -> list[int]:
    """Record the IDs of the micro-batches that read the full history."""
    batch_ids = []
    original_history = MicroBatch.history

    def record_history_read(batch: MicroBatch, *args):
        batch_ids.append(len(batch.earlier))
        return original_history(batch, *args)

    monkeypatch.setattr(MicroBatch, "history", record_history_read)
    return batch_ids


@pytest.fixture
def stream_of(spark, tmp_path):
    def create_stream(schema: str, batches: list[list[dict]]):
        for batch_id, rows in enumerate(batches):
            write_parquet(
                path := tmp_path / "inbox" / f"{batch_id}.parquet", schema, rows
            )
            os.utime(path, (batch_id, batch_id))
        return (
            Pace(files_per_batch=1)
            .reader(spark)
            .schema(schema)
            .parquet(f"{tmp_path}/inbox")
        )

    return create_stream


def test_medians_rescan_history_only_after_drift(
    spark, stream_of, history_reads, tmp_path
):
    rng = np.random.default_rng(0)
    sizes_and_means = [(40, 0)] * 7 + [(400, 100), (40, 100)]
    samples = [rng.normal(mean, 1, size) for size, mean in sizes_and_means]
    stream_df = stream_of(
        "x double, y double",
        [[{"x": x, "y": 1.0} for x in sample] for sample in samples],
    )
    start_refit(
        stream_df, ModelSpec("m", ["x"]), "y", f"{tmp_path}/out"
    ).awaitTermination()

    version_dirs = list(list_published_versions(spark, f"{tmp_path}/out").values())
    for batch_id, version_dir in enumerate(version_dirs):
        model = model_from_json(Path(version_dir, "model.json").read_text())
        assert model.encoder.medians["x"] == np.median(
            np.concatenate(samples[: batch_id + 1])
        )
    assert history_reads == [7]
    assert {
        ds.dataset(f"{version_dir}/band").count_rows()
        for version_dir in version_dirs[4:7]
    } == {164}


def test_min_max_rescan_history_only_when_buffer_is_exhausted(
    spark, stream_of, history_reads, tmp_path, monkeypatch
):
    monkeypatch.setattr(summary, "RESERVE", 4)
    updates_by_batch = [
        {key: 100.0 + key for key in range(600)} | {600: 1e18},
        {0: 400.5, 600: 400.25},
        {1: None, 2: None, 700: 250.0},
        {3: 500.0, 4: 500.0},
        {701: 1.0},
    ]
    batches = [
        [
            {"key": key, "version": version, "place": "a", "price": updates[key]}
            for key in updates
        ]
        for version, updates in enumerate(updates_by_batch)
    ]
    stream_df = stream_of(
        "key bigint, version int, place string, price double", batches
    )
    settings = {"key": "key", "order": ["version"], "by": "place", "value": "price"}
    summary.start_summary(stream_df, f"{tmp_path}/out", **settings).awaitTermination()

    latest_prices = {}
    for updates, version_dir in zip(
        updates_by_batch, list_published_versions(spark, f"{tmp_path}/out").values()
    ):
        latest_prices |= updates
        expected = [("a", *brute_force.compute_summary_stats(pd.Series(latest_prices)))]
        assert_rows_equal(
            spark.read.parquet(f"{version_dir}/summary"), expected, rel=1e-12
        )
        assert ds.dataset(f"{version_dir}/reserves").count_rows() <= 8
        assert ds.dataset(f"{version_dir}/changes").count_rows() <= 2 * len(updates)
    assert history_reads == [3]
