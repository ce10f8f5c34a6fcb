"""Tests for upserting new and corrected sales into the stored table and refitting the model."""

from __future__ import annotations

import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest

from plumbline.plans import updates
from plumbline.sources.models import load_model
from plumbline.sources.versions import read_published
from tests.support import brute_force
from tests.support.frames import assert_rows_equal, collect_sorted_rows


def test_refit_after_merge(spark, market_dir, ladder, full_fit, tmp_path):
    latest = brute_force.get_latest_records(brute_force.read(market_dir, "sale_feed"))
    existing = brute_force.read(market_dir, "home_sales")
    merged = pd.concat([existing, latest[existing.columns]]).drop_duplicates(
        "id", keep="last"
    )

    before = full_fit.coefficients()
    after = brute_force.ReferenceModel(
        brute_force.prepare_priced_sales(merged), ladder["M5"]
    ).coefficients()
    expected = [
        (feature, before.get(feature), after.get(feature)) for feature in before | after
    ]
    assert_rows_equal(
        updates.refit_after_merge(spark, market_dir, str(tmp_path)), expected
    )
    assert dict(load_model(spark, str(tmp_path)).named_coefficients()) == pytest.approx(
        after
    )


def test_out_of_order_batches_match_single_merge(spark, market_dir, tmp_path):
    single_batch_dir = str(tmp_path / "at once")
    incremental_dir = str(tmp_path / "in pieces")
    updates.sale_feed_merge(spark, market_dir, single_batch_dir)

    feed = pq.read_table(f"{market_dir}/sale_feed.parquet").sort_by("recorded_at")
    one_third = len(feed) // 3
    for name, batch in {
        "newer": feed[one_third:],
        "older": feed[: 2 * one_third],
    }.items():
        (tmp_path / name).mkdir()
        shutil.copy(f"{market_dir}/home_sales.parquet", tmp_path / name)
        pq.write_table(batch, tmp_path / name / "sale_feed.parquet")
        updates.sale_feed_merge(spark, str(tmp_path / name), incremental_dir)

    merged_df = read_published(spark, incremental_dir)
    assert merged_df.columns[:81] == feed.column_names[3:]
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        read_published(spark, single_batch_dir)
    )
