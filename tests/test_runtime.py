"""Test shared storage, caching, concurrent actions and bounded collection."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark import StorageLevel

from plumbline import runtime


def mock_session_without_shared_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    first_path, second_path = (
        runtime.new_scratch_path(spark, "report") for _ in range(2)
    )
    assert first_path.startswith(f"{shared_dir}/report-")
    assert first_path != second_path


def test_cluster_session_requires_shared_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_session_without_shared_dir("yarn"))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_session_without_shared_dir("local[2]")
    shared_dir = runtime.get_shared_dir(session)
    assert shared_dir.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_preserves_user_configured_huge_method_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", 12345)
    runtime.prepare_for_wide_tables(session)
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "12345"


def test_temporary_defaults_reset_on_exit_and_preserve_user_config(spark):
    session = spark.newSession()
    defaults = {"team.own": "default", "team.open": "default"}
    session.conf.set("team.own", "chosen")
    with pytest.raises(InterruptedError), runtime.temporary_defaults(session, defaults):
        assert [session.conf.get(key) for key in defaults] == ["chosen", "default"]
        raise InterruptedError
    assert [session.conf.get(key, None) for key in defaults] == ["chosen", None]


def test_only_outermost_cached_block_unpersists(spark):
    df = spark.range(17)
    with pytest.raises(InterruptedError), runtime.cached(df):
        with runtime.cached(df):
            pass
        assert df.storageLevel.useMemory
        raise InterruptedError
    assert df.storageLevel == StorageLevel.NONE


def test_cache_does_not_spill_to_disk(spark):
    with runtime.cached(spark.range(1000)) as df:
        assert not df.storageLevel.useDisk


def test_run_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "pricing")
    try:
        results = runtime.run_concurrently(
            spark, spark.range(3).count, lambda: sc.getLocalProperty("team")
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == [3, "pricing"]


def test_collect_bounded_returns_all_rows_or_raises(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(runtime.TooLargeError, match="more than 5 things"):
        runtime.collect_bounded(spark.range(6), 5, "things")
