"""Tests for table and model round trips and atomic publishing."""

from __future__ import annotations

import subprocess
import sys
import time
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

import plumbline
from plumbline.functions.terms import level_interaction
from plumbline.regression.encoding import Encoder
from plumbline.regression.model import LinearModel
from plumbline.regression.spec import CategoricalInteraction, ModelSpec
from plumbline.runtime import create_local_dataframe
from plumbline.sources.models import load_model, model_from_json, save_model
from plumbline.sources.tables import FORMATS, materialized, write_table
from plumbline.sources.versions import new_version, publish_table, read_published
from tests.support.frames import assert_rows_equal

MODEL = LinearModel(
    Encoder(
        ModelSpec(
            "m",
            ["x", level_interaction("é_x", "k", "é", "x")],
            ["k"],
            [CategoricalInteraction("k", "x")],
            3,
        ),
        medians={"x": 0.1 + 0.2, "é_x": 0.0},
        levels={"k": ["", "é"]},
    ),
    target="y",
    coefficients=(2.0, 3.0, 100.0, 5.0),
    intercept=1 / 3,
    n_rows=10,
    rank=3,
    cv_mae=4.0,
)


@pytest.mark.parametrize("file_format", FORMATS)
def test_table_round_trip_preserves_values(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " a ",
        'say "hi", \\"',
        "two\nlines",
        "a\r\nb\r",
        "#1",
        "NA",
        "É\U0001f3e1",
    ]
    rows = [(text, i / 3, i % 2 == 0, 2**62 + i) for i, text in enumerate(texts)]
    rows.append((None, None, None, None))
    df = create_local_dataframe(
        spark, rows, "text string, x double, flag boolean, n bigint"
    )
    assert_rows_equal(
        write_table(df, str(tmp_path / "t"), file_format), rows, rel=0, abs_tol=0
    )


def test_partitioned_write_opens_files_before_input_is_exhausted(spark, tmp_path):
    def append_file_count(batches):
        for batch in batches:
            yield batch
        deadline = time.monotonic() + 20
        while (
            n_files := len([*tmp_path.rglob("*.parquet")])
        ) < 5 and time.monotonic() < deadline:
            time.sleep(0.05)
        yield pa.record_batch({"id": [n_files], "fold": [5]}, batch.schema)

    df = spark.range(0, 50_000, 1, 1).selectExpr("id", "id % 5 AS fold")
    instrumented_df = df.mapInArrow(append_file_count, "id long, fold long")
    stored_df = write_table(instrumented_df, str(tmp_path / "t"), partition_by=["fold"])
    assert_rows_equal(stored_df.where("fold = 5"), [(5, 5)])
    assert_rows_equal(
        stored_df.where("fold < 5"), [(key, key % 5) for key in range(50_000)]
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_write_preserves_rows_when_partitions_exceed_concurrent_writers(
    spark, tmp_path, file_format
):
    df = spark.range(0, 200, 1, 1).selectExpr("id", "nullif(id % 25, 0) AS part")
    stored_df = write_table(df, str(tmp_path / "t"), file_format, partition_by=["part"])
    assert_rows_equal(stored_df, [(key, key % 25 or None) for key in range(200)])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_writes_do_not_overwrite_existing_files(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), str(tmp_path))
    publish_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "kept"


def test_materialized_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with materialized(spark.range(3)) as stored_df:
        assert_rows_equal(stored_df, zip(range(3)))
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_interrupted_write_is_not_published_and_rerun_replaces_table(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, root)
    publish_table(spark.range(2), root)

    with pytest.raises(InterruptedError), new_version(spark, root) as version_dir:
        write_table(spark.range(50), version_dir)
        raise InterruptedError
    assert_rows_equal(read_published(spark, root), [(0,), (1,)])

    publish_table(read_published(spark, root).selectExpr("id + 10 AS id"), root)
    assert_rows_equal(read_published(spark, root), [(10,), (11,)])


def test_model_round_trip_is_exact(spark, tmp_path):
    save_model(spark, MODEL, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == MODEL


def test_rejects_unsupported_model_format_version():
    with pytest.raises(ValueError, match="format 99"):
        model_from_json('{"format_version": 99}')


def test_saved_model_predicts_in_new_process(spark, tmp_path):
    save_model(spark, MODEL, str(tmp_path / "model"))
    script = f"""
from plumbline.sources.models import load_model
from tests.support.session import local_session
spark = local_session({str(tmp_path / "shared")!r})
model = load_model(spark, {str(tmp_path / "model")!r})
print(model.predict_range(spark.sql("SELECT 2 AS x, chr(233) AS k")).first().high)
"""
    project_root = Path(plumbline.__file__).parent.parent
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=project_root, timeout=300
    )
    assert float(stdout.splitlines()[-1]) == pytest.approx(1 / 3 + 4 + 6 + 100 + 10 + 4)
