"""Test that the CLI dispatches jobs with the correct arguments."""

from __future__ import annotations

import pytest

from plumbline.cli import main
from plumbline.housing.schema import export_layout
from plumbline.plans.catalog import discover_jobs
from plumbline.sources.versions import read_published
from plumbline.streaming.ingest import read_ingested


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_missing_output_dir_reports_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["run_study", "--csv-dir", "somewhere"])
    assert "--output-dir" in capsys.readouterr().err


def test_batch_job_publishes_and_prints_result(spark, given_dir, tmp_path, capsys):
    main(["profile_report", "--data-dir", given_dir, "--output-dir", str(tmp_path)])
    assert "baseline_mae" in capsys.readouterr().out
    assert read_published(spark, str(tmp_path)).first().n_columns == 81


def test_streaming_job_processes_available_input_and_stops(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("header\na made-up line that is too short\n")
    main(
        [
            "follow_exports",
            "--csv-dir",
            str(input_dir),
            "--output-dir",
            output_dir,
            "--files-per-batch=1",
        ]
    )
    assert read_ingested(spark, export_layout(), output_dir).quarantine().count() == 1
