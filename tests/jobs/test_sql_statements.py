"""Tests that each job with a SQL statement matches DuckDB's result for that statement."""

from __future__ import annotations

from importlib import resources
from pathlib import Path

import duckdb
import pytest

from plumbline.plans import load_job_sql
from plumbline.plans.catalog import discover_jobs
from tests.support.frames import assert_rows_equal

JOBS_WITH_SQL = sorted(
    entry.name.removesuffix(".sql")
    for entry in resources.files("plumbline.plans").joinpath("sql").iterdir()
)


def assert_matches_sql(spark, job: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    expected = connection.sql(load_job_sql(job))

    result = discover_jobs()[job](spark, data_dir)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases(spark, market_dir, job):
    assert_matches_sql(spark, job, market_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_on_provided_tables(spark, given_dir, job):
    assert_matches_sql(spark, job, given_dir)
