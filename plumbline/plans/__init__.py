"""Job definitions. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output also take an ``output_dir`` and publish a new version there, replacing the
previous one. If it is omitted, they write to a new directory under ``spark.checkpoint.dir``.

Jobs that can be expressed in plain SQL have an equivalent DuckDB query in ``sql/<job>.sql``.
"""

from __future__ import annotations

from importlib import resources


def load_job_sql(job_name: str) -> str:
    """Load a job's equivalent SQL query, which reads from views named after the tables."""
    return (
        resources.files(__name__)
        .joinpath("sql")
        .joinpath(f"{job_name}.sql")
        .read_text("utf-8")
    )
