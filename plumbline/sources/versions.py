"""Versioned outputs that are replaced atomically on each run.

Each run writes a new version directory and then a commit marker, and readers use the latest
committed version. A failed run is therefore invisible to readers, a job can read the table it is
replacing, and nothing is ever deleted::

    leaderboard/
        00000000-3f9a1c2e/      superseded
        00000001-b7d04a55/      uncommitted; ignored
        00000001-5c21e9f0/      current
        _published/00000000-3f9a1c2e
        _published/00000001-5c21e9f0
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from plumbline.sources import storage
from plumbline.sources.tables import read_table, write_table

_COMMIT_MARKER_DIR = "_published"


def list_published_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Map each committed version number under ``root`` to its directory, oldest first."""
    names = storage.list_names(spark, f"{root}/{_COMMIT_MARKER_DIR}")
    return dict(
        sorted((int(name.partition("-")[0]), f"{root}/{name}") for name in names)
    )


def get_current_version_path(spark: SparkSession, root: str) -> str:
    """Return the directory of the latest committed version."""
    versions = list_published_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"Nothing has been published in {root}.")
    return versions[max(versions)]


@contextmanager
def new_version(
    spark: SparkSession, root: str, number: int | None = None
) -> Iterator[str]:
    """Yield the path for a new version, and commit it if the block exits without an error."""
    if number is None:
        number = max(list_published_versions(spark, root), default=-1) + 1
    name = f"{number:08d}-{uuid.uuid4().hex[:8]}"
    yield f"{root}/{name}"
    storage.write_text(spark, f"{root}/{_COMMIT_MARKER_DIR}/{name}", "")


def publish_table(
    table: DataFrame, root: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``table`` as the current version under ``root`` and read it back."""
    with new_version(table.sparkSession, root) as version_dir:
        return write_table(table, version_dir, partition_by=partition_by)


def read_published(spark: SparkSession, root: str, subdir: str = "") -> DataFrame:
    """Read the current version of a Parquet table, or of ``subdir`` in a multi-table output."""
    return read_table(spark, f"{get_current_version_path(spark, root)}/{subdir}")
