"""Spark session utilities: shared storage, caching, concurrent actions and driver-side results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

#: Settings for sessions started by a command. They let Spark clean up unreferenced checkpoints.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_METHOD_SIZE_SETTING = "spark.sql.codegen.hugeMethodLimit"
_MAX_JIT_METHOD_BYTES = 8000

_TEMPORARY_SETTINGS_LOCK = threading.RLock()


class TooLargeError(ValueError):
    """Raised when a result that must fit in one process, such as a settings table, is too large."""


def prepare_for_wide_tables(spark: SparkSession) -> None:
    """Cap the size of generated methods at the JIT compilation limit, unless already configured.

    Generated code for a stage with several dozen columns exceeds the method size that HotSpot
    compiles, so it is interpreted at less than half speed. The setting does not affect results.
    """
    set_defaults(spark, {_METHOD_SIZE_SETTING: _MAX_JIT_METHOD_BYTES})


def set_defaults(spark: SparkSession, settings: Mapping[str, str | int]) -> None:
    """Apply ``settings`` without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply :func:`set_defaults` for the duration of the ``with`` block.

    A lock serializes blocks across threads, so one thread cannot unset settings another is using.
    """
    with _TEMPORARY_SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            set_defaults(spark, settings)
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that folder would
    exist on one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="plumbline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` in memory for the duration of the ``with`` block.

    Partitions that do not fit are recomputed from the source on every pass. This is only slightly
    slower than spilling them, which would use several times the source's size on disk.
    """
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    frame.persist(StorageLevel.MEMORY_ONLY)
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``frame``, or raise :class:`TooLargeError` if it exceeds ``max_rows``."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooLargeError(f"There are more than {max_rows:,} {description}.")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Convert a few tuples to a local DataFrame that Spark can read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
