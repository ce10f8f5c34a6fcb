"""A persistent index of the live texts in a corpus, for deduplicating later batches.

The index stores one cuckoo filter per bucket, along with the digest, text and copy count of each
distinct text. Text equality follows :mod:`plumbline.llm.exact_dedup`. Unlike a Bloom filter, it
supports deletion: once the last copy of a text is deleted, that text is treated as new again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plumbline.llm.cuckoo import Bucket, CuckooFilter
from plumbline.llm.exact_dedup import (
    hash_bucket,
    deduplicate_within_partitions,
    content_digest,
    estimate_bucket_count,
)
from plumbline.llm.kernels import record_batch, iter_rows
from plumbline.llm.text import null_to_empty, remove_whitespace
from plumbline.operators.lookup import Lookup
from plumbline.sources.tables import read_table, write_table

# Each row holds either one distinct text or its bucket's serialized filter (in ``tags``).
_INDEX_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "digest": pa.binary(),
        "text": pa.binary(),
        "n_copies": pa.int64(),
        "tags": pa.binary(),
    }
)


class LiveIndex:
    """An immutable index snapshot. Updates write a new version and leave this one readable."""

    def __init__(self, index_df: DataFrame) -> None:
        self._filters = index_df.where("tags IS NOT NULL").select(
            "bucket", "tags", "n_buckets"
        )
        #: The ``digest``, ``text`` and ``n_copies`` of each distinct live text.
        self.contents = index_df.where("digest IS NOT NULL").select(
            "digest", F.col("text").cast("string"), "n_copies"
        )

    @classmethod
    def create(cls, docs: DataFrame, path: str) -> LiveIndex:
        """Build an index of ``docs``, which may be empty, in the new directory ``path``."""
        return cls._write(_build_deltas(docs, 1), estimate_bucket_count(docs), path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LiveIndex:
        """Load the index version stored at ``path``."""
        return cls(read_table(spark, path))

    def insert(self, docs: DataFrame, path: str) -> LiveIndex:
        """Increment the copy count for each row of ``docs``, adding buckets as the index grows."""
        n_buckets = estimate_bucket_count(
            self.contents.select("text").union(docs.select("text"))
        )
        return self._write(self.contents.union(_build_deltas(docs, 1)), n_buckets, path)

    def delete(self, docs: DataFrame, path: str) -> LiveIndex:
        """Decrement the copy count for each row of ``docs``, ignoring texts not in the index."""
        n_buckets = estimate_bucket_count(
            self.contents.select("text").union(docs.select("text"))
        )
        return self._write(
            self.contents.union(_build_deltas(docs, -1)), n_buckets, path
        )

    def mark_live(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``is_live`` column, which is true if the row's text is in the index.

        The filters are probed with distinct digests, and only hits are compared with stored texts.
        """
        n_buckets = self._filters.agg(F.max("n_buckets")).first()[0] or 1
        hashed = docs.select(
            content_digest("text").alias("digest"), F.struct("*").alias("document")
        )
        probes = hashed.select("digest").distinct()
        hits = (
            probes.withColumn("bucket", hash_bucket(n_buckets, "digest"))
            .groupBy("bucket")
            .cogroup(self._filters.groupBy("bucket"))
            .applyInArrow(_probe_filters, "digest binary")
        )
        candidates = self.contents.join(hits, "digest", "left_semi").groupBy("digest")
        live_texts = F.collect_list(remove_whitespace("text")).alias("live")
        lookup = Lookup(candidates.agg(live_texts), ["digest"])
        is_live = F.array_contains("live", remove_whitespace("document.text"))
        flagged = F.col("document").withField(
            "is_live", F.coalesce(is_live, F.lit(False))
        )
        return (
            lookup.attach(hashed, "left")
            .select(flagged.alias("document"))
            .select("document.*")
        )

    @classmethod
    def _write(cls, counts: DataFrame, n_buckets: int, path: str) -> LiveIndex:
        bucketed = counts.withColumns(
            {
                "bucket": hash_bucket(n_buckets, "digest"),
                "text": F.col("text").cast("binary"),
            }
        )
        index_df = bucketed.groupBy("bucket").applyInArrow(
            _apply_bucket_deltas, from_arrow_schema(_INDEX_SCHEMA)
        )
        return cls(
            write_table(index_df.withColumn("n_buckets", F.lit(n_buckets)), path)
        )


def _build_deltas(docs: DataFrame, sign: int) -> DataFrame:
    deduped = deduplicate_within_partitions(docs.select("doc_id", "text"), 1).where(
        "n_copies > 0"
    )
    n_copies = (sign * F.col("n_copies")).alias("n_copies")
    return deduped.select(
        "digest", null_to_empty("document.text").alias("text"), n_copies
    )


def _apply_bucket_deltas(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bucket_id, bucket = key[0].as_py(), Bucket()
    for digest, text, n_copies in iter_rows(batches, "digest", "text", "n_copies"):
        bucket.insert(digest, text, n_copies)
    for entry in [entry for entry in bucket if entry.n_copies <= 0]:
        bucket.delete(entry)
    rows = [
        (bucket_id, entry.digest, entry.text, entry.n_copies, None) for entry in bucket
    ]
    yield record_batch(
        [*rows, (bucket_id, None, None, None, bucket.filter.tags.tobytes())],
        _INDEX_SCHEMA,
    )


def _probe_filters(probes: pa.Table, filters: pa.Table) -> pa.Table:
    hits = [
        digest
        for cuckoo_filter in map(CuckooFilter, filters["tags"].to_pylist())
        for digest in probes["digest"].to_pylist()
        if digest in cuckoo_filter
    ]
    return pa.table({"digest": pa.array(hits, pa.binary())})
