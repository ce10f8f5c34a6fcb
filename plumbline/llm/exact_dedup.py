"""Exact deduplication using cuckoo filters, with every match verified against the text.

Texts are duplicates if they are identical after removing whitespace; null text is treated as empty.
The longest original text in each group is kept, with ties broken by smallest ``doc_id``, nulls last.

Each input task first combines its local duplicates into one *representative* (``lead_id``), so even
a text that makes up a third of the corpus is shuffled once per batch rather than once per copy.
Representatives are hash-partitioned by digest into buckets of a few megabytes, where a
:class:`~plumbline.llm.cuckoo.Bucket` finds the remaining duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from plumbline.llm.cuckoo import Bucket, Entry, equals_ignoring_whitespace
from plumbline.llm.kernels import limit_arrow_batch_bytes, record_batch, iter_rows
from plumbline.llm.text import null_to_empty, remove_whitespace

#: Target average size in bytes of the text each bucket holds in memory.
BUCKET_BYTES = 4 << 20

_ENTRY_BYTES = 400
_BUCKETS_PER_TASK = 64

_DEDUP_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "lead_id": pa.int64(),
        "digest": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "kept": pa.bool_(),
    }
)


def content_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of ``text`` with whitespace removed."""
    return F.unhex(F.sha2(remove_whitespace(text), 256))


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Identical rows each count as a copy, and exactly one row per duplicate group is marked ``kept``.
    """
    bucketed_df = deduplicate_within_partitions(
        docs.select("doc_id", "text"), estimate_bucket_count(docs)
    )
    resolved_df = bucketed_df.groupBy("bucket").applyInArrow(
        _resolve_bucket_duplicates, from_arrow_schema(_DEDUP_RESULT_SCHEMA)
    )

    # A representative's local duplicates come from one Arrow batch, which bounds the window size.
    window = Window.partitionBy("lead_id", "digest")
    group_columns = (
        F.max(name).over(window).alias(name) for name in ("keep_id", "group_size")
    )
    return resolved_df.select("doc_id", *group_columns, "kept", "digest")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per duplicate group with all its columns, using a single shuffle."""
    representatives_df = deduplicate_within_partitions(
        docs, estimate_bucket_count(docs)
    ).where("n_copies > 0")
    schema = representatives_df.select("document").schema
    return (
        representatives_df.groupBy("bucket")
        .applyInArrow(_deduplicate_bucket, schema)
        .select("document.*")
    )


def estimate_bucket_count(docs: DataFrame) -> int:
    """Estimate how many buckets are needed for each to fit in memory and to balance tasks."""
    (n_bytes,) = docs.agg(
        F.sum(F.octet_length(null_to_empty("text")) + _ENTRY_BYTES)
    ).first()
    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil((n_bytes or 0) / BUCKET_BYTES), _BUCKETS_PER_TASK * n_tasks)


def hash_bucket(n_buckets: int, *keys: str) -> Column:
    """Hash ``keys`` to a bucket id in ``[0, n_buckets)``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets))


def deduplicate_within_partitions(docs: DataFrame, n_buckets: int) -> DataFrame:
    """Select a representative for each run of duplicates within a partition, without a shuffle.

    A representative has its original row in ``document`` and its run length in ``n_copies``. The
    other duplicates have ``n_copies`` set to 0, carry no text and are spread across all buckets.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    keyed_df = docs.select(
        content_digest("text").alias("digest"),
        F.length(null_to_empty("text")).alias("n_chars"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.struct("*").alias("document"),
    )

    # Use a total ordering so that task retries select the same representatives.
    sorted_df = keyed_df.sortWithinPartitions(
        "digest", F.desc("n_chars"), F.asc_nulls_last("doc_id"), "document.text"
    )
    schema = (
        StructType(list(keyed_df.schema)).add("lead_id", "long").add("n_copies", "long")
    )
    is_representative = F.col("n_copies") > 0
    salted_bucket = hash_bucket(n_buckets, "digest", "doc_id")
    return sorted_df.mapInArrow(_mark_duplicate_runs, schema.toNullable()).withColumns(
        {
            "document": F.when(is_representative, F.col("document")),
            "bucket": F.when(
                is_representative, hash_bucket(n_buckets, "digest")
            ).otherwise(salted_bucket),
        }
    )


class _BucketDeduplicator:
    """Deduplicates one bucket's representatives, tracking the best row for each distinct text."""

    def __init__(self) -> None:
        self._bucket = Bucket()
        self._ranks: dict[Entry, tuple] = {}

    def enter(self, batch: pa.RecordBatch) -> Iterator[tuple[Entry, bool]]:
        """Insert each row, yielding its entry and whether it is the best in its group so far."""
        rows = iter_rows([batch], "digest", "n_chars", "doc_id", "n_copies")
        for (digest, n_chars, doc_id, n_copies), text in zip(
            rows, _texts(batch).to_pylist()
        ):
            entry = self._bucket.insert(digest, text, n_copies)
            sort_key = (-n_chars, math.inf if doc_id is None else doc_id, text)
            is_best = entry not in self._ranks or sort_key < self._ranks[entry]
            if is_best:
                self._ranks[entry] = sort_key
            yield entry, is_best


def _mark_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, texts = batch["digest"], _texts(batch)
        is_run_start = np.ones(len(batch), bool)
        for index in np.flatnonzero(pc.equal(digests[1:], digests[:-1])):
            is_run_start[index + 1] = not equals_ignoring_whitespace(
                texts[index].as_py(), texts[index + 1].as_py()
            )

        run_starts = np.flatnonzero(is_run_start)
        n_copies = np.zeros(len(batch), np.int64)
        n_copies[run_starts] = np.diff(run_starts, append=len(batch))
        lead_ids = batch["doc_id"].take(np.repeat(run_starts, n_copies[run_starts]))
        yield batch.append_column("lead_id", lead_ids).append_column(
            "n_copies", pa.array(n_copies)
        )


def _resolve_bucket_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve each representative's group. Other rows pass through and inherit the result later."""
    deduplicator = _BucketDeduplicator()
    representatives = []
    best_by_entry = {}
    for batch in batches:
        is_representative = pc.greater(batch["n_copies"], 0)
        duplicates = iter_rows(
            [batch.filter(pc.invert(is_representative))], "doc_id", "lead_id", "digest"
        )
        yield record_batch(
            [(*row, None, None, False) for row in duplicates], _DEDUP_RESULT_SCHEMA
        )

        candidates = batch.filter(is_representative)
        for (doc_id,), (entry, is_best) in zip(
            iter_rows([candidates], "doc_id"), deduplicator.enter(candidates)
        ):
            if is_best:
                best_by_entry[entry] = (len(representatives), doc_id)
            representatives.append((doc_id, entry))

    results = []
    for index, (doc_id, entry) in enumerate(representatives):
        keep_index, keep_id = best_by_entry[entry]
        results.append(
            (doc_id, doc_id, entry.digest, keep_id, entry.n_copies, index == keep_index)
        )
    yield record_batch(results, _DEDUP_RESULT_SCHEMA)


def _deduplicate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer each row that is the best in its group so far, then emit the final best rows."""
    deduplicator = _BucketDeduplicator()
    buffered_batches = []
    best_by_entry = {}
    for batch in batches:
        candidate_indices = []
        for row_index, (entry, is_best) in enumerate(deduplicator.enter(batch)):
            if is_best:
                best_by_entry[entry] = (len(buffered_batches), len(candidate_indices))
                candidate_indices.append(row_index)
        buffered_batches.append(
            batch.select(["document"]).take(np.array(candidate_indices, np.int64))
        )

    keep_masks = [np.zeros(len(batch), bool) for batch in buffered_batches]
    for batch_index, row_index in best_by_entry.values():
        keep_masks[batch_index][row_index] = True
    yield from (batch.filter(mask) for batch, mask in zip(buffered_batches, keep_masks))


def _texts(batch: pa.RecordBatch) -> pa.Array:
    return batch["document"].field("text").cast(pa.large_binary()).fill_null(b"")
