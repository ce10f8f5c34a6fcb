"""Tests for exact deduplication with cuckoo filters, both locally and on Spark."""

from __future__ import annotations

import hashlib
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumbline.llm import exact_dedup, jobs
from plumbline.llm.cuckoo import Bucket, CuckooFilter
from plumbline.llm.exact_dedup import (
    deduplicate_within_partitions,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from plumbline.llm.live_index import LiveIndex
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, run_reference_sql
from tests.support.frames import assert_rows_equal, get_physical_plan


def sha256_digest(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


@given(
    st.lists(st.tuples(st.booleans(), st.integers(0, 60)), min_size=50, max_size=300)
)
def test_bucket_behaves_like_counter(operations):
    bucket, expected = Bucket(), Counter()
    for should_delete, number in operations:
        text = b"%d" % number
        entry = bucket.insert(sha256_digest(text), text)
        expected[text] += 1
        if should_delete:
            bucket.delete(entry)
            del expected[text]
    assert {entry.text: entry.n_copies for entry in bucket} == expected
    assert sum(map(bool, bucket.filter.tags)) == len(expected)


def test_filter_grows_only_on_overflow_and_has_few_false_positives():
    bucket = Bucket()
    texts = [b"%d" % number for number in range(13_000)]
    for text in texts:
        bucket.insert(sha256_digest(text), text)

    reloaded = CuckooFilter(bucket.filter.tags.tobytes())
    assert len(reloaded.tags) == 16_384
    assert all(sha256_digest(text) in reloaded for text in texts)
    assert sum(sha256_digest(b"other" + text) in reloaded for text in texts) < 10


def test_colliding_digests_do_not_merge_different_texts(spark, monkeypatch):
    constant_digest = exact_dedup.content_digest(F.lit(""))
    monkeypatch.setattr(exact_dedup, "content_digest", lambda text: constant_digest)
    texts = [f"text{' ' * (doc_id // 12)}{doc_id % 12}" for doc_id in range(36)]
    result_df = find_exact_duplicates(documents(spark, texts))
    assert_rows_equal(
        result_df.drop("digest"),
        [(doc_id, 24 + doc_id % 12, 3, doc_id >= 24) for doc_id in range(36)],
    )


def test_assigns_duplicate_group_to_each_edge_case_row(odd_docs, no_docs):
    groups = {1: (3, 3), 2: (3, 3), 3: (3, 3), 5: (7, 4), 6: (7, 4), 7: (7, 4)}
    assignments = [
        (doc_id, *groups.get(doc_id, (doc_id, 1))) for doc_id, *_ in EDGE_CASE_DOCUMENTS
    ]
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id)
        for doc_id, keep_id, size in assignments
    ]
    assert_rows_equal(find_exact_duplicates(odd_docs).drop("digest"), expected)
    assert find_exact_duplicates(no_docs).isEmpty()


def test_breaks_ties_by_smallest_id_and_deduplicates_identical_rows(spark):
    docs = spark.sql(
        "FROM VALUES (NULL, 'a b'), (9, 'ab '), (4, ' ab'), (4, ' ab'), (4, 'c') AS t(doc_id, text)"
    )
    assert_rows_equal(
        find_exact_duplicates(docs).drop("digest"),
        [
            (None, 4, 4, False),
            (9, 4, 4, False),
            (4, 4, 4, False),
            (4, 4, 4, True),
            (4, 4, 1, True),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert get_physical_plan(deduplicated_df).count(") Exchange") == 1
    assert_rows_equal(deduplicated_df, [(4, " ab"), (4, "c")])


def test_hot_text_is_shuffled_once_per_task_without_bucket_skew(spark):
    docs = spark.range(0, 9000, 1, 4).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) AS text"
    )
    partial_dedup_df = deduplicate_within_partitions(docs, 30)
    assert partial_dedup_df.where("document.text = 'hot'").count() == 4
    assert (
        max(size for _, size in partial_dedup_df.groupBy("bucket").count().collect())
        < 400
    )
    hot_key_df = find_exact_duplicates(docs).where("doc_id % 3 = 0")
    assert_rows_equal(
        hot_key_df.groupBy("keep_id", "group_size").count(), [(0, 3000, 3000)]
    )


def test_job_matches_reference_sql(spark, given_dir):
    assert_rows_equal(
        jobs.exact_dedup(spark, given_dir), run_reference_sql("exact_dedup", given_dir)
    )


def test_text_stays_in_live_index_until_last_copy_is_deleted(
    spark, odd_docs, no_docs, tmp_path
):
    def get_live_ids(index: LiveIndex) -> set[int]:
        marked_df = index.mark_live(odd_docs)
        assert marked_df.columns == odd_docs.columns
        return {
            doc_id
            for doc_id, is_live in marked_df.select("doc_id", "is_live").collect()
            if is_live
        }

    empty_index = LiveIndex.create(no_docs, f"{tmp_path}/0")
    populated_index = empty_index.insert(
        documents(spark, ["one", "o n e", None, "la" * 30]), f"{tmp_path}/1"
    )
    populated_index.delete(
        documents(spark, ["one", " ", "never inserted"]), f"{tmp_path}/2"
    )
    reopened_index = LiveIndex.open(spark, f"{tmp_path}/2")

    assert get_live_ids(empty_index) == set()
    assert get_live_ids(populated_index) == {1, 2, 3, 4, 2**63 - 1}
    assert get_live_ids(reopened_index) == {4, 2**63 - 1}
    assert_rows_equal(reopened_index.contents.select("n_copies"), [(1,), (1,)])
