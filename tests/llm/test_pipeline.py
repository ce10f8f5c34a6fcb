"""Per-stage and end-to-end tests for the corpus pipeline, from raw documents to tokens."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_DOCUMENTS
from tests.support import brute_force
from tests.support.frames import assert_rows_equal

STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_IDS = [doc_id for doc_id, *_ in EDGE_CASE_DOCUMENTS]


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, given_dir, odd_docs, no_docs, name
):
    result_df, empty_result_df = (
        STAGES[name](spark, docs, given_dir) for docs in (odd_docs, no_docs)
    )
    assert empty_result_df.isEmpty() and empty_result_df.dtypes == result_df.dtypes
    if name == "byte_bpe":
        assert_rows_equal(result_df.select("doc_id"), zip(EDGE_CASE_IDS))
        return

    rows = result_df.collect()
    assert result_df.dtypes == odd_docs.dtypes
    assert rows and set(rows) <= set(odd_docs.collect())
    dropped_ids = {"exact_dedup": {1, 2, 5, 6}, "simhash_dedup": {2, 3, 6, 7, 8, 12}}
    if name in dropped_ids:
        assert Counter(row.doc_id for row in rows) == Counter(
            set(EDGE_CASE_IDS) - dropped_ids[name]
        )


def test_drops_low_quality_and_duplicate_documents_then_tokenises(
    spark, given_dir, merging_encoder, tmp_path
):
    data_dir = os.path.join(os.path.dirname(given_dir), "sf0.01")
    docs, labels = (
        brute_force.read(data_dir, name) for name in ("documents", "labels")
    )
    high_quality_texts = docs.merge(labels).query("quality == 1 and n_chars > 3000")[
        "text"
    ]
    clean_text = " ".join(reversed(high_quality_texts.iloc[0].split()))

    # Inject synthetic duplicates and corrupted text.
    injected_texts = {
        -4: clean_text,
        -3: clean_text[0].swapcase() + clean_text[1:],
        -2: clean_text,
        -1: "buy$$$ now### " * 99,
    }
    injected_docs = pd.DataFrame(
        {"doc_id": injected_texts.keys(), "text": injected_texts.values()}
    )
    docs = pd.concat([docs, injected_docs]).assign(source="only")
    docs.to_parquet(tmp_path / "documents.parquet", index=False)
    labels.to_parquet(tmp_path / "labels.parquet")

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    copy_counts = Counter(row.doc_id for row in rows)
    assert copy_counts.keys() & injected_texts.keys() == {-4}
    assert set(copy_counts.values()) == {1, 2} and len(copy_counts) > 0.7 * len(docs)
    assert all(
        row.token_ids == merging_encoder.encode_ordinary(texts[row.doc_id])
        for row in rows
    )

    word_counts = {doc_id: len(texts[doc_id].split()) for doc_id in copy_counts}
    total_words = sum(word_counts[doc_id] * n for doc_id, n in copy_counts.items())
    assert total_words == pytest.approx(
        1.5 * sum(word_counts.values()), abs=max(word_counts.values()) / 2
    )
