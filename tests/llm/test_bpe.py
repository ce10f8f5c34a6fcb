"""Tests that the backtracking BPE encoder produces the same tokens as rank-based merging."""

from __future__ import annotations

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumbline.llm import bpe, jobs
from plumbline.llm.bpe import BacktrackingEncoder, Tokenizer, tokenize
from plumbline.runtime import create_local_dataframe
from tests.llm.support import EDGE_CASE_DOCUMENTS, generate_text, sha256
from tests.support.frames import assert_rows_equal, get_physical_plan

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def encoder(ranks) -> BacktrackingEncoder:
    return BacktrackingEncoder(ranks)


@pytest.fixture(scope="module")
def tokenizer(spark) -> Tokenizer:
    return jobs.load_tokenizer(spark)


@settings(max_examples=500)
@given(
    st.text(st.characters(exclude_categories=["Cs"]))
    | st.text(" \n\t\r\x1c\x85\xa0'stdlre01=-.é", max_size=60)
)
def test_encoder_matches_tiktoken_on_arbitrary_text(encoder, merging_encoder, text):
    assert encoder.encode(text).tolist() == merging_encoder.encode_ordinary(text)


@settings(max_examples=300)
@given(
    st.lists(
        st.text("abc", min_size=2, max_size=4), unique=True, min_size=5, max_size=25
    ),
    st.text("abc", min_size=10, max_size=40),
)
def test_encoder_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(
    tokens, text
):
    ranks = {
        token: rank
        for rank, token in enumerate([*SINGLE_BYTES, *map(str.encode, tokens)])
    }
    reference = tiktoken.Encoding(
        "own", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    assert BacktrackingEncoder(ranks, ".+").encode(
        text
    ).tolist() == reference.encode_ordinary(text)


@pytest.mark.parametrize("pattern", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {token: rank for rank, token in enumerate(SINGLE_BYTES)}
    reference = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    matched = "".join(BacktrackingEncoder(ranks, pattern).split(all_chars))
    assert not set(matched) ^ set(
        reference.decode(reference.encode_ordinary(all_chars))
    )


def test_letters_newer_than_tiktoken_unicode_version_split_as_symbols(
    encoder, merging_encoder
):
    text = "it\U000323b0's \u088f're 1\U00011de0'd"
    assert encoder.encode(text).tolist() == merging_encoder.encode_ordinary(text)


def test_encoder_matches_tiktoken_with_long_pieces_and_full_cache(
    ranks, merging_encoder, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 50)
    text = (
        "a" * 20_001
        + " " * 5001
        + "=" * 1001
        + generate_text(0, 2000).replace(" ", "")
        + generate_text(1, 500)
    )
    assert BacktrackingEncoder(ranks).encode(
        text
    ).tolist() == merging_encoder.encode_ordinary(text)


def test_edge_case_documents_round_trip(odd_docs, tokenizer, merging_encoder):
    encoded_df = tokenize(odd_docs, tokenizer)
    decoded_df = encoded_df.withColumn(
        "sha256", F.sha2(tokenizer.decode(F.col("token_ids")), 256)
    )
    assert get_physical_plan(decoded_df).count("encode_batch(") == 1

    expected = []
    for doc_id, text, *_ in EDGE_CASE_DOCUMENTS:
        token_ids = merging_encoder.encode_ordinary(text or "")
        expected.append((doc_id, token_ids, len(token_ids), sha256(text or "")))
    assert_rows_equal(decoded_df, expected)


def test_invalid_token_ids_decode_to_null(spark, tokenizer):
    id_lists = [[], None, [64, 99_999], [64, None], [-1], [64, 65]]
    df = create_local_dataframe(
        spark, enumerate(id_lists), "key int, ids array<int>"
    ).coalesce(1)
    decoded_df = df.select("key", tokenizer.decode(F.col("ids")))
    assert_rows_equal(decoded_df, enumerate([b"", None, None, None, None, b"ab"]))


def test_invalid_utf8_is_encoded_as_replacement_character(
    spark, tokenizer, merging_encoder
):
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    token_ids = merging_encoder.encode_ordinary("a\ufffdb")
    assert_rows_equal(tokenize(invalid_df, tokenizer), [(1, token_ids, len(token_ids))])


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256"):
        Tokenizer(spark, {b"a": 0})


def test_byte_bpe_reports_token_id_and_text_digests(
    spark, given_dir, corpus, merging_encoder
):
    expected = [
        (doc_id, len(token_ids), sha256(" ".join(map(str, token_ids))), sha256(text))
        for doc_id, text in zip(corpus["doc_id"], corpus["text"])
        for token_ids in [merging_encoder.encode_ordinary(text)]
    ]
    result = jobs.byte_bpe(spark, given_dir)
    assert get_physical_plan(result).count("round_trip(") == 1
    assert_rows_equal(result, expected)
