"""Corpus jobs that run each operator with production settings on the tables in a data directory.

The input tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Jobs that can be
expressed in plain SQL have an equivalent DuckDB query in ``sql/<job>.sql``.
"""

from __future__ import annotations

import os
from importlib import resources
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.bpe import Tokenizer
from plumbline.llm.chat import format_conversations
from plumbline.llm.exact_dedup import find_exact_duplicates
from plumbline.llm.html_extraction import extract_main_text
from plumbline.llm.language_id import identify_language, learn_profiles
from plumbline.llm.licence_catalogue import built_in_catalogue
from plumbline.llm.licence_scan import scan_licences
from plumbline.llm.mixing import MixConfig, plan_mix
from plumbline.llm.quality_classifier import (
    QualityModel,
    document_statistics,
    fit_quality_model,
)
from plumbline.llm.quality_rules import BASE_RULES, apply_rules
from plumbline.llm.simhash import find_near_duplicates
from plumbline.runtime import checkpoint
from plumbline.sources.tables import read_input_table

#: Minimum predicted probability of good quality required to keep a document.
QUALITY_THRESHOLD = 0.3

#: Sample 1.5 times the corpus size, using each document at most twice.
TRAINING_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

_BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LANGUAGE_TEST_FOLD = (2, 4)
_QUALITY_TEST_FOLD = (0, 5)


def chat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for fine-tuning, with a loss mask over the assistant messages."""
    return format_conversations(read_input_table(spark, data_dir, "conversations"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rule cascade to each document and report the base rule metrics."""
    evaluated_df = apply_rules(_load_documents(spark, data_dir), reported=_BASE_METRICS)
    metric_cols = {name: F.col(name) for name in _BASE_METRICS}
    base_failed = F.greatest(*(rule.rejects(metric_cols) for rule in BASE_RULES))
    return evaluated_df.select(
        "doc_id", *_BASE_METRICS, base_failed.alias("base_failed"), "kept"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and pick one per group to keep."""
    dedup_df = find_exact_duplicates(_load_documents(spark, data_dir))
    return dedup_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words each document contributes to the training mix."""
    return plan_mix(
        read_input_table(spark, data_dir, "documents"), TRAINING_MIX
    ).allotments()


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the documents."""
    docs_df = read_input_table(spark, data_dir, "documents")
    is_held_out = _in_fold(*_LANGUAGE_TEST_FOLD)
    predictions_df = identify_language(
        docs_df, learn_profiles(docs_df.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report hashes of the token IDs and decoded bytes."""
    round_trip = load_tokenizer(spark, tokenizer_dir).round_trip("text")
    return _load_documents(spark, data_dir).select(
        "doc_id",
        F.size(round_trip["token_ids"]).cast("long").alias("n_tokens"),
        F.sha2(
            F.concat_ws(" ", round_trip["token_ids"].cast("array<string>")), 256
        ).alias("ids_sha256"),
        F.sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known licences in each document as an SPDX expression, or null if none match."""
    scanned_df = scan_licences(
        _load_documents(spark, data_dir), built_in_catalogue(spark)
    )
    return scanned_df.select(
        "doc_id",
        F.nullif(F.array_join("licences", " AND "), F.lit("")).alias("licence"),
        F.size("licences").cast("long").alias("n_licences"),
        "is_licence_text",
        "canonical_sha256",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained on 80% of the labels."""
    features_df = checkpoint(_load_document_statistics(spark, data_dir))
    model = _fit_on_labels(features_df, read_input_table(spark, data_dir, "labels"))
    scored_df = features_df.select(
        "doc_id",
        _in_fold(*_QUALITY_TEST_FOLD).alias("held_out"),
        model.score(F.col("statistics")).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and the smallest ID among its near duplicates."""
    dedup_df = find_near_duplicates(_load_documents(spark, data_dir))
    return dedup_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    pages_df = extract_main_text(read_input_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the model used by :func:`quality_classifier`, for scoring other documents."""
    return _fit_on_labels(
        _load_document_statistics(spark, data_dir),
        read_input_table(spark, data_dir, "labels"),
    )


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    A path without a URI scheme is local to the submitting machine. Executors do not need access.
    """
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(
            f"Pass the folder that holds {VOCABULARY_FILE}, or set TOKENIZER_DIR."
        )
    if not urlparse(vocab_dir).scheme:
        vocab_dir = f"file://{os.path.abspath(vocab_dir)}"
    return Tokenizer.load(spark, f"{vocab_dir}/{VOCABULARY_FILE}")


def sql_statement(job_name: str) -> str:
    """Load a job's equivalent SQL query, which reads from views named after the input tables."""
    return (
        resources.files(__package__)
        .joinpath("sql")
        .joinpath(f"{job_name}.sql")
        .read_text("utf-8")
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "documents").select("doc_id", "text")


def _load_document_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_documents(spark, data_dir).select(
        "doc_id", document_statistics("text").alias("statistics")
    )


def _fit_on_labels(features_df: DataFrame, labels_df: DataFrame) -> QualityModel:
    """Fit the quality model on the training folds, averaging multiple labels per document."""
    train_labels_df = labels_df.where(~_in_fold(*_QUALITY_TEST_FOLD))
    mean_labels_df = train_labels_df.groupBy("doc_id").agg(
        F.avg("quality").alias("label")
    )
    return fit_quality_model(features_df.join(mean_labels_df, "doc_id"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership using the CRC-32 of the decimal ``doc_id``. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
