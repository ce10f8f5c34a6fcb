"""From raw documents to training tokens: filter, deduplicate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input schema, and all return an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from plumbline.llm import jobs
from plumbline.llm.bpe import tokenize
from plumbline.llm.exact_dedup import drop_exact_duplicates
from plumbline.llm.mixing import plan_mix
from plumbline.llm.quality_classifier import document_statistics
from plumbline.llm.simhash import drop_near_duplicates
from plumbline.runtime import SESSION_SETTINGS, new_scratch_path
from plumbline.sources.storage import scratch_folder
from plumbline.sources.tables import read_input_table, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    The score depends only on ``text``. Null text is treated as empty.
    """
    score = jobs.train_quality_model(spark, sf_dir).score(document_statistics("text"))
    return docs.where(score >= jobs.QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, breaking ties by smallest id.

    Null, empty and whitespace-only texts count as duplicates of each other.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, by smallest id. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    Repeated rows keep their id. Null is a separate source, and null text counts as zero words.
    """
    return plan_mix(docs, jobs.TRAINING_MIX).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``token_ids`` and ``n_tokens``. Null text has 0 tokens."""
    return tokenize(docs, jobs.load_tokenizer(spark))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the written token table.

    Intermediate results are written as Parquet to shared storage and read back, so losing an
    executor recomputes only part of one stage. They are deleted at the end. Tokens are written to
    ``output_dir``, which must not exist (default: a new directory under ``spark.checkpoint.dir``).
    """
    docs = read_input_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for name, stage in intermediate_stages:
            docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        tokens = last_stage(spark, docs, sf_dir)
        return write_table(tokens, output_dir or new_scratch_path(spark, last_name))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the tokens")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        map=SESSION_SETTINGS
    )
    run(builder.getOrCreate(), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
