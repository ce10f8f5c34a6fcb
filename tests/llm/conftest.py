"""Fixtures for edge-case documents every operator must handle and the smallest provided corpus."""

from __future__ import annotations

import base64
import os

import pandas as pd
import pytest
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.bpe import SPLIT_PATTERN
from plumbline.llm.jobs import VOCABULARY_FILE
from plumbline.runtime import create_local_dataframe
from tests.llm.support import CLASHING_COLUMNS, DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS
from tests.support import brute_force


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Return :data:`EDGE_CASE_DOCUMENTS` plus columns whose names collide with operator columns."""
    docs = create_local_dataframe(
        spark, EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA
    ).repartition(3)
    return docs.withColumns(
        dict.fromkeys(CLASHING_COLUMNS, F.lit("extra"))
    ).checkpoint()


@pytest.fixture(scope="session")
def no_docs(odd_docs) -> DataFrame:
    return odd_docs.where("doc_id = -999")


@pytest.fixture(scope="session")
def corpus(given_dir) -> pd.DataFrame:
    return brute_force.read(given_dir, "documents")


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb"
    ) as vocab_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }


@pytest.fixture(scope="session")
def merging_encoder(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
