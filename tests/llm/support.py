"""Synthetic documents and reference implementations shared by the LLM tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from plumbline.llm.jobs import sql_statement
from plumbline.runtime import create_local_dataframe
from tests.support.frames import get_physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

CLASHING_COLUMNS = (
    "n_words n_chars kept rejected_by digest document bucket lead_id n_copies is_live size key "
    "quality copies target score lang_pred token_ids licence label statistics fingerprint "
    "component_id stays col _lookup_0 with.dot"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ce di fo gu ha ke li mo nu"
) -> str:
    """Generate a deterministic string of synthetic words from the seed."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


LONG_TEXT = generate_text(0, 120_000)

EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "aa", "web"),
    (3, " \t\r\n\x0b\x0c", "aa", "web"),
    (4, "one", "aa", ""),
    (5, generate_text(1, 60), "aa", "web"),
    (5, generate_text(1, 60), "aa", "web"),
    (6, generate_text(1, 60), "aa", "books"),
    (7, generate_text(1, 60).replace(" ", "\n "), None, "books"),
    (8, generate_text(1, 60).upper(), "aa", None),
    (
        9,
        "ÉTÉ été İ 😀 e\u0301 \u00a0 \u2028 \x00 \x1c 日本語 'll <|endoftext|>",
        "bb",
        "Web",
    ),
    (10, "12 + 34 = 46 #*$%&|<>", "bb", "web"),
    (11, LONG_TEXT, "aa", "books"),
    (12, f"{LONG_TEXT} end", "aa", "books"),
    (None, generate_text(2, 40), "aa", "web"),
    (-(2**63), generate_text(3, 40), "aa", "😀"),
    (2**63 - 1, "la " * 30, "bb", "\uffff"),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential document IDs starting at 0."""
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_reference_sql(job: str, data_dir: str) -> list[tuple]:
    """Run the job's SQL in DuckDB and return the result rows."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return connection.sql(sql_statement(job)).fetchall()


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
