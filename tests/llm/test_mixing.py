"""Tests that source mixing meets its targets with full epochs plus a quality-weighted sample."""

from __future__ import annotations

from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from plumbline.llm import jobs
from plumbline.llm.mixing import MixConfig, plan_mix, prose_quality
from plumbline.llm.text import split_words
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    uses_python_workers,
    words_of,
)
from tests.support.frames import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
)


def expected_training_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Allocate the word budget by weight, cap sources at two epochs and redistribute the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, remaining = dict(zip(sources, cycle([3, 1, 2]))), Fraction(3, 2) * sum(
        sizes.values()
    )
    capped = {}
    while True:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_limit = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not over_limit:
            return {
                source: float(target) for source, target in (capped | shares).items()
            }
        for source in over_limit:
            capped[source] = 2 * sizes[source]
            remaining -= capped[source]
            del weights[source]


def assert_meets_training_targets(
    rows: list, texts: list[tuple[str | None, str | None]]
) -> None:
    sizes = dict.fromkeys((source for source, _ in texts), 0)
    for source, text in texts:
        sizes[source] += len(words_of(text))
    assert len(rows) == len(texts)
    for source, target in expected_training_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.copies * row.size <= 2 * row.size for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def test_job_meets_targets_without_python_workers(spark, given_dir, corpus):
    mixed_df = jobs.source_mix(spark, given_dir)
    assert not uses_python_workers(mixed_df)
    assert_meets_training_targets(
        mixed_df.collect(), list(zip(corpus["source"], corpus["text"]))
    )


def test_edge_case_rows_are_mixed_and_replicated_with_all_columns(odd_docs, no_docs):
    mix = plan_mix(odd_docs, jobs.TRAINING_MIX)
    rows = mix.allotments().collect()
    assert_meets_training_targets(
        rows, [(source, text) for _, text, _, source in EDGE_CASE_DOCUMENTS]
    )

    mixed_df = mix.documents()
    assert (
        mixed_df.columns == odd_docs.columns
        and ") Exchange" not in get_physical_plan(mixed_df)
    )
    assert_rows_equal(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in rows for _ in range(row.copies)],
    )
    assert plan_mix(no_docs, jobs.TRAINING_MIX).allotments().isEmpty()


def test_sample_matches_full_sort_prefix_and_favours_quality(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "IF(id < 19000, 'hot', 'unlisted') AS source",
        "1 + id % 7 AS tokens",
    )
    config = MixConfig({"hot": 1}, volume=1.1 * 0.95, max_epochs=2, seed=3)
    mix_kwargs = {
        "size": F.col("tokens"),
        "quality": F.expr("IF(doc_id % 2 = 0, 3, 1)"),
    }
    mix = plan_mix(docs, config, **mix_kwargs)
    rows_by_id = {row.doc_id: row for row in mix.allotments().collect()}

    remaining = rows_by_id[0].target - rows_by_id[0].source_size
    sampled_ids = set()
    for row in mix.keys.where("source = 'hot'").orderBy("key").collect():
        if row.size / 2 > remaining:
            break
        remaining -= row.size
        sampled_ids.add(row.doc_id)
    assert all(
        row.copies == (doc_id < 19_000) + (doc_id in sampled_ids)
        for doc_id, row in rows_by_id.items()
    )

    # Tripling a sampling key's rate cubes its probability of exceeding the cutoff.
    high_quality_skip_rate, low_quality_skip_rate = (
        1 - sum(doc_id % 2 == parity for doc_id in sampled_ids) / 9500
        for parity in (0, 1)
    )
    assert high_quality_skip_rate == pytest.approx(low_quality_skip_rate**3, abs=0.02)

    repartitioned_mix = plan_mix(docs.repartition(5, "tokens"), config, **mix_kwargs)
    assert collect_sorted_rows(repartitioned_mix.allotments()) == collect_sorted_rows(
        mix.allotments()
    )


def test_low_quality_text_scores_below_short_and_long_prose(spark):
    texts = [
        generate_text(0, 20),
        generate_text(0, 5000),
        "buy " * 500,
        generate_text(0, 500).replace(" ", "$$$ "),
    ]
    text_col = F.col("text")
    weights_df = documents(spark, texts).select(
        "doc_id", prose_quality(text_col, split_words(text_col))
    )
    short, long, repetitive, symbol_heavy = (
        weight for _, weight in collect_sorted_rows(weights_df)
    )
    assert min(short, long) > 3 * max(repetitive, symbol_heavy)
