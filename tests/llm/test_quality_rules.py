"""Tests for quality metrics and for rule ordering and short-circuiting in the cascade."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from plumbline.llm import jobs, quality_rules
from plumbline.llm.quality_rules import (
    PROSE_RULES,
    Rule,
    CascadeStep,
    apply_rules,
    plan_cascade,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    uses_python_workers,
    run_reference_sql,
    words_of,
)
from tests.support.frames import assert_rows_equal, get_physical_plan

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_base_metrics(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_counts_with_overlapping_repeats(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "é#\t",
        " \n",
        "a\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    result_df = apply_rules(documents(spark, texts), rules=[], reported=BASE_METRICS)
    expected = [
        (doc_id, *compute_base_metrics(text), True) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(result_df.select("doc_id", *BASE_METRICS, "kept"), expected)


def test_evaluates_edge_case_rows_and_preserves_other_columns(odd_docs, no_docs):
    result_df = apply_rules(odd_docs, reported=BASE_METRICS)
    passing_ids = {5, 6, 7, 11, 12, None, -(2**63)}
    assert_rows_equal(
        result_df.select("doc_id", *BASE_METRICS, "kept", "score"),
        [
            (doc_id, *compute_base_metrics(text), doc_id in passing_ids, "extra")
            for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
        ],
    )
    assert apply_rules(no_docs).isEmpty()


def test_each_prose_rule_rejects_its_target_defect(spark):
    # Synthetic text, deliberately corrupted to trigger each rule.
    clean_text = generate_text(1, 200)
    texts_by_rule = {
        None: clean_text,
        "symbols": clean_text.replace(" ", "# "),
        "word_length": clean_text.replace(" ", ""),
        "repeated_lines": clean_text + "\nread more" * 40,
        "capitals": clean_text.upper(),
        "few_letters": clean_text.replace(" ", " 1234567 "),
        "cut_off_lines": clean_text.replace(" ", "...\n", 12),
        "broken_encoding": clean_text.replace("a", "\ufffd"),
    }
    result_df = apply_rules(documents(spark, texts_by_rule.values()), PROSE_RULES)
    assert_rows_equal(
        result_df.select("doc_id", "rejected_by"), enumerate(texts_by_rule)
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    prefixes = ["ab"] * 30 + ["ac"] * 10 + ["d"] * 10 + ["e"] * 30
    docs = documents(
        spark, [f"{prefix} {generate_text(0, 2000)}" for prefix in prefixes]
    )
    rules = [
        Rule("slow", lambda m: (m["n_repeat_words"] >= 0) & ~m["text"].startswith("e")),
        Rule("redundant", lambda m: (m["n_letters"] >= 0) & m["text"].startswith("ab")),
        Rule("quick", lambda m: m["text"].startswith("a")),
    ]
    steps = plan_cascade(docs, rules)
    rejection_rates = [(step.rule.name, step.rejected_share) for step in steps]
    assert rejection_rates == [("quick", 0.5), ("slow", 0.125), ("redundant", 0.0)]
    assert steps[0].nanoseconds < steps[1].nanoseconds


def test_cascade_short_circuits_after_first_rejection(spark, monkeypatch):
    rules = [
        Rule("empty", lambda m: m["n_words"] == 0),
        Rule(
            "fails on empty texts",
            lambda m: F.assert_true(m["n_words"] > 0).isNotNull(),
        ),
    ]
    monkeypatch.setattr(
        quality_rules, "plan_cascade", lambda *_: [CascadeStep(r, 0, 0) for r in rules]
    )
    result_df = apply_rules(documents(spark, ["", "word"]).checkpoint(), rules)
    assert_rows_equal(
        result_df.select("doc_id", "rejected_by"), [(0, "empty"), (1, None)]
    )


def test_job_matches_reference_sql_without_python_workers_or_shuffle(spark, given_dir):
    result_df = jobs.quality_rules(spark, given_dir)
    assert not uses_python_workers(result_df) and "Exchange" not in get_physical_plan(
        result_df
    )
    assert_rows_equal(result_df, run_reference_sql("quality_rules", given_dir))
