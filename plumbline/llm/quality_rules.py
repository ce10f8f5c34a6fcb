"""Heuristic quality rules, run as a short-circuit cascade. Uses built-in functions only.

Each rule rejects documents based on text *metrics*. The rules are profiled on a sample, then
chained into one ``CASE`` expression in descending order of rejections per nanosecond. A metric is
computed only for documents that reach a rule that needs it. The sample determines only the order:
every document is evaluated on its full text, and the order never changes which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.text import (
    WORD_PATTERN,
    count_characters,
    let,
    null_to_empty,
    split_words,
)

#: Sliding window size in words. A window that occurs twice in a text is a repeated passage.
WINDOW_WORDS = 5


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` receives ``text`` and the metrics by name; null means pass."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in the cascade, with its cost and rejection rate measured on the sample."""

    rule: Rule
    nanoseconds: float
    #: The fraction of the sample rejected by this rule and by no earlier rule.
    rejected_share: float


#: Baseline rules for any corpus, rejecting texts that are too short or too repetitive.
BASE_RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 10),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
)

#: Rules that reject texts that do not look like natural prose.
PROSE_RULES = (
    Rule("symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    Rule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"]),
    ),
    Rule("repeated_lines", lambda m: 10 * m["n_dup_lines"] > m["n_words"]),
    Rule("capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("few_letters", lambda m: 2 * m["n_letters"] < m["word_chars"]),
    Rule("cut_off_lines", lambda m: 30 * m["n_ellipsis_lines"] > m["n_words"] + 60),
    Rule("broken_encoding", lambda m: 50 * m["n_unreadable"] > m["word_chars"]),
)

DEFAULT_RULES = (*BASE_RULES, *PROSE_RULES)


def text_metrics(text: Column, text_words: Column) -> dict[str, Column]:
    """Return all metrics available to rules, given a non-null text and its words."""
    metrics = {
        "n_words": F.size(text_words),
        "word_chars": F.length(F.concat_ws("", text_words)),
        "n_symbols": count_characters(text, "#*$%&|<>"),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": let(text_words, _count_words_in_repeated_windows),
        "n_capitals": count_characters(text, r"\p{Lu}"),
        "n_letters": count_characters(text, r"\p{L}\p{M}"),
        "n_ellipsis_lines": F.regexp_count(text, F.lit(r"(?m)[.…](?<=\.\.\.|…)$")),
        "n_unreadable": count_characters(text, r"\x00-\x08\x0E-\x1F\x{FFFD}"),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    reported: Sequence[str] = ("n_words", "word_chars"),
    sample_size: int = 1000,
) -> DataFrame:
    """Add or replace the ``kept`` and ``rejected_by`` columns and the ``reported`` metrics.

    Reported metrics are computed once per document and reused by the rules at no extra cost.
    ``rejected_by`` names the first rule that a document fails, so it depends on the profiled
    timings if several rules fail. Null text is treated as empty, so all its metrics are 0. Rows are
    evaluated independently.
    """
    metrics = _metrics_for_rules(reported)
    rejected_by = F.when(F.lit(False), F.lit(None).cast("string"))
    for step in plan_cascade(docs, rules, reported, sample_size):
        rejected_by = rejected_by.when(step.rule.rejects(metrics), step.rule.name)
    evaluated = _with_metrics(docs, reported).withColumn("rejected_by", rejected_by)
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    reported: Sequence[str] = (),
    sample_size: int = 1000,
) -> list[CascadeStep]:
    """Order ``rules`` by rejections per unit cost, measured on about ``sample_size`` documents.

    Each step greedily picks the best rule for the remaining documents, so a rule that only repeats
    earlier rejections moves to the end. Ties are broken by cost, then by input order.
    """
    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    outcomes, costs = _profile_rules(sample, rules, reported)
    n_sampled = max(sum(outcomes.values()), 1)

    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejections = {
            i: sum(n for failed, n in outcomes.items() if failed[i]) for i in remaining
        }
        best = min(remaining, key=lambda i: (-rejections[i] / costs[i], costs[i]))
        steps.append(
            CascadeStep(
                rules[best], costs[best] / n_sampled, rejections[best] / n_sampled
            )
        )
        outcomes = {failed: n for failed, n in outcomes.items() if not failed[best]}
        remaining.remove(best)
    return steps


def _profile_rules(
    sample: DataFrame, rules: Sequence[Rule], reported: Sequence[str]
) -> tuple[dict[tuple[int, ...], int], list[int]]:
    """Return document counts per combination of failed rules, and total nanoseconds per rule."""
    metrics = _metrics_for_rules(reported)
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    events = [nano_time]
    for rule in rules:
        events += [F.when(rule.rejects(metrics), 1).otherwise(0), nano_time]

    # The shuffle excludes the reported metrics from the timings. Inside a lambda, Spark evaluates
    # the events strictly in order, with no common subexpression elimination.
    metrics_df = _with_metrics(sample, reported).repartition(4)
    trace_df = metrics_df.select(
        let(F.col("text"), lambda _: F.array(*events)).alias("trace")
    )
    trace = F.col("trace")
    result_positions = range(1, len(events), 2)
    outcome_stats = (
        trace_df.groupBy(
            F.array(*(trace[pos] for pos in result_positions)).alias("broken")
        )
        .agg(
            F.count("*"),
            *(F.sum(trace[pos + 1] - trace[pos - 1]) for pos in result_positions),
        )
        .collect()
    )
    costs = [
        max(1, sum(row[2 + i] for row in outcome_stats)) for i in range(len(rules))
    ]
    return {tuple(row[0]): row[1] for row in outcome_stats}, costs


def _with_metrics(docs: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Add the given metric columns, tokenizing the text only once.

    Uses a generator expression because Spark would inline a projection into each downstream filter.
    """
    if not metric_names:
        return docs
    text = null_to_empty("text")

    def build_metrics_struct(text_words: Column) -> Column:
        metrics = text_metrics(text, text_words)
        return F.struct(*(metrics[name].alias(name) for name in metric_names))

    metrics_array = F.transform(F.array(split_words(text)), build_metrics_struct)
    return docs.drop(*metric_names).select("*", F.inline(metrics_array))


def _metrics_for_rules(reported: Sequence[str]) -> dict[str, Column]:
    text = null_to_empty("text")
    return (
        {"text": text}
        | text_metrics(text, split_words(text))
        | {name: F.col(name) for name in reported}
    )


def _count_duplicate_lines(text: Column) -> Column:
    """Count lines that duplicate an earlier line, ignoring lines without words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, _count_duplicates)


def _count_words_in_repeated_windows(text_words: Column) -> Column:
    """Count the words covered by any repeated window, including its first occurrence."""
    n_windows = F.greatest(F.size(text_words) - (WINDOW_WORDS - 1), F.lit(0))
    shifted = (
        F.slice(text_words, start, n_windows) for start in range(1, WINDOW_WORDS + 1)
    )

    def count_covered_words(windows: Column, hashes: Column) -> Column:
        # Unique hashes rule out repeated windows, so most texts skip the sort.
        entries = F.transform(
            windows,
            lambda window, i: F.struct(
                hashes[i].alias("hash"), window.alias("window"), i.alias("start")
            ),
        )
        starts = let(F.sort_array(entries), _repeated_window_starts)
        return F.when(_count_duplicates(hashes) == 0, 0).otherwise(
            let(starts, _window_union_length)
        )

    return let(
        F.arrays_zip(*shifted),
        lambda windows: let(
            F.transform(windows, lambda window: F.xxhash64(window)),
            lambda hashes: count_covered_words(windows, hashes),
        ),
    )


def _repeated_window_starts(entries: Column) -> Column:
    def is_equal(entry: Column, other: Column) -> Column:
        return (entry["hash"] == other["hash"]) & (entry["window"] == other["window"])

    repeated = F.filter(
        entries,
        lambda entry, i: is_equal(entry, F.get(entries, i - 1))
        | is_equal(entry, F.get(entries, i + 1)),
    )
    return F.sort_array(repeated["start"])


def _window_union_length(starts: Column) -> Column:
    """Count the words covered by the windows at sorted ``starts``, counting overlaps once.

    ``least`` skips nulls, so the first window contributes its full length.
    """
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))
