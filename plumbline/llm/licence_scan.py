"""Detect known licences by the digests of their canonical texts. Uses built-in functions only.

Canonicalization removes differences that do not change a licence's meaning: case, punctuation,
comment markers, line wrapping, copyright lines and spelling variants. Each document is hashed as a
whole to detect licence files, and by paragraph and line to detect notices within a longer text. To
detect a full licence in a README or source file, a span of lines is also hashed if it has the
prefix and exact length of a known text and ends at a paragraph boundary. A match always covers an
entire known text, so a licence with a changed word is not reported, and neither is a sentence that
merely mentions one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions import sql
from plumbline.llm.text import evaluate_once, let, null_to_empty
from plumbline.operators.lookup import Lookup
from plumbline.runtime import checkpoint, collect_bounded

#: Equivalent licence wording, as regex patterns over lower-case text and their replacements.
EQUIVALENT_SPELLINGS = {
    "licenc(e|es|ed|ing|ees?|ors?|able)": "licens$1",
    "sub ?licen[cs]e": "sublicense",
    "non (commercial|infringement)": "non$1",
    "acknowledgement": "acknowledgment",
    "(author|organ|recogn|util)is(e|ed|ation)": "$1iz$2",
    "programme": "program",
    "whilst": "while",
    "copyright owner": "copyright holder",
    "https": "http",
    "(?:version |ver |v ?)([0-9]+)": "$1",
    "([al]?gpl)v([0-9])": "$1 $2",
    "(?:released|distributed|published|available) under": "licensed under",
    "licensed under (?:the terms of )?(?:the|an?)": "licensed under",
    "this (?:work|file|project|software|program|code|content|document) is licensed": "licensed",
}

# Matches a copyright line after any comment markers. Group 1 captures "all rights reserved".
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©(]*+"
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{4}|[<\[{])|©|\(c\)[ \t]*+[0-9]{4})"
    r"(?:.*?(all rights reserved))?.*"
)
_RIGHTS_RESERVED_TEXT = "allrightsreserved"

#: Maximum number of distinct (prefix, length) pairs in a catalogue. The SPDX list has under 1,000.
MAX_PREFIXES = 100_000

# Measured in canonical characters. Shorter texts match only a whole line, paragraph or document.
_PREFIX_CHARS = 64

_SPAN_TYPE = "struct<n_rows: int, n_bytes: int>"


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per distinct ``doc_id``, with the ``catalogue`` licences found in its text.

    The catalogue has ``licence`` and ``text`` columns, and may list several texts per licence. In
    the result, ``licences`` is sorted and may be empty. ``is_licence_text`` is true if the entire
    document is a known text, in which case passage-level matches are omitted. Null or empty text
    matches nothing. Matches are merged across rows with the same id, including a null id.
    """
    known = catalogue.select(
        "licence", _compact_passage(normalize_lines("text")).alias("canonical")
    )
    known = checkpoint(known).where("canonical != ''")
    digests = known.select("licence", _digest("canonical")).distinct()

    normalized = docs.select(
        "doc_id", evaluate_once(normalize_lines("text")).alias("lines")
    )
    candidates = _candidate_passages(F.col("lines"), _lengths_by_prefix(known))
    passages = normalized.select("doc_id", F.posexplode(candidates).alias("at", "text"))
    hashed = passages.select("doc_id", "at", _digest(_compact_passage(F.col("text"))))
    matched = Lookup(digests, ["digest"]).attach(hashed, "left")

    is_whole_doc = F.col("at") == 0
    doc_matches = F.collect_set(F.when(is_whole_doc, F.col("licence")))
    licences = F.when(F.size(doc_matches) > 0, doc_matches).otherwise(
        F.collect_set("licence")
    )
    return (
        matched.where(is_whole_doc | F.col("licence").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.sort_array(licences).alias("licences"),
            (F.size(doc_matches) > 0).alias("is_licence_text"),
            F.min(F.when(is_whole_doc, F.col("digest"))).alias("canonical_sha256"),
        )
    )


def normalize_lines(text: Column | str) -> Column:
    """Normalize text to lower-case words with standard spellings, preserving line breaks."""
    lowercased = F.replace(F.lower(null_to_empty(text)), F.lit("&"), F.lit(" and "))
    without_copyright = F.regexp_replace(lowercased, _COPYRIGHT_LINE, "$1")

    # Treat version "2.0" as "2". Skipping single spaces avoids most separator replacements.
    normalized_versions = F.regexp_replace(
        without_copyright, r"\.0(?<=[0-9]\.0)(?![0-9])", ""
    )
    plain = F.regexp_replace(normalized_versions, r"(?! [a-z])[^\p{L}\p{N}\n]++", " ")
    return let(plain, _normalize_spelling)


def _normalize_spelling(plain: Column) -> Column:
    def replace_variant(text: Column, spelling: tuple[str, str]) -> Column:
        variant, replacement = spelling
        return F.regexp_replace(
            text, rf"\b{_allow_line_breaks(variant)}\b", replacement
        )

    variant_pattern = (
        rf"\s(?:{'|'.join(map(_allow_line_breaks, EQUIVALENT_SPELLINGS))})\b"
    )
    has_variant = F.concat(F.lit(" "), plain).rlike(variant_pattern)
    normalized = reduce(replace_variant, EQUIVALENT_SPELLINGS.items(), plain)
    return F.when(has_variant, normalized).otherwise(plain)


def _allow_line_breaks(variant: str) -> str:
    """Rewrite a pattern so that its spaces also match line breaks."""
    return variant.replace(" ", r"(?: ?\n ?| )")


def _lengths_by_prefix(known_texts: DataFrame) -> dict[str, list[int]]:
    """Map each prefix to the byte lengths of the known texts that start with it."""
    pairs = known_texts.where(F.length("canonical") >= _PREFIX_CHARS).select(
        F.substring("canonical", 1, _PREFIX_CHARS), F.octet_length("canonical")
    )
    lengths: dict[str, list[int]] = {}
    for prefix, n_bytes in collect_bounded(
        pairs.distinct(), MAX_PREFIXES, "known licence texts"
    ):
        lengths.setdefault(prefix, []).append(n_bytes)
    return lengths


def _candidate_passages(text: Column, lengths: Mapping[str, Sequence[int]]) -> Column:
    """Return the whole text, then its paragraphs, lines and candidate spans, deduplicated."""
    paragraphs = F.split(text, r"\n[ \n]*\n")
    passages = [F.array(text), paragraphs, F.split(text, "\n")]
    if lengths:
        compacted = F.replace(F.replace(text, F.lit(" ")), F.lit(_RIGHTS_RESERVED_TEXT))
        lines = F.split(F.regexp_replace(compacted, r"\n\n\n+", "\n\n"), "\n")
        passages.append(
            let(lines, lambda bound_lines: _candidate_spans(bound_lines, lengths))
        )
    return F.array_distinct(F.concat(*passages))


def _candidate_spans(lines: Column, lengths: Mapping[str, Sequence[int]]) -> Column:
    """Return the spans of ``lines`` that match the prefix and byte length of a known text.

    ``lines`` must have no spaces and no consecutive empty lines. Any n characters then fit within
    2n lines, so the work per line does not grow with document size.
    """
    sizes_by_prefix = F.expr(sql.array_map_literal(lengths)).cast(
        "map<string, array<int>>"
    )

    def find_spans_at(prefix: Column, start: Column) -> Column:
        sizes = F.try_element_at(sizes_by_prefix, prefix)
        spans = F.transform(sizes, lambda n_bytes: _span_of_size(lines, start, n_bytes))
        return F.when(prefix.isin(*lengths), spans)

    def find_all_spans(line_prefixes: Column) -> Column:
        def get_prefix_at(_: Column, start: Column) -> Column:
            lookahead = F.concat_ws(
                "", F.slice(line_prefixes, start + 1, 2 * _PREFIX_CHARS)
            )
            return F.substring(lookahead, 1, _PREFIX_CHARS)

        spans = F.transform(F.transform(line_prefixes, get_prefix_at), find_spans_at)
        return F.array_compact(F.flatten(F.array_compact(spans)))

    return let(
        F.transform(lines, lambda line: F.substring(line, 1, _PREFIX_CHARS)),
        find_all_spans,
    )


def _span_of_size(lines: Column, start: Column, n_bytes: Column) -> Column:
    """Concatenate lines from ``start``; return null unless a paragraph ends at ``n_bytes``."""

    def extend_span(span: Column, line: Column) -> Column:
        extended = F.struct(
            span["n_rows"] + 1, span["n_bytes"] + F.octet_length(line)
        ).cast(_SPAN_TYPE)
        return F.when(span["n_bytes"] < n_bytes, extended).otherwise(span)

    def concat_span(span: Column) -> Column:
        is_match = (span["n_bytes"] == n_bytes) & (
            null_to_empty(F.get(lines, start + span["n_rows"])) == ""
        )
        return F.when(
            is_match, F.concat_ws("", F.slice(lines, start + 1, span["n_rows"]))
        )

    empty_span = F.struct(F.lit(0), F.lit(0)).cast(_SPAN_TYPE)
    return F.aggregate(
        F.slice(lines, start + 1, 2 * n_bytes), empty_span, extend_span, concat_span
    )


def _compact_passage(passage: Column) -> Column:
    """Remove spaces and newlines, and drop "all rights reserved" unless it is the whole passage."""

    def strip_rights_reserved(text: Column) -> Column:
        return F.when(text == _RIGHTS_RESERVED_TEXT, text).otherwise(
            F.replace(text, F.lit(_RIGHTS_RESERVED_TEXT))
        )

    return let(
        F.replace(F.replace(passage, F.lit(" ")), F.lit("\n")), strip_rights_reserved
    )


def _digest(canonical: Column | str) -> Column:
    return F.sha2(canonical, 256).alias("digest")
