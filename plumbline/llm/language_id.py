"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams of a text or language in descending order of frequency.
N-grams are one to three characters long and come from lowercased words padded with a space on each
side. Each document is assigned the language with the smallest out-of-place distance to its profile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.kernels import (
    MARK,
    limit_arrow_batch_bytes,
    character_kinds,
    code_points,
    map_column,
    iter_rows,
    sanitize_text,
)
from plumbline.runtime import collect_bounded

#: Language code for text that contains no letters.
UNDETERMINED = "und"

#: Maximum number of n-grams, across all profiles, sent to the executors.
MAX_PROFILE_ENTRIES = 2_000_000

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21
_CHUNK_CHARACTERS = 1 << 17
_FLUSH_ENTRIES = 1 << 20
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

#: Distinct n-grams in ascending order, each packed into an integer, and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranked n-grams per language: ``grams[i]`` has rank ``ranks[i]`` in ``languages[owners[i]]``.

    Entries are sorted by n-gram, and each profile has at most ``size`` entries.
    """

    languages: list[str]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance to each language. A missing n-gram costs ``size``."""
        match_starts = self.grams.searchsorted(profile)
        n_matches = self.grams.searchsorted(profile, "right") - match_starts
        doc_ranks = np.repeat(np.arange(len(profile)), n_matches)
        entry_indices = (
            np.arange(len(doc_ranks))
            + (match_starts + n_matches - n_matches.cumsum())[doc_ranks]
        )
        match_scores = np.maximum(
            self.size - np.abs(self.ranks[entry_indices] - doc_ranks), 0
        )
        language_scores = np.bincount(
            self.owners[entry_indices], match_scores, len(self.languages)
        )
        return len(profile) * self.size - language_scores


def learn_profiles(docs_df: DataFrame, profile_size: int = 1000) -> LanguageProfiles:
    """Build a profile of the top ``profile_size`` n-grams for each ``lang`` from the full texts.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by length (shortest first), then by code point.
    """
    limit_arrow_batch_bytes(docs_df.sparkSession)
    labelled_df = docs_df.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    count_partition_ngrams = partial(_count_by_language, kinds=character_kinds())
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked_df = (
        labelled_df.mapInArrow(count_partition_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("gram", "lang", F.row_number().over(frequency_window).alias("place"))
        .where(F.col("place") <= profile_size)
    )
    entries = sorted(
        collect_bounded(ranked_df, MAX_PROFILE_ENTRIES, "n-grams in the profiles")
    )
    index_by_lang = {
        lang: i for i, lang in enumerate(sorted({entry.lang for entry in entries}))
    }
    profile_table = np.array(
        [(ngram, index_by_lang[lang], rank - 1) for ngram, lang, rank in entries],
        np.int64,
    )
    return LanguageProfiles(
        list(index_by_lang), *profile_table.reshape(-1, 3).T.copy(), profile_size
    )


def identify_language(
    docs_df: DataFrame, profiles: LanguageProfiles, doc_profile_size: int = 300
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, based only on the full ``text``.

    The score is ``1 - distance / max_distance``. Ties go to the language that sorts first by code
    point. Text that is null or has no letters is labelled ``und`` with a score of 0, as is all text
    when ``profiles`` contains no languages.
    """
    char_classes = character_kinds()

    def predict(text: str) -> tuple[str, float]:
        if not profiles.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text, char_classes)
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[:doc_profile_size]]
        distances = profiles.distances(doc_profile)
        nearest_idx = distances.argmin()
        return profiles.languages[nearest_idx], 1 - distances[nearest_idx] / (
            len(doc_profile) * profiles.size
        )

    def identify(texts: pa.Array) -> pa.Array:
        return pa.array([predict(text) for text in texts.to_pylist()], _PREDICTION_TYPE)

    prediction = map_column(
        identify, sanitize_text("text"), "struct<lang_pred: string, score: double>"
    )
    return docs_df.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def count_ngrams(text: str, kinds: np.ndarray) -> NgramCounts:
    """Count all n-grams in ``text``, processing long input in chunks to limit memory usage."""
    padded_text = f" {text.lower()}  "
    chunk_starts = range(0, len(padded_text) - 2, _CHUNK_CHARACTERS)
    total_counts = None
    for start in chunk_starts:
        chunk_counts = _count_chunk(
            padded_text[start : start + _CHUNK_CHARACTERS + 2], kinds
        )
        total_counts = _merge_counts(total_counts, chunk_counts)
    return total_counts


def _count_chunk(chunk: str, kinds: np.ndarray) -> NgramCounts:
    """Count the n-grams that start before the last two characters of ``chunk``."""
    char_codes = code_points(chunk)
    is_word_char = kinds.take(char_codes) <= MARK
    unigrams = np.where(is_word_char, char_codes, _SPACE_CODE_POINT).astype(np.int64)
    bigrams = unigrams[:-2] << _CODE_POINT_BITS | unigrams[1:-1]
    trigrams = bigrams << _CODE_POINT_BITS | unigrams[2:]
    first_in_word = is_word_char[:-2]
    second_in_word = is_word_char[1:-1]

    # Mask n-grams between words to 0, which sorts first and is excluded from the counts.
    ngrams = np.concatenate(
        [
            [0],
            unigrams[:-2] * first_in_word,
            bigrams * (first_in_word | second_in_word),
            trigrams * second_in_word,
        ]
    )
    ngrams.sort()
    run_starts = np.flatnonzero(ngrams[1:] != ngrams[:-1]) + 1
    return (
        ngrams[run_starts],
        np.append(run_starts[1:], len(ngrams))[: len(run_starts)] - run_starts,
    )


def _merge_counts(
    total_counts: NgramCounts | None, new_counts: NgramCounts
) -> NgramCounts:
    if total_counts is None:
        return new_counts
    ngrams, inverse_indices = np.unique(
        np.concatenate([total_counts[0], new_counts[0]]), return_inverse=True
    )
    return ngrams, np.bincount(
        inverse_indices, np.concatenate([total_counts[1], new_counts[1]])
    ).astype(np.int64)


def _count_by_language(
    batches: Iterator[pa.RecordBatch], kinds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts by language, flushing early if the buffer fills."""
    counts_by_lang: dict[str, NgramCounts] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            lang, (ngrams, counts) = counts_by_lang.popitem()
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )

    for batch in batches:
        texts_by_lang = defaultdict(list)
        for lang, text in iter_rows([batch], "lang", "text"):
            texts_by_lang[lang].append(text)
        for lang, texts in texts_by_lang.items():
            counts_by_lang[lang] = _merge_counts(
                counts_by_lang.get(lang), count_ngrams(" ".join(texts), kinds)
            )
        if sum(len(ngrams) for ngrams, _ in counts_by_lang.values()) > _FLUSH_ENTRIES:
            yield from flush()
    yield from flush()
