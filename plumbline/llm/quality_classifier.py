"""Score quality by kernel ridge regression on document statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the model is
linear and its normal equations can be summed over partitions. The sums are accumulated per fold,
which gives every labelled row an out-of-fold ridge score. Isotonic regression then calibrates those
scores to probabilities. All labelled rows are used, and only fixed-size aggregates are collected
from the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.kernels import (
    DIGIT,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    character_kinds,
    code_points,
    map_column,
    iter_rows,
    sanitize_text,
)
from plumbline.runtime import checkpoint

#: The classifier's input features, in the order returned by :func:`document_statistics`.
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "word_variety",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_FOLDS = 5
_ROWS_PER_TASK = 20_000
_ROWS_PER_CHUNK = 2048

# Minimum feature scale, so a statistic with low training variance does not amplify small changes.
_MIN_SCALE = 0.1

# Ridge scores target 0 and 1. For calibration they are binned on this grid, clipped to its range.
_SCORE_GRID = np.linspace(-0.5, 1.5, 2001)


@dataclass(frozen=True)
class FourierFeatures:
    """An intercept followed by features whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, n: int, seed: int
    ) -> FourierFeatures:
        """Sample ``n`` random features for a kernel with the given bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(centre), n)) / bandwidths[:, None]
        return cls(centre, frequencies, rng.uniform(0, 2 * math.pi, n))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos((statistics - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [np.ones(len(cosines)), cosines * math.sqrt(2 / len(self.phases))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Predict the probability of label 1 from a :func:`document_statistics` column."""

        def score_batch(vectors: pa.Array) -> pa.Array:
            chunks = np.array_split(
                _to_matrix(vectors), len(vectors) // _ROWS_PER_CHUNK + 1
            )
            ridge_scores = np.concatenate(
                [self.features(chunk) @ self.weights for chunk in chunks]
            )
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return map_column(score_batch, statistics, "double")


def document_statistics(text: Column | str) -> Column:
    """Compute the full text's :data:`STATISTICS` as an array. All are 0 for null or blank text."""
    kinds = character_kinds()

    def compute_statistics(texts: pa.Array) -> pa.Array:
        rows = [_compute_text_statistics(text, kinds) for text in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.float64()))

    return map_column(compute_statistics, sanitize_text(text), "array<double>")


def fit_quality_model(
    examples: DataFrame,
    n_features: int = 384,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the ``statistics`` and ``label`` columns, without deduplicating rows.

    ``bandwidth`` is the kernel width in standard deviations. Rows with null statistics or without
    a label in [0, 1] are skipped. If all labels are equal, the model always predicts that label.
    If there are no valid rows, it always predicts 0.5.
    """
    # Assign duplicate texts to the same fold to prevent data leakage during calibration.
    train_df = checkpoint(
        examples.select("statistics", F.col("label").cast("double"))
        .where(F.col("label").between(0, 1))
        .withColumn("fold", F.pmod(F.xxhash64("statistics"), F.lit(_FOLDS)))
    ).where("statistics IS NOT NULL")
    stat_cols = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    n_rows, means, stddevs = train_df.agg(
        F.count("*"),
        F.array(*(F.coalesce(F.avg(col), F.lit(0.0)) for col in stat_cols)),
        F.array(
            *(F.greatest(F.stddev_pop(col), F.lit(_MIN_SCALE)) for col in stat_cols)
        ),
    ).first()
    bandwidths = bandwidth * np.array(stddevs)
    features = FourierFeatures.draw(np.array(means), bandwidths, n_features, seed)
    if not n_rows:
        return QualityModel(
            features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        )

    # Each task emits megabytes of partial sums, so give it enough rows to amortize that cost.
    train_df = train_df.coalesce(math.ceil(n_rows / _ROWS_PER_TASK))
    sums = _normal_equations(train_df, features)
    total = sums.sum(axis=0)
    out_of_fold_weights = np.stack(
        [_ridge_weights(total - fold_sums, ridge) for fold_sums in sums]
    )
    curve = isotonic_curve(*_pooled_scores(train_df, features, out_of_fold_weights))
    return QualityModel(features, _ridge_weights(total, ridge), *curve)


def isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to ``positives / counts`` and return its knots and values.

    Uses the pool adjacent violators algorithm, so ``scores`` must be in ascending order. The curve
    is constant within a pool and linear between pools.
    """
    pools: list[tuple[float, float, float, float]] = []
    for upper, n, n_positive in zip(scores, counts, positives):
        lower = upper
        while pools and pools[-1][3] * n >= n_positive * pools[-1][2]:
            lower, _, prev_n, prev_n_positive = pools.pop()
            n, n_positive = n + prev_n, n_positive + prev_n_positive
        pools.append((lower, upper, n, n_positive))
    curve = {
        knot: n_positive / n for *bounds, n, n_positive in pools for knot in bounds
    }
    return np.array(list(curve)), np.array(list(curve.values()))


def _normal_equations(train_df: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute each fold's augmented matrix ``[Z^T Z | Z^T y]``, merging partition sums in Spark."""
    n_coefs = len(features.phases) + 1
    partial_sums = train_df.mapInArrow(
        partial(_sum_partition, features=features), "equation long, sums binary"
    )
    merged = partial_sums.groupBy("equation").applyInArrow(
        _merge_partial_sums, partial_sums.schema
    )
    equations = [np.frombuffer(sums) for _, sums in sorted(merged.collect())]
    return np.reshape(equations, (n_coefs, _FOLDS, n_coefs + 1)).swapaxes(0, 1)


def _sum_partition(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[pa.RecordBatch]:
    n_coefs = len(features.phases) + 1
    sums = np.zeros((n_coefs, _FOLDS, n_coefs + 1))
    for fold, design, labels in _design_matrices_by_fold(batches, features):
        sums[:, fold, :-1] += design.T @ design
        sums[:, fold, -1] += labels @ design
    yield pa.record_batch(
        {"equation": np.arange(n_coefs), "sums": [row.tobytes() for row in sums]}
    )


def _merge_partial_sums(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(np.frombuffer(sums) for (sums,) in iter_rows(batches, "sums"))
    yield pa.record_batch({"equation": [key[0].as_py()], "sums": [total.tobytes()]})


def _ridge_weights(sums: np.ndarray, ridge: float) -> np.ndarray:
    """Solve for ridge weights. A tiny intercept penalty keeps the system solvable with no rows."""
    penalties = np.full(len(sums), ridge)
    penalties[0] *= 1e-6
    return np.linalg.solve(sums[:, :-1] + np.diag(penalties), sums[:, -1])


def _pooled_scores(
    train_df: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> np.ndarray:
    """Bin the out-of-fold scores and return each bin's score, row count and label sum."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, design, labels in _design_matrices_by_fold(batches, features):
            bin_indices = _SCORE_GRID[:-1].searchsorted(design @ weights[fold])
            yield pa.record_batch({"score": _SCORE_GRID[bin_indices], "label": labels})

    scored = train_df.mapInArrow(score_partition, "score double, label double")
    return np.array(
        sorted(scored.groupBy("score").agg(F.count("*"), F.sum("label")).collect())
    ).T


def _design_matrices_by_fold(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        statistics = _to_matrix(batch["statistics"])
        folds = batch["fold"].to_numpy()
        labels = batch["label"].to_numpy()
        for fold in np.unique(folds):
            yield fold, features(statistics[folds == fold]), labels[folds == fold]


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), len(STATISTICS))


def _compute_text_statistics(text: str, kinds: np.ndarray) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    kind_counts = np.bincount(kinds.take(code_points(text)), minlength=SYMBOL + 1)
    n_words = len(words)
    n_visible = len(text) - kind_counts[SPACE]

    # Use the index of a word's first occurrence as its id, so distinct words never collide.
    vocab: dict[str, int] = {}
    word_ids = np.fromiter(
        map(vocab.setdefault, words, range(n_words)), np.int64, n_words
    )
    trigrams = np.sort(
        (word_ids[:-2] * n_words + word_ids[1:-1]) * n_words + word_ids[2:]
    )
    char_counts = kind_counts[[UPPER, DIGIT, PUNCTUATION, SYMBOL]]
    return [
        math.log1p(n_words),
        math.log(n_visible / n_words),
        math.log(n_words / len(lines)),
        *(char_counts / n_visible).tolist(),
        math.log1p(len(vocab)) / math.log1p(n_words),
        np.count_nonzero(word_ids[1:] == word_ids[:-1]) / n_words,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
        1 - len(set(lines)) / len(lines),
    ]
