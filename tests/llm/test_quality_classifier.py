"""Tests that each classifier step matches its reference formula and that the model generalises."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumbline.llm import jobs, quality_classifier
from plumbline.llm.quality_classifier import (
    STATISTICS,
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    isotonic_curve,
)
from plumbline.runtime import create_local_dataframe
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents
from tests.support import brute_force


def test_statistics_match_hand_computed_values(spark):
    texts = ["Go go go, 12#\nGo go go, 12#\n\nno no", None, " \u00a0"]
    stats_df = (
        documents(spark, texts).orderBy("doc_id").select(document_statistics("text"))
    )
    (text_stats,), (null_stats,), (blank_stats,) = stats_df.collect()
    size_stats = [np.log(11), np.log(24 / 10), np.log(10 / 3)]
    repetition_stats = [np.log(6) / np.log(11), 1 / 10, 2 / 10, 1 / 3]
    assert text_stats == pytest.approx(
        [*size_stats, 2 / 24, 4 / 24, 2 / 24, 2 / 24, *repetition_stats]
    )
    assert null_stats == blank_stats == [0] * len(STATISTICS)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(np.ones(3), bandwidths, 20_000, seed=1)(points)[
        :, 1:
    ]
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)).filter(any), min_size=1)
)
def test_isotonic_curve_matches_min_max_formula(label_counts):
    positives = np.array(label_counts)[:, 0]
    counts = np.sum(label_counts, axis=1)
    n = len(label_counts)
    expected = [
        max(
            min(
                positives[start:end].sum() / counts[start:end].sum()
                for end in range(i + 1, n + 1)
            )
            for start in range(i + 1)
        )
        for i in range(n)
    ]
    curve = isotonic_curve(np.arange(n), counts, positives)
    assert np.interp(np.arange(n), *curve) == pytest.approx(expected)


def test_fit_matches_ridge_solution_and_is_calibrated_on_noisy_radial_data(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "_ROWS_PER_TASK", 1000)
    rng = np.random.default_rng(0)
    points = np.pad(rng.normal(size=(8000, 2)), ((0, 0), (0, len(STATISTICS) - 2)))
    probabilities = 0.1 + 0.8 * np.exp(-(points**2).sum(axis=1) / 2)
    labels = (rng.random(8000) < probabilities).astype(float)
    schema = "at int, statistics array<double>, label double, chance double"
    labelled_df = create_local_dataframe(
        spark, zip(range(8000), points, labels, probabilities), schema
    )

    model = fit_quality_model(labelled_df.where("at < 6000"), n_features=100, ridge=0.5)
    design_matrix = model.features(points[:6000])
    augmented_matrix = np.vstack([design_matrix, np.sqrt(0.5) * np.eye(101)[1:]])
    expected = np.linalg.lstsq(augmented_matrix, np.pad(labels[:6000], (0, 100)))[0]
    assert model.weights == pytest.approx(expected, abs=1e-4)

    mean_abs_error = F.avg(F.abs(model.score(F.col("statistics")) - F.col("chance")))
    assert labelled_df.where("at >= 6000").agg(mean_abs_error).first()[0] < 0.04


@pytest.mark.parametrize(("label", "score"), [("NULL", 0.5), ("0", 0.0), ("1", 1.0)])
def test_scores_are_constant_with_fewer_than_two_classes(odd_docs, label, score):
    labelled_df = odd_docs.withColumns(
        {"statistics": document_statistics("text"), "label": F.expr(label)}
    )
    scored_df = labelled_df.select(
        fit_quality_model(labelled_df, 16).score(F.col("statistics"))
    )
    assert [row[0] for row in scored_df.collect()] == [score] * len(EDGE_CASE_DOCUMENTS)


def test_predicts_held_out_labels_without_leakage(spark, given_dir, tmp_path):
    data_dir = os.path.join(os.path.dirname(given_dir), "sf0.01")
    labels = brute_force.read(data_dir, "labels")
    is_held_out = labels["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    flipped_labels = labels.assign(quality=labels["quality"] ^ is_held_out.astype(int))
    flipped_labels.to_parquet(tmp_path / "labels.parquet")
    brute_force.read(data_dir, "documents").to_parquet(tmp_path / "documents.parquet")

    scores, flipped_label_scores = (
        jobs.quality_classifier(spark, input_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
        for input_dir in (data_dir, str(tmp_path))
    )
    assert list(flipped_label_scores["score"]) == pytest.approx(
        list(scores["score"]), abs=1e-6
    )
    assert scores["score"].between(0, 1).all()
    assert (scores["predicted"] == (scores["score"] >= 0.3)).all()

    held_out = labels[is_held_out].join(scores, on="doc_id")
    assert held_out["held_out"].all()
    recalls = (
        (held_out["predicted"] == held_out["quality"])
        .groupby(held_out["quality"])
        .mean()
    )
    assert len(recalls) == 2 and recalls.min() >= 0.9
