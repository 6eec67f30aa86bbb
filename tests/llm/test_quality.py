"""Tests for the quality classifier, including evaluation on held-out labels."""

from __future__ import annotations

from statistics import fmean

import numpy as np
import pytest

from tallyhouse.llm import quality
from tallyhouse.llm.queries import read_table
from tallyhouse.session import create_local_df
from tests.llm.corpus import documents, generate_text, collect_sorted_rows


@pytest.mark.parametrize("size, least", [("sf0.01", 0.97), ("sf0.1", 0.98)])
def test_held_out_predictions_are_accurate_and_calibrated(
    spark, data_root, size, least
):
    docs, labels_df = (
        read_table(spark, f"{data_root}/{size}", name)
        for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(docs, labels_df.filter("doc_id % 3 > 0"))
    rows = (
        quality.assess_quality(docs, model)
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert fmean((row.probability >= 0.5) == row.quality for row in rows) >= least
    assert fmean((row.probability - row.quality) ** 2 for row in rows) < 0.025
    assert fmean(row.probability - row.quality for row in rows) == pytest.approx(
        0, abs=0.025
    )


def test_model_is_unaffected_by_partitioning_duplicates_and_invalid_labels(spark):
    docs = documents(
        spark,
        [generate_text(n, 40).replace(" ", " | " if n % 2 else " ") for n in range(41)],
    )
    labels = [(n, 1 - n % 2) for n in range(40)]
    noisy_labels = [
        *labels[:5],
        (40, 0),
        (40, 1),
        (None, 1),
        (3, None),
        (4, 7),
        (99, 1),
    ]
    baseline_model, noisy_model = (
        quality.fit_quality_model(
            train_df,
            create_local_df(spark, label_rows, "doc_id long, quality int"),
            max_rows=30,
        )
        for train_df, label_rows in (
            (docs, labels),
            (docs.union(docs).repartition(3), noisy_labels + labels),
        )
    )
    assert (
        np.array_equal(baseline_model.weights, noisy_model.weights)
        and baseline_model.slope == noisy_model.slope
    )
    clean_prob, junk_prob = baseline_model.probabilities(
        [generate_text(50, 40), generate_text(51, 40).replace(" ", " | ")]
    )
    assert junk_prob < 0.3 < 0.7 < clean_prob


def test_id_with_many_texts_counts_as_one_training_example(spark):
    docs = documents(
        spark,
        [generate_text(n, 40).replace(" ", " | " if n % 2 else " ") for n in range(20)],
    )
    labels_df = create_local_df(
        spark, [(n, 1 - n % 2) for n in range(20)], "doc_id long, quality int"
    )
    hot_key_docs = create_local_df(
        spark,
        [(0, f"{generate_text(0, 40)} {n}") for n in range(500)],
        "doc_id long, text string",
    )
    baseline_model, skewed_model = (
        quality.fit_quality_model(train_df, labels_df, max_rows=20)
        for train_df in (docs, docs.union(hot_key_docs))
    )
    assert np.array_equal(baseline_model.weights, skewed_model.weights)


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_repeated: int, n_unique: int) -> str:
        words = [f"w{n}" for n in range(n_repeated + n_unique)]
        return " ".join(words + words[:n_repeated])

    neutral_model = quality.QualityModel(
        np.zeros(1 << quality.FEATURE_BITS, np.float32)
    )
    result_df = quality.assess_quality(
        documents(
            spark,
            [make_text(0, 19), make_text(0, 20), make_text(15, 70), make_text(15, 69)],
        ),
        neutral_model,
    )
    expected = [
        (0, 19, 0, False),
        (1, 20, 0, True),
        (2, 100, 30, True),
        (3, 99, 30, False),
    ]
    assert (
        collect_sorted_rows(
            result_df.select("doc_id", "n_words", "n_repeat_words", "kept")
        )
        == expected
    )
