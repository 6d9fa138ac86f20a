"""Tests for the quality classifier's feature counts, solver and held-out accuracy. Low-quality texts are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from starcast.llm import queries
from starcast.llm.calibration import fit_sigmoid, sigmoid
from starcast.llm.quality_classifier import (
    ClassifierSettings,
    QualityClassifier,
    class_counts,
    dual_coordinate_descent,
    extract_ngram_features,
    log_count_ratios,
)
from starcast.runtime import literal_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df, prose

LOW_QUALITY_EXAMPLES = [(prose(60, seed).replace(" ", "$$$ "), 0) for seed in range(30)]
EXAMPLES = [(prose(60, seed), 1) for seed in range(80)] + LOW_QUALITY_EXAMPLES


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [*EXAMPLES, (None, 0), ("unlabelled", None), ("odd label", 7)]
    return literal_table(spark, rows, "text string, quality int")


def test_class_counts_include_every_row(spark):
    settings = ClassifierSettings(bucket_bits=10)
    expected = np.zeros((2, 1024))
    for text, label in EXAMPLES:
        expected[label, extract_ngram_features(text.encode(), settings)[0]] += 1
    df = literal_table(
        spark,
        [(text.encode(), bool(label)) for text, label in EXAMPLES],
        "text binary, good boolean",
    )
    assert (class_counts(df, settings) == expected).all()


def test_log_count_ratios_are_normalized_and_zero_for_unseen_features():
    ratios = log_count_ratios(
        np.array([[0, 100, 10_000], [0, 900, 10_000]]),
        np.array([[10**6], [9 * 10**6]]),
        1,
    )
    assert ratios == pytest.approx([0, 0, np.log(1 / 9)], abs=1e-3)


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(1)
    settings = ClassifierSettings(bucket_bits=2, max_epochs=5000, tolerance=1e-9)
    points = rng.normal(size=(60, 4))
    labels = np.sign(points @ [1, -2, 0, 0.5] + 0.5 + rng.normal(size=60))
    solution = np.append(
        *dual_coordinate_descent(
            [(np.arange(4), point) for point in points], labels, settings
        )
    )

    def objective(coef):
        return (
            coef @ coef / 2
            + settings.cost
            * np.maximum(1 - labels * (points @ coef[:4] + coef[4]), 0).sum()
        )

    assert all(
        objective(solution) <= objective(solution + step) + 1e-6
        for step in rng.normal(0, 0.01, (500, 5))
    )


def test_calibration_recovers_true_sigmoid_parameters():
    rng = np.random.default_rng(2)
    margins = rng.normal(size=20_000)
    assert fit_sigmoid(
        margins, rng.random(20_000) < sigmoid(2 * margins - 1)
    ) == pytest.approx((2, -1), abs=0.1)


def test_handles_edge_case_rows(spark, labelled):
    classifier = QualityClassifier.fit(labelled)
    rows = classifier.score(
        make_docs_df(
            spark, [*EDGE_CASE_ROWS, (99, prose(40, 777).replace(" ", "$$$ "))]
        )
    ).collect()
    assert Counter(row[:2] for row in rows[:-1]) == Counter(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert rows[0].score == rows[1].score and rows[-1].score < 0.3 < rows[10].score
    assert classifier.score(make_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("kept", "side"), [("false", 0), ("quality = 1", 1), ("quality = 0", -1)]
)
def test_fit_with_zero_or_one_class(labelled, kept, side):
    assert (
        np.sign(
            QualityClassifier.fit(labelled.where(kept)).margin(prose(60, 500).encode())
        )
        == side
    )


def test_held_out_accuracy_without_label_leakage(spark, medium, tmp_path):
    labels_df = spark.read.parquet(f"{medium}/labels.parquet")
    scores_df = queries.quality_scores(spark, medium)
    held_out = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9

    (tmp_path / "documents.parquet").symlink_to(f"{medium}/documents.parquet")
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)), scores_df, tolerance=0
    )
