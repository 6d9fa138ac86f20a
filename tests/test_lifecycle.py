"""Tests for scoring, explaining and refreshing with an external model, drift monitoring and retrained model promotion."""

from __future__ import annotations

import json
import math
from collections import Counter

import numpy as np
import pytest

from starcast.operators import features as layout
from starcast.plans import features, model
from starcast.plans.workspace import Workspace
from starcast.sources.tables import Table
from tests import folders


@pytest.fixture(scope="module")
def work_dir(spark, messy, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("work"))
    features.fit_encoders(spark, messy, path)
    return path


@pytest.fixture(scope="module")
def scoring_rows(spark, messy, work_dir):
    features.scoring_matrix(spark, messy, work_dir)
    return Table(spark, f"{work_dir}/scoring_matrix").read().collect()


def traverse_trees(trees, feature_values):
    """Traverse each tree and return the score, per-feature contributions and total contribution of missing values."""
    score = 0.0
    contributions = Counter()
    missing_contribution = 0.0
    for tree in trees:
        node = tree["nodes"][0]
        while name := node["feature"]:
            value = feature_values.get(name, math.nan)
            branch = (
                "missing"
                if math.isnan(value)
                else "yes" if round(value, 9) < round(node["threshold"], 9) else "no"
            )
            child = tree["nodes"][node[f"{branch}_node"]]
            contributions[name] += child["value"] - node["value"]
            missing_contribution += (child["value"] - node["value"]) * (
                branch == "missing" and name in feature_values
            )
            node = child
        score += node["value"]
    return score, contributions, missing_contribution


def test_scores_and_explanations_match_tree_traversal(
    spark, messy, work_dir, scoring_rows, tmp_path
):
    feature_names = model.load_saved_encoders(
        Workspace(spark, messy, work_dir)
    ).feature_names()
    trees = folders.read_rows(messy, "model_trees")
    model_path = tmp_path / "trees.jsonl"
    model_path.write_text("\n".join(map(json.dumps, trees)))
    scores = {
        row.line_no: row
        for row in model.score_with_external_model(
            spark, messy, work_dir, model_path
        ).collect()
    }
    explanations = {
        row[:2]: row
        for row in model.explain_predictions(spark, messy, work_dir).collect()
    }
    assert len(scores) == len(scoring_rows) and set(explanations) == {
        row[1:3] for row in scoring_rows
    }
    for row in scoring_rows:
        score, contributions, missing_contribution = traverse_trees(
            trees, dict(zip(feature_names, row.features))
        )
        assert scores[row.line_no][-2:] == pytest.approx((score, np.clip(score, 1, 5)))
        bias = score - sum(contributions.values())
        user_total = sum(contributions[name] for name in layout.USER_FEATURES)
        expected = (
            score,
            bias,
            user_total,
            score - bias - user_total - contributions["cf_pred"],
            contributions["cf_pred"],
            missing_contribution,
        )
        top_features = sorted(
            contributions, key=lambda name: (-round(abs(contributions[name]), 9), name)
        )[:3]
        assert explanations[row[1:3]][2:8] == pytest.approx(expected, abs=1e-9)
        assert explanations[row[1:3]][8:] == (
            top_features,
            pytest.approx(contributions[top_features[0]]),
        )


def test_model_without_trees_has_zero_contributions(spark, unrated, tmp_path):
    features.fit_encoders(spark, unrated, str(tmp_path))
    rows = model.explain_predictions(spark, unrated, str(tmp_path)).collect()
    assert [row[2:] for row in rows] == [(0, 0, 0, 0, 0, 0, [], None)] * 2
