"""Tests for scoring with an external model file. The models used here are synthetic."""

from __future__ import annotations

import json
import math

import pytest
from starcast.plans import features, model
from starcast.runtime import literal_table
from starcast.sources.tables import Table

# Predicts -1 if feature 0 is below 0.1 or missing; otherwise 1 if feature 1 is below 2, else 4.
TWO_SPLITS = {
    "left_children": [1, -1, 3, -1, -1],
    "right_children": [2, -1, 4, -1, -1],
    "split_indices": [0, 0, 1, 0, 0],
    "split_conditions": [0.1, -1.0, 2.0, 1.0, 4.0],
    "default_left": [1, 0, 0, 0, 0],
}
ONE_LEAF = {
    "left_children": [-1],
    "right_children": [-1],
    "split_indices": [0],
    "split_conditions": [0.25],
    "default_left": [0],
}


def model_file(folder, trees=(TWO_SPLITS, ONE_LEAF), n_features=2, **overrides):
    learner = {
        "learner_model_param": {
            "base_score": "[1.5E0]",
            "num_feature": str(n_features),
        },
        "objective": {"name": "reg:squarederror"},
        "gradient_booster": {"name": "gbtree", "model": {"trees": trees}},
    }
    path = folder / "model.json"
    path.write_text(json.dumps({"learner": learner | overrides}))
    return str(path)


def test_new_requests_use_encoders_from_exported_training_matrix(
    spark, small, messy, tmp_path
):
    features.training_matrix(spark, small, str(tmp_path))
    feature_names = [
        name
        for _, name in sorted(
            Table(spark, f"{tmp_path}/feature_names").read().collect()
        )
    ]
    cf_pred_tree = TWO_SPLITS | {
        "split_indices": [len(feature_names) - 1] * 5,
        "split_conditions": [3, -1, 4, 1, 4],
    }
    model_path = model_file(
        tmp_path, [cf_pred_tree], len(feature_names), feature_names=feature_names
    )
    rows = model.score_with_external_model(
        spark, messy, str(tmp_path), model_path
    ).collect()
    assert {(min(max(int(row.cf_pred), 2), 4), row.stars) for row in rows} == {
        (2, 1.0),
        (3, 2.5),
        (4, 5.0),
    }
