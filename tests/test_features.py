"""Tests for feature tables and matrices, comparing plain columns with SQL and PCA components with NumPy."""

from __future__ import annotations

import json

import numpy as np
import pytest

from starcast.operators import features as layout
from starcast.plans import estimates_sql, features, features_sql
from starcast.sources.schemas import COMPLIMENTS
from starcast.sources.tables import Table
from tests import brute_force, folders
from tests.comparing import assert_same_rows, run_sql

BLOCKS = {
    "compliment": (features.compliment_pca, layout.COMPLIMENT_COMPONENTS),
    "city": (features.city_pca, layout.CITY_COMPONENTS),
    "category": (features.category_pca, layout.CATEGORY_COMPONENTS),
}


@pytest.fixture(scope="module")
def dense_inputs(messy):
    user_rows = run_sql(
        f"{features_sql.REFERENCED_USERS} ORDER BY user_id", messy
    ).to_pylist()
    business_rows = run_sql(
        f"{features_sql.REFERENCED_BUSINESSES} ORDER BY business_id", messy
    ).to_pylist()
    categories = [
        set(row["categories"].split(", ")) if row["categories"] else set()
        for row in business_rows
    ]
    return {
        "compliment": np.array(
            [[row[name] or 0 for name in COMPLIMENTS] for row in user_rows], dtype=float
        ),
        "city": brute_force.indicators(
            [{row["city"]} - {None} for row in business_rows]
        ),
        "category": brute_force.indicators(categories),
    }


@pytest.fixture(scope="module")
def users(spark, messy):
    return features.user_feature_table(spark, messy)


@pytest.fixture(scope="module")
def businesses(spark, messy):
    return features.business_feature_table(spark, messy)


def assert_has_columns(df, expected):
    assert_same_rows(df.select(expected.column_names), expected)


@pytest.mark.parametrize("block", BLOCKS)
def test_pca_scores_match_numpy_and_appear_in_feature_table(
    spark, messy, dense_inputs, users, businesses, block
):
    job, components = BLOCKS[block]
    result_df = job(spark, messy)
    scores = np.array(
        result_df.orderBy(result_df.columns[0]).select(components).collect()
    )
    brute_force.assert_principal(scores, dense_inputs[block])
    assert_has_columns(
        users if block == "compliment" else businesses, result_df.drop("city").toArrow()
    )


def test_explained_variance(spark, messy, dense_inputs):
    report = sorted(features.pca_explained_variance(spark, messy).collect())
    for block, (_, components) in BLOCKS.items():
        inputs = dense_inputs[block]
        variances, _ = brute_force.principal_components(inputs, len(components))
        ratios = variances / inputs.var(axis=0, ddof=1).sum()
        expected = [
            range(len(ratios)),
            [inputs.shape[1]] * len(ratios),
            variances,
            ratios,
            ratios.cumsum(),
        ]
        np.testing.assert_allclose(
            [row[1:] for row in report if row.block == block], np.transpose(expected)
        )


def test_plain_features_match_reference_sql(messy, users, businesses):
    assert_has_columns(
        users,
        run_sql(features_sql.plain_user_features(features_sql.REFERENCED_USERS), messy),
    )
    assert_has_columns(
        businesses,
        run_sql(
            features_sql.plain_business_features(features_sql.REFERENCED_BUSINESSES),
            messy,
        ),
    )
    assert_has_columns(
        businesses, run_sql(features_sql.STATE_INDICATORS, messy).drop_columns("state")
    )


@pytest.mark.parametrize(
    ("job", "estimates"),
    [
        pytest.param(
            features.training_matrix,
            estimates_sql.LEAVE_ONE_OUT_ESTIMATES,
            id="training",
        ),
        pytest.param(
            features.scoring_matrix, estimates_sql.REQUEST_ESTIMATES, id="scoring"
        ),
    ],
)
def test_matrices_join_user_and_business_features_to_estimates(
    spark, messy, users, businesses, tmp_path, job, estimates
):
    matrix_df = job(spark, messy, str(tmp_path))
    pairs_df = spark.createDataFrame(run_sql(estimates, messy))
    expected_df = pairs_df.join(users, "user_id", "left").join(
        businesses, "business_id", "left"
    )
    assert_same_rows(matrix_df, expected_df.select(matrix_df.columns))

    n_flags = len(businesses.first().state_flags)
    for row in Table(spark, f"{tmp_path}/{job.__name__}").read().collect():
        values = row.asDict() | {"state_flags": row.state_flags or [None] * n_flags}
        expected_features = np.hstack(
            [np.array(values[name], dtype=float) for name in layout.FEATURE_COLUMNS]
        )
        assert len(expected_features) == 45 + n_flags
        np.testing.assert_array_equal(row.features, expected_features)


def test_state_one_hot_encoding_supports_high_cardinality(spark, tmp_path):
    names = [f"place {number:05}" for number in range(10_002)]
    data_dir = folders.write_tables(
        tmp_path / "data",
        ratings=[(1, "ann", names[7], "4"), (2, "ann", "unknown", "2")],
        score_requests=[
            (line_no, "ann", name, None) for line_no, name in enumerate(names)
        ],
        business_profiles=[{"business_id": name, "state": name} for name in names],
    )
    features.training_matrix(spark, data_dir, str(tmp_path))
    known_row, unknown_row = (
        Table(spark, f"{tmp_path}/training_matrix")
        .read()
        .orderBy("business_id")
        .collect()
    )
    assert len(known_row.features) == len(unknown_row.features) == 44 + len(names)
    assert (
        np.flatnonzero(known_row.state_flags).tolist() == [7]
        and unknown_row.state_flags is None
    )
