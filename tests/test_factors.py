"""Tests that latent factors do not depend on how ratings are partitioned across tasks."""

from __future__ import annotations

import numpy as np

from starcast.operators import factors
from starcast.operators.matrix import RatingMatrix
from starcast.runtime import materialize
from tests.comparing import shuffled_columns
from tests.test_neighbors import make_ratings_df, make_skewed_ratings


def test_small_groups_are_solved_locally_and_large_groups_use_partial_aggregation(
    cluster_like, monkeypatch
):
    matrix = RatingMatrix.of(make_ratings_df(cluster_like, make_skewed_ratings()))
    shuffles_by_step = []
    fitted_factors = []

    def materialize_spy(df):
        shuffles_by_step.append(shuffled_columns(df))
        return materialize(df)

    monkeypatch.setattr(factors, "materialize", materialize_spy)
    for max_group_size in (0, 10):
        monkeypatch.setattr(factors, "LARGEST_GROUP", max_group_size)
        rows = factors.FactorModel.fit(
            matrix, rank=2, iterations=1
        ).businesses.collect()
        fitted_factors.append(
            [[row.business_offset, *row.business_factors] for row in sorted(rows)]
        )
    assert len(fitted_factors[0]) == matrix.n_businesses
    np.testing.assert_allclose(*fitted_factors, atol=1e-12)
    for step_shuffles in shuffles_by_step:
        assert sum("sum" in columns for columns in step_shuffles) == 1
        assert any({"stars", "weights"} <= set(columns) for columns in step_shuffles)
