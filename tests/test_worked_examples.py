"""Hand-calculated test cases for tie-breaking, regularization and folds. All ratings are synthetic."""

from __future__ import annotations

import math

import pytest

from starcast.plans import estimates, similarity
from tests import folders


def write_input_tables(folder, ratings, requests=(), **extra_tables):
    tables = {"ratings": ratings, "score_requests": requests}
    numbered_tables = {
        name: [(line_number, *row) for line_number, row in enumerate(rows)]
        for name, rows in tables.items()
    }
    return folders.write_tables(folder, **numbered_tables, **extra_tables)


def make_correlated_ratings(businesses, users="abcd", stars="5511"):
    """Build ratings that, by default, give every business a mean of 3 and a pairwise similarity of 1."""
    return [
        (user, business, rating)
        for user, rating in zip(users, stars)
        for business in businesses
    ]


def test_biases_are_regularized_by_five_and_business_bias_is_fitted_first(
    spark, tmp_path
):
    """Check the fitted biases against their closed-form values.

    Fifty users give fifty businesses 5 stars, and a disjoint 50 x 50 block has 1 star, so every residual is 2 or -2.
    With shrinkage s = 50 / 55, each iteration updates the business bias b = s * (2 - u), then the user bias
    u = s * (2 - b). Starting from u = 0, ten iterations give u = 2s / (1 + s) * (1 - s ** 20) and
    b = 2s / (1 + s) * (1 + s ** 19).
    """
    ratings = [
        (f"{stars} {i // 50}", f"{stars} {i % 50}", stars)
        for stars in "51"
        for i in range(2500)
    ]
    data = write_input_tables(
        tmp_path,
        ratings,
        [("5 0", "5 0", None), ("5 0", "1 0", None), ("new", "1 0", None)],
    )
    shrinkage = 50 / 55
    converged_bias = 2 * shrinkage / (1 + shrinkage)
    user_bias = converged_bias * (1 - shrinkage**20)
    business_bias = converged_bias * (1 + shrinkage**19)
    assert [
        row[3:]
        for row in sorted(estimates.bias_baseline_predict(spark, data).collect())
    ] == [
        pytest.approx((user_bias, business_bias, 3 + user_bias + business_bias)),
        pytest.approx((user_bias, -business_bias, 3 + user_bias - business_bias)),
        pytest.approx((0, -business_bias, 3 - business_bias)),
    ]


@pytest.fixture
def recommending(tmp_path):
    """Write input tables with three clusters of similar businesses.

    Ann gave 3 stars to one business in the first cluster and two in the second, so the remaining businesses in
    those clusters tie at a score of 3, with one and two rated neighbors respectively. Her 4-star rating in the
    third cluster ranks its candidate above both groups.
    """
    ratings = make_correlated_ratings(
        ["A", *(f"A{i}" for i in range(9))]
    ) + make_correlated_ratings(["Y", "Y1", "Y2", "y", "Z"], "efgh")
    ratings += make_correlated_ratings(["top", "zenith"], "ijkl")
    ratings += [("ann", business, "3") for business in ("A", "Y1", "Y2")] + [
        ("ann", "top", "4")
    ]
    holdout_ratings = [
        ("ann", "zenith", "3"),
        ("ann", "A0", "4"),
        ("ann", "A1", "5"),
        ("ann", "A8", "5"),
        ("ann", "A", "5"),
    ]
    holdout_ratings += [("new", "A", "5")]
    events = [
        (i, *rating, folders.NOON, folders.NOON)
        for i, rating in enumerate(holdout_ratings)
    ]
    return write_input_tables(tmp_path, ratings, rating_events=events)


def test_recommendations_are_ranked_by_score_then_neighbor_count_then_id(
    spark, recommending
):
    rows = sorted(similarity.recommend_businesses(spark, recommending).collect())
    expected = [
        ("zenith", 1, 4),
        ("Y", 2, 3),
        ("Z", 2, 3),
        ("y", 2, 3),
        *((f"A{i}", 1, 3) for i in range(6)),
    ]
    assert rows == [
        ("ann", rank, *row[:2], pytest.approx(row[2]))
        for rank, row in enumerate(expected, start=1)
    ]


def test_hit_rate_counts_new_high_ratings_in_top_k(spark, recommending):
    """Ann gives high ratings to her fifth and sixth recommendations and to one new business outside her top 10.

    The other user has no recommendations.
    """
    rows = sorted(similarity.recommendation_hit_rate(spark, recommending).collect())
    assert rows == [
        (1, 2, 4, 0, 0.0, 0.0),
        (5, 2, 4, 1, 0.5, 0.25),
        (10, 2, 4, 2, 0.5, 0.5),
    ]
