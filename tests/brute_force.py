"""Brute-force Python reference implementations for verifying the distributed operators."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from starcast.operators.neighbors import VoteRule

Ratings = dict[tuple[str, str], int]


def similarity(
    ratings: Ratings, business_a: str, business_b: str, held_out_user: str | None = None
) -> tuple[int, float]:
    """The number of shared raters and the cosine of their centred ratings."""
    centred = []
    for business in (business_a, business_b):
        stars_by_user = {
            user: stars
            for (user, business_id), stars in ratings.items()
            if business_id == business
        }
        mean = Fraction(sum(stars_by_user.values()), len(stars_by_user))
        centred.append(
            {
                user: stars - mean
                for user, stars in stars_by_user.items()
                if user != held_out_user
            }
        )
    x, y = centred
    co_raters = x.keys() & y.keys()
    norm_product = math.sqrt(
        sum(x[user] ** 2 for user in co_raters)
        * sum(y[user] ** 2 for user in co_raters)
    )
    return len(co_raters), (
        sum(x[user] * y[user] for user in co_raters) / norm_product
        if norm_product
        else 0.0
    )


def estimate(
    ratings: Ratings, user: str, business: str, rule: VoteRule, hold_out: bool = False
) -> tuple[str, float]:
    """Return the branch taken and the estimate for a user-business pair, optionally holding out its own rating."""
    train_ratings = {
        pair: stars
        for pair, stars in ratings.items()
        if not (hold_out and pair == (user, business))
    }
    history = {
        business_id: stars
        for (user_id, business_id), stars in train_ratings.items()
        if user_id == user
    }
    business_stars = [
        stars
        for (_, business_id), stars in train_ratings.items()
        if business_id == business
    ]
    if not business_stars:
        return (
            ("cold_item", np.mean(list(history.values())))
            if history
            else ("default", rule.default)
        )
    if not history:
        return "cold_user", np.mean(business_stars)
    similarities = {
        other: similarity(ratings, business, other, user if hold_out else None)
        for other in history
    }
    weights = {
        other: sim * (0.1 if sim < 0 else 1.1)
        for other, (n, sim) in similarities.items()
        if n >= rule.min_common
    }
    if len(weights) < rule.k:
        return "few_neighbors" if weights else "no_neighbors", np.mean(business_stars)
    direction = 1 if rule.lowest else -1
    neighbors = sorted(
        weights, key=lambda other: (direction * round(weights[other], 9), other)
    )[: rule.k]
    weighted_sum = sum(weights[other] * history[other] for other in neighbors)
    if round(weighted_sum, 9) <= rule.gate:
        return "gated", np.mean(business_stars)
    return "weighted", weighted_sum / sum(abs(weights[other]) for other in neighbors)


def principal_components(features: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the variances and scores of the first ``k`` principal components using SVD."""
    centred = features - features.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    scores = np.zeros((len(features), k))
    for i, axis in enumerate(axes[:k][singular_values[:k] > 1e-7]):
        scores[:, i] = centred @ axis * np.sign(axis[np.abs(axis).round(9).argmax()])
    return scores.var(axis=0, ddof=1), scores


def indicators(sets: list[set[str]]) -> np.ndarray:
    """Multi-hot encode the sets, with one column per distinct value in byte order."""
    vocabulary = sorted(set().union(*sets))
    return np.array(
        [[value in members for value in vocabulary] for members in sets], dtype=float
    )


def assert_principal(scores: np.ndarray, features: np.ndarray) -> None:
    """Assert that the scores are projections onto leading eigenvectors, allowing any basis for tied eigenvalues."""
    variances, _ = principal_components(features, scores.shape[1])
    centred = features - features.mean(axis=0)
    np.testing.assert_allclose(scores.mean(axis=0), 0, atol=1e-8)
    np.testing.assert_allclose(np.cov(scores.T), np.diag(variances), atol=1e-8)
    np.testing.assert_allclose(
        centred @ (centred.T @ scores) / (len(features) - 1),
        scores * variances,
        atol=1e-7,
    )
