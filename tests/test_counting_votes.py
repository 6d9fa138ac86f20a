"""Tests that predictions without a branch label search weak links only for targets whose vote can affect the result."""

from __future__ import annotations

import random
from itertools import product

import pytest

from starcast.operators import candidates, neighbors
from starcast.operators.neighbors import NeighborModel
from starcast.operators.voting import CONSERVATIVE_RULE, VoteRule
from tests import brute_force
from tests.comparing import shuffled_columns
from tests.test_neighbors import (
    EXAMPLE_RATINGS,
    LENIENT_RULE,
    make_ratings_df,
    create_pairs_df,
)


def assert_predictions(predictions_df, ratings, pairs, rule):
    expected = [
        (*pair, pytest.approx(brute_force.estimate(ratings, *pair, rule, False)[1]))
        for pair in sorted(pairs)
    ]
    assert sorted(predictions_df.collect()) == expected


def test_weak_link_gates_vote_that_passes_on_strong_links(spark, monkeypatch):
    ratings = EXAMPLE_RATINGS | {
        ("w", business): 5 for business in ("N1", "N2", "N3", "N4", "N5", "V")
    }
    pairs = [
        ("x", "T"),
        ("x", "T"),
        ("w", "T"),
        ("b", "T"),
        ("new", "T"),
        ("x", "NEW"),
        ("new", "NEW"),
    ]
    search_calls = []

    def rated_links_spy(targets, n_candidates, matrix, links, n_links):
        search_calls.append((targets.count(), links.filter("weight < 0.5").count() > 0))
        return candidates.rated_links(targets, n_candidates, matrix, links, n_links)

    monkeypatch.setattr(neighbors, "rated_links", rated_links_spy)
    predictions_df = NeighborModel.fit(make_ratings_df(spark, ratings)).predict(
        create_pairs_df(spark, pairs)
    )
    assert [
        brute_force.estimate(ratings, user, "T", CONSERVATIVE_RULE, False)[0]
        for user in "xw"
    ] == ["weighted", "gated"]
    assert search_calls == [(3, False), (2, True)] and not shuffled_columns(
        predictions_df
    )
    assert_predictions(predictions_df, ratings, pairs, CONSERVATIVE_RULE)


@pytest.mark.parametrize(
    "rule",
    [VoteRule(k=2, gate=7.0), VoteRule(k=2, lowest=False, gate=8.0), LENIENT_RULE],
)
def test_predictions_match_brute_force_without_broadcast(cluster_like, rule):
    rng = random.Random(3)
    pairs = list(product(map(str, range(30)), "abcdefgh"))
    star_choices_by_user = {
        user: rng.choice([(1, 1, 2, 4), (5, 5, 5, 4)]) for user, _ in pairs
    }
    ratings = {
        pair: rng.choice(star_choices_by_user[pair[0]])
        for pair in rng.sample(pairs, 110)
    }
    predictions_df = NeighborModel.fit(make_ratings_df(cluster_like, ratings)).predict(
        create_pairs_df(cluster_like, pairs), rule
    )
    assert any(
        brute_force.estimate(ratings, *pair, rule, False)[0] == "weighted"
        for pair in pairs
    )
    assert_predictions(predictions_df, ratings, pairs, rule)
