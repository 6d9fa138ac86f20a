"""Test similarities and neighbour estimates against a worked example and a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast import runtime
from starcast.operators import candidates, co_ratings, neighbors, similarity
from starcast.operators.co_ratings import HeavyRaterLookup
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import NeighborModel
from starcast.operators.voting import CONSERVATIVE_RULE, NEAREST_RULE, VoteRule
from starcast.runtime import literal_table
from tests import brute_force
from tests.comparing import physical_plan
from tests.folders import EDGE_CASE_IDS

# 43 ratings that cover every branch: one row per user, one column per business, and "." for a missing rating.
BUSINESSES = ["T", "N1", "N2", "N3", "N4", "N5", "V", "Z", "P", "Q", "S"]
RATING_GRID = {
    "a": "5555551342.",
    "b": "111111532..",
    "c": "55555513...",
    "d": "11111153...",
    "x": ".55554.....",
    "y": "........5..",
    "z": "......3....",
    "s": "..........1",
}
EXAMPLE_RATINGS = {
    (user, business): int(stars)
    for user, row in RATING_GRID.items()
    for business, stars in zip(BUSINESSES, row)
    if stars != "."
}

LENIENT_RULE = VoteRule(k=2, min_common=3, gate=0.0)


def make_ratings_df(spark, ratings):
    rows = [(*pair, stars) for pair, stars in ratings.items()]
    return literal_table(spark, rows, "user_id string, business_id string, stars int")


def create_pairs_df(spark, pairs):
    return literal_table(spark, list(pairs), "user_id string, business_id string")


def make_skewed_ratings():
    """Generate sparse ratings with one hot business and four heavy raters who rate most businesses."""
    rng = random.Random(7)
    businesses = [*EDGE_CASE_IDS, *(f"b{i}" for i in range(22))]
    histories = {
        f"u{i}": ["hot", *rng.sample(businesses, rng.randint(0, 4))] for i in range(30)
    }
    histories |= {
        f"heavy{size}": rng.sample(businesses, size) for size in (30, 24, 20, 19)
    }
    return {
        (user, business): rng.randint(1, 5)
        for user, history in histories.items()
        for business in history
    }


def assert_matches_brute_force(estimates, ratings, rule, hide=False):
    for row in estimates:
        branch, prediction = brute_force.estimate(
            ratings, row.user_id, row.business_id, rule, hide
        )
        assert (row.branch, row.cf_pred) == (
            branch,
            pytest.approx(prediction, abs=1e-9),
        ), row


def assert_similarities(similarities_df, ratings, min_common=3, target_ids=None):
    pairs = combinations(sorted({business for _, business in ratings}), 2)
    reference = {
        pair: brute_force.similarity(ratings, *pair)
        for pair in pairs
        if not target_ids or target_ids & set(pair)
    }
    expected = [
        (*pair, n, pytest.approx(sim, abs=1e-9))
        for pair, (n, sim) in reference.items()
        if n >= min_common
    ]
    assert (
        sorted(similarities_df.select("business_a", "business_b", "n", "sim").collect())
        == expected
    )


@pytest.fixture(scope="module")
def example(spark):
    return NeighborModel.fit(make_ratings_df(spark, EXAMPLE_RATINGS))


def test_similarity_centres_on_overall_business_mean(example):
    t_pairs_df = similarity.similarities(example.matrix).filter(
        "'T' IN (business_a, business_b)"
    )
    actual = {
        row.business_a + row.business_b: (round(row.sim, 6), round(row.weight, 6))
        for row in t_pairs_df.collect()
    }
    tied_pairs = dict.fromkeys(["N1T", "N2T", "N3T", "N4T"], (0.980581, 1.078639))
    assert actual == tied_pairs | {
        "N5T": (0.995037, 1.094541),
        "TV": (-1, -0.1),
        "TZ": (0, 0),
    }


def test_estimate_covers_all_branches_and_preserves_duplicate_requests(spark, example):
    expected = [
        ("new", "NEW", "default", 3.75),
        ("new", "T", "cold_user", 3.0),
        ("x", "NEW", "cold_item", 4.8),
        ("x", "T", "weighted", pytest.approx(4.797648)),
        ("x", "T", "weighted", pytest.approx(4.797648)),
        ("x", "V", "gated", 3.0),
        ("y", "T", "no_neighbors", 3.0),
        ("z", "T", "few_neighbors", 3.0),
    ]
    assert (
        sorted(
            example.estimate(
                create_pairs_df(spark, (row[:2] for row in expected))
            ).collect()
        )
        == expected
    )


def test_negatively_correlated_neighbor_gates_only_conservative_rule(spark):
    model = NeighborModel.fit(make_ratings_df(spark, EXAMPLE_RATINGS | {("x", "V"): 3}))
    row = model.estimate_many(
        create_pairs_df(spark, [("x", "T")]),
        {"cautious": CONSERVATIVE_RULE, "nearest": NEAREST_RULE},
    ).first()
    assert row.cautious == ("gated", 3.0)
    assert row.nearest == ("weighted", pytest.approx(4.797648))


def test_leave_one_out_estimates_match_brute_force(example):
    rows = example.estimate_left_out().collect()
    expected = {
        "default": 1,
        "cold_user": 2,
        "cold_item": 1,
        "no_neighbors": 2,
        "few_neighbors": 5,
        "gated": 32,
    }
    assert Counter(row.branch for row in rows) == expected
    assert_matches_brute_force(rows, EXAMPLE_RATINGS, CONSERVATIVE_RULE, hide=True)


def test_rejects_invalid_rules(spark, example):
    with pytest.raises(ValueError, match="shared raters"):
        example.estimate(create_pairs_df(spark, []), VoteRule(min_common=2))
    with pytest.raises(ValueError, match="at least 1"):
        VoteRule(k=0)
    with pytest.raises(ValueError, match="fewer raters"):
        similarity.similarities(
            example.matrix, hold_back=HeavyRaterLookup(raters=3, longer_than=0)
        )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    ratings=st.dictionaries(
        st.tuples(st.sampled_from("abcdef"), st.sampled_from(EDGE_CASE_IDS)),
        st.integers(1, 5),
        min_size=20,
    ),
    rule=st.builds(
        VoteRule,
        st.integers(1, 3),
        st.integers(1, 3),
        st.booleans(),
        st.sampled_from([0.0, 5.5]),
    ),
)
def test_estimates_match_brute_force_for_arbitrary_ratings_and_rules(
    spark, ratings, rule
):
    model = NeighborModel.fit(make_ratings_df(spark, ratings), rule.min_common)
    estimates = model.estimate(
        create_pairs_df(spark, product("abcdefg", [*EDGE_CASE_IDS, "new"])), rule
    ).collect()
    loo_estimates = model.estimate_left_out(rule).collect()
    assert (len(estimates), len(loo_estimates)) == (63, len(ratings))
    assert_matches_brute_force(estimates, ratings, rule)
    assert_matches_brute_force(loo_estimates, ratings, rule, hide=True)


def test_skew_mitigation_preserves_estimates(cluster_like, monkeypatch):
    monkeypatch.setattr(co_ratings, "TILE", 4)
    monkeypatch.setattr(co_ratings, "DOMINANCE", 1)
    monkeypatch.setattr(candidates, "ROUTING_GAIN", 0)
    ratings = make_skewed_ratings()
    pairs = list(
        product(
            ["heavy30", "heavy19", "u1", "u2", "u3"],
            {business for _, business in ratings},
        )
    )
    model = NeighborModel.fit(make_ratings_df(cluster_like, ratings))
    estimates_df = model.estimate(create_pairs_df(cluster_like, pairs), NEAREST_RULE)
    loo_estimates_df = model.estimate_left_out(LENIENT_RULE)
    assert_similarities(similarity.similarities(model.matrix), ratings)
    assert_matches_brute_force(estimates_df.collect(), ratings, NEAREST_RULE)
    assert_matches_brute_force(
        loo_estimates_df.collect(), ratings, LENIENT_RULE, hide=True
    )
    for plan in map(physical_plan, (estimates_df, loo_estimates_df)):
        assert "degree" in plan and "WindowGroupLimit" in plan
        assert not any(
            keyword in plan
            for keyword in ("Broadcast", "Cartesian", "Python", "SinglePartition")
        )


def test_small_batch_does_not_shuffle_large_matrix(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_VALUES", 100)
    monkeypatch.setattr(neighbors, "WORTH_NARROWING", 0)
    ratings = make_skewed_ratings()
    pairs = [("u1", "b1"), ("u2", "hot"), ("u3", "b7"), ("u0", "b2"), ("new", "b1")]
    requests_df = create_pairs_df(spark, pairs)
    estimates_df = NeighborModel.fit(
        make_ratings_df(spark, ratings), around=requests_df
    ).estimate(requests_df, LENIENT_RULE)
    assert not any(
        strategy in physical_plan(estimates_df)
        for strategy in ("SortMergeJoin", "ShuffledHashJoin")
    )
    rows = estimates_df.collect()
    assert len(rows) == len(pairs) and "weighted" in {row.branch for row in rows}
    assert_matches_brute_force(rows, ratings, LENIENT_RULE)


@pytest.mark.parametrize(
    ("min_common", "hold_back"),
    [
        (3, HeavyRaterLookup(0, 0)),
        (3, HeavyRaterLookup(1, 10)),
        (3, HeavyRaterLookup(2, 0)),
        (5, HeavyRaterLookup(4, 2)),
    ],
)
def test_heavy_rater_lookup_preserves_similarities_for_target_businesses(
    spark, monkeypatch, min_common, hold_back
):
    monkeypatch.setattr(co_ratings, "TILE", 7)
    ratings = make_skewed_ratings()
    target_ids = {"hot", "b1", "b2", "b3", "unrated", *EDGE_CASE_IDS[-2:]}
    requests_df = create_pairs_df(spark, product("xy", target_ids))
    matrix = RatingMatrix.of(make_ratings_df(spark, ratings))
    similarities_df = similarity.similarities(
        matrix, min_common, around=requests_df, hold_back=hold_back
    )
    assert_similarities(similarities_df, ratings, min_common, target_ids)


def test_dominant_rater_is_excluded_from_pair_generation(spark):
    """Pairing this user's ratings would produce five billion rows; the expected result has only 50,000."""
    ratings_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 'tireless', concat(id % 3, '-', id div 6)) AS user_id",
        "string(id div 3) AS business_id",
        "int(1 + id % 5) AS stars",
    )
    model = NeighborModel.fit(ratings_df)
    assert model.links.filter("a < b").groupBy("n").count().collect() == [(3, 50_000)]
    branch_counts_df = (
        model.estimate(ratings_df.filter("user_id = 'tireless'"))
        .groupBy("branch")
        .count()
    )
    assert branch_counts_df.collect() == [("few_neighbors", 100_000)]
