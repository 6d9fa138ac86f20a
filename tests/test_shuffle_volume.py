"""Test that jobs avoid redundant shuffles and shuffle only the columns they need."""

from __future__ import annotations

import re

from starcast.operators import candidates, co_ratings, linear, neighbors, quality
from starcast.operators import features as encoding
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import NeighborModel
from starcast.operators.voting import VoteRule, aggregate_gated_votes
from starcast.plans import features, model
from starcast.plans.workspace import Workspace
from starcast.sources import text
from tests.comparing import assert_same_rows, physical_plan, shuffled_columns
from tests.test_neighbors import make_ratings_df, create_pairs_df, make_skewed_ratings


def test_estimates_join_business_id_after_last_shuffle(cluster_like):
    shuffles = shuffled_columns(
        NeighborModel.fit(
            make_ratings_df(cluster_like, make_skewed_ratings())
        ).estimate_left_out()
    )
    assert shuffles and not any(
        {"business_id", "stars"} <= set(columns) for columns in shuffles
    )


def test_loads_matrix_saved_without_user_total_column(spark, tmp_path):
    matrix = RatingMatrix.of(make_ratings_df(spark, make_skewed_ratings()))
    RatingMatrix(**vars(matrix) | {"cells": matrix.cells.drop("user_total")}).save(
        spark, f"{tmp_path}/matrix"
    )
    assert_same_rows(
        RatingMatrix.load(spark, f"{tmp_path}/matrix").cells.select(
            matrix.cells.columns
        ),
        matrix.cells,
    )


def test_unused_totals_do_not_prevent_business_key_broadcast(spark, monkeypatch):
    ratings, captured_dfs = make_skewed_ratings(), []
    monkeypatch.setattr(
        "starcast.runtime.BROADCAST_VALUES",
        3 * len({business for _, business in ratings}),
    )
    monkeypatch.setattr("starcast.operators.matrix.materialize", captured_dfs.append)
    RatingMatrix.of(make_ratings_df(spark, ratings))
    assert not any(
        "business_id" in columns for columns in shuffled_columns(captured_dfs[0])
    )


def test_co_rating_sums_of_unskewed_businesses_are_not_shuffled(cluster_like):
    sums_df = co_ratings.co_rating_sums(
        RatingMatrix.of(make_ratings_df(cluster_like, make_skewed_ratings())), 3
    )
    shuffles = shuffled_columns(sums_df)
    assert shuffles and not any("b" in columns for columns in shuffles)


def test_candidate_search_colocates_businesses_with_same_raters(cluster_like):
    ratings_df = cluster_like.range(100 * 3 * 8).selectExpr(
        "string(id div 8) AS user_id",
        "concat(id div 24, '-', id % 8) AS business_id",
        "int(1 + id % 5) AS stars",
    )
    neighbor_model = NeighborModel.fit(
        ratings_df.filter("user_id % 3 = 0 OR business_id NOT LIKE '%-7'")
    )
    matrix = neighbor_model.matrix
    links_df = neighbor_model.links.select("a", "b", "n")
    targets_df = matrix.cells.selectExpr("rater", "business AS a", "user_n")
    rated_links_df, _ = candidates.rated_links(
        targets_df, matrix.history_squares, matrix, links_df, neighbor_model.n_links
    )
    rater_partitions = rated_links_df.selectExpr(
        "rater", "spark_partition_id()"
    ).collect()
    assert (len(rater_partitions), len(set(rater_partitions))) == (300 * 7 * 7, 300)


def test_candidate_search_shuffles_unskewed_histories_only_as_packed_arrays(
    cluster_like,
):
    neighbor_model = NeighborModel.fit(
        make_ratings_df(cluster_like, make_skewed_ratings())
    )
    shuffles = shuffled_columns(
        neighbor_model.estimate(create_pairs_df(cluster_like, [("u1", "hot")]))
    )
    assert shuffles and not any("block" in columns for columns in shuffles)


def test_vote_sums_are_null_below_gate_threshold(spark):
    rated_links_df = spark.range(2).selectExpr(
        "id AS rater", "0 AS a", "1 AS b", "1 + 4 * id AS stars_b", "3 n", "1D weight"
    )
    votes_df = aggregate_gated_votes(
        [rated_links_df], {"vote": VoteRule(k=1, gate=2.0)}
    )
    assert sorted(votes_df.collect()) == [
        (0, 0, (1, None, None)),
        (1, 0, (1, 5.0, 1.0)),
    ]


def test_voters_join_neighbor_id_after_last_shuffle(cluster_like):
    neighbor_model = NeighborModel.fit(
        make_ratings_df(cluster_like, make_skewed_ratings())
    )
    shuffles = shuffled_columns(
        neighbor_model.voters(create_pairs_df(cluster_like, [("u1", "hot")]))
    )
    assert shuffles and not any(
        {"neighbor_id", "weight"} <= set(columns) for columns in shuffles
    )


def capture_first_arguments(monkeypatch, module, function_name):
    """Spy on the named function and return a list that records the first argument of each call."""
    captured = []
    original = getattr(module, function_name)

    def spy(df, *args, **kwargs):
        captured.append(df)
        return original(df, *args, **kwargs)

    monkeypatch.setattr(module, function_name, spy)
    return captured


def assert_rating_shuffles_exclude_ids(df):
    rating_shuffles = [
        columns for columns in shuffled_columns(df) if "stars" in columns
    ]
    assert rating_shuffles and not any(
        {"user_id", "business_id"} & set(columns) for columns in rating_shuffles
    )


def test_linear_stack_joins_profiles_on_surrogate_keys(
    cluster_like, small, monkeypatch
):
    captured_dfs = capture_first_arguments(monkeypatch, linear, "materialize_measured")
    model.linear_stack_predict(cluster_like, small)
    assert_rating_shuffles_exclude_ids(*captured_dfs)


def test_feature_summary_joins_profiles_on_surrogate_keys(
    cluster_like, small, monkeypatch
):
    captured_dfs = capture_first_arguments(monkeypatch, quality, "feature_summary")
    features.feature_summary(cluster_like, small)
    assert_rating_shuffles_exclude_ids(*captured_dfs)


def test_encoding_requested_users_does_not_shuffle_friend_lists(
    cluster_like, small, monkeypatch
):
    workspace = Workspace(cluster_like, small)
    profile_dfs = workspace.profiles("user"), workspace.profiles("business")
    encoders = encoding.Encoders.fit(*profile_dfs)
    captured_dfs = capture_first_arguments(monkeypatch, encoding, "materialize_counted")
    encoded = encoders.encode_for(workspace.requests(), *profile_dfs)
    assert captured_dfs and not any(
        "friends" in columns for df in captured_dfs for columns in shuffled_columns(df)
    )
    assert_same_rows(
        encoded.users,
        encoders.users.encode(
            profile_dfs[0].join(workspace.requests(), "user_id", "left_semi")
        ),
    )


def test_locate_avoids_extra_shuffle_for_unused_aggregate(spark, monkeypatch):
    matrix = RatingMatrix.of(make_ratings_df(spark, make_skewed_ratings()))
    monkeypatch.setattr("starcast.runtime.BROADCAST_VALUES", 4 * matrix.n_businesses)
    located_df = matrix.locate(matrix.ratings)
    assert sum("stars" in columns for columns in shuffled_columns(located_df)) <= 1
    assert "business_squares" not in located_df.columns


def test_links_are_sorted_by_key_before_candidate_search(cluster_like):
    neighbor_model = NeighborModel.fit(
        make_ratings_df(cluster_like, make_skewed_ratings())
    )
    plan = physical_plan(
        neighbor_model.voters(create_pairs_df(cluster_like, [("u1", "hot")]))
    )
    assert re.search(r"Sort \[a#[^,]*, part#[^,]*, b#", plan)


def test_link_support_is_capped_unless_included_in_output(spark, monkeypatch):
    neighbor_model = NeighborModel.fit(make_ratings_df(spark, make_skewed_ratings()))
    pairs_df = create_pairs_df(spark, [("u1", "hot")])
    max_supports = []

    def record_max_support(targets, n_candidates, matrix, links, n_links):
        max_supports.append(links.selectExpr("max(n)").first()[0])
        return candidates.rated_links(targets, n_candidates, matrix, links, n_links)

    monkeypatch.setattr(neighbors, "rated_links", record_max_support)
    neighbor_model.estimate_many(
        pairs_df, {"usual": VoteRule(), "strict": VoteRule(min_common=4)}
    )
    neighbor_model.voters(pairs_df)
    assert (
        max_supports == [4, neighbor_model.links.selectExpr("max(n)").first()[0]]
        and max_supports[1] > 4
    )


def test_targets_are_deduplicated_once(cluster_like, monkeypatch):
    neighbor_model = NeighborModel.fit(
        make_ratings_df(cluster_like, make_skewed_ratings())
    )
    size_dfs, route_dfs = (
        capture_first_arguments(monkeypatch, candidates, name)
        for name in ("materialize_counted", "materialize")
    )
    neighbor_model.estimate(
        create_pairs_df(cluster_like, [("u1", "hot"), ("u1", "hot")])
    )
    # After deduplication, targets are shuffled only for the join with business sizes.
    assert [
        sum("rater" in columns for columns in shuffled_columns(df))
        for df in size_dfs + route_dfs
    ] == [0, 1]
    assert [
        row.branch
        for row in neighbor_model.estimate(
            create_pairs_df(cluster_like, [("new", "hot")])
        ).collect()
    ] == ["cold_user"]
    assert neighbor_model.estimate(create_pairs_df(cluster_like, [])).count() == 0
