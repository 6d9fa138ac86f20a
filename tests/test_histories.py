"""Tests that ratings are shuffled with their IDs only once, regardless of user history length or batch size."""

from __future__ import annotations

from collections import Counter

import pytest

from starcast import runtime
from starcast.operators import cleaning, matrix, shares, similarity
from starcast.operators.cleaning import PAIR_KEY
from starcast.operators.matrix import RatingMatrix
from starcast.plans import similarity as similarity_jobs
from starcast.streaming import ratings as rating_streams
from starcast.streaming import ratings_sql
from tests.comparing import assert_same_rows, physical_plan, run_sql, shuffled_columns
from tests.test_neighbors import assert_similarities, make_skewed_ratings
from tests.test_shuffle_volume import capture_first_arguments


def make_rating_lines_df(spark, ratings):
    """Build raw rating lines in which each rating supersedes an earlier 1-star line for the same pair."""
    rows = [(*pair, "1.0") for pair in ratings] + [
        (*pair, f"{stars}.0") for pair, stars in ratings.items()
    ]
    schema = "line_no long, user_id string, business_id string, stars string"
    return runtime.literal_table(
        spark, [(line_no, *row) for line_no, row in enumerate(rows)], schema
    )


def test_cleaning_and_key_assignment_shuffle_user_ids_once(cluster_like, monkeypatch):
    captured_dfs = [
        capture_first_arguments(monkeypatch, matrix, f"materialize{suffix}")
        for suffix in ("", "_counted", "_measured")
    ]
    RatingMatrix.of(
        cleaning.clean_ratings_by_user(
            make_rating_lines_df(cluster_like, make_skewed_ratings())
        )
    )
    assert (
        sum(
            "user_id" in columns
            for dfs in captured_dfs
            for df in dfs
            for columns in shuffled_columns(df)
        )
        == 1
    )


def test_history_split_across_salt_buckets_maps_to_one_user(cluster_like, monkeypatch):
    monkeypatch.setattr(shares, "COUNTING_STEP", 2)
    monkeypatch.setattr(shares, "ROWS_PER_SHARE", 12)
    ratings = make_skewed_ratings()
    cleaned_df = cleaning.clean_ratings_by_user(
        make_rating_lines_df(cluster_like, ratings)
    )
    assert {0, 1, 2} <= {row.share for row in cleaned_df.collect()}
    rating_matrix = RatingMatrix.of(cleaned_df)
    counts_by_user = Counter(user for user, _ in ratings)
    assert sorted(rating_matrix.ratings.collect()) == sorted(
        (*pair, stars) for pair, stars in ratings.items()
    )
    assert sorted(rating_matrix.users.select("user_id", "user_n").collect()) == sorted(
        counts_by_user.items()
    )
    assert (rating_matrix.n_ratings, rating_matrix.total_stars) == (
        len(ratings),
        sum(ratings.values()),
    )
    assert_similarities(similarity.similarities(rating_matrix), ratings)


@pytest.mark.parametrize(("values", "most"), [(2, 10_000), (200, 200)])
def test_prefilter_has_no_false_negatives_at_any_size(spark, monkeypatch, values, most):
    monkeypatch.setattr(runtime, "BROADCAST_VALUES", values)
    df = spark.range(10_000).selectExpr(
        "string(id) AS user_id", "string(id % 100) AS business_id"
    )
    lookup_df = df.filter("business_id = '7'")
    filtered_rows = runtime.sieve(df, lookup_df, PAIR_KEY).collect()
    assert set(lookup_df.collect()) <= set(filtered_rows) and len(filtered_rows) <= most


def test_recomputed_support_is_read_without_join(spark, small, monkeypatch):
    monkeypatch.setattr("starcast.operators.support.PAIRS_PER_RATING", 0)
    support_df = rating_streams.stream_co_rating_support(spark, small)
    assert "Join" not in physical_plan(support_df)
    assert_same_rows(support_df, run_sql(ratings_sql.CURRENT_SUPPORT, small))


def test_rows_are_prefiltered_before_joining_liked_pairs(spark, small, monkeypatch):
    pass_rates = []

    def sieve_spy(df, lookup_df, keys):
        filtered_df = runtime.sieve(df, lookup_df, keys)
        pass_rates.append(filtered_df.count() / df.count())
        return filtered_df

    for module in ("plans.similarity", "operators.recommend"):
        monkeypatch.setattr(f"starcast.{module}.sieve", sieve_spy)
    assert similarity_jobs.recommendation_hit_rate(spark, small).count() == 3
    assert len(pass_rates) == 2 and max(pass_rates) < 0.1
