"""Tests for top-k search over the impact-ordered index, compared with brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from starcast.llm import queries, queries_sql
from starcast.llm.impact_index import POSTING, Shard
from starcast.llm.vector_search import ImpactIndex, to_fixed_point
from starcast.runtime import literal_table
from tests.comparing import assert_same_rows, run_sql
from tests.llm import brute_force

MATRICES = st.tuples(
    st.integers(1, 60), st.integers(0, 6), st.sampled_from([2, 1000, 10**9])
).flatmap(
    lambda params: arrays(
        np.int64, params[:2], elements=st.integers(-params[2], params[2])
    )
)


def search(spark, rows, k):
    df = literal_table(spark, rows, "vec_id long, embedding array<double>")
    df = df.selectExpr("*", "7 AS vector", "7 AS score", "7 AS rank")
    vectors_df = to_fixed_point(df, scale=2)
    return sorted(
        ImpactIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id = 0"), k)
        .collect()
    )


@settings(deadline=None, max_examples=300)
@given(MATRICES, st.integers(1, 5))
def test_shard_search_returns_exact_top_k(vectors, k):
    ids = np.arange(len(vectors))[::-1]
    hits = Shard.build(ids, vectors).search(vectors[0], k, excluded_id=ids[0])
    assert list(zip(hits.ids, hits.scores)) == brute_force.top_k_by_inner_product(
        ids, vectors, vectors[0], k, ids[0]
    )


def test_early_termination_reduces_postings_read_and_rows_rescored():
    vectors = np.random.default_rng(1).normal(0, 128, (5000, 64)).astype(np.int64)
    shard = Shard.build(np.arange(5000), vectors)
    hits, thresholded_hits = (
        shard.search(vectors[0], 10, 0, min_score)
        for min_score in (-math.inf, 2_000_000)
    )
    assert list(zip(hits.ids, hits.scores)) == brute_force.top_k_by_inner_product(
        shard.ids, vectors, vectors[0], 10, 0
    )
    assert (
        thresholded_hits.postings_read
        < hits.postings_read
        < 0.85 * sum(map(len, shard.postings)) / POSTING.itemsize
    )
    assert hits.rows_rescored <= 150


def test_search_across_shards_and_blocks_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).integers(-50, 50, (600, 8))
    vectors[::3] = vectors[0]
    vectors_df = literal_table(
        spark, list(enumerate(vectors.tolist())), "vec_id long, vector array<long>"
    )
    index = ImpactIndex.build(vectors_df, shard_components=400)
    actual = index.search(
        vectors_df.filter("vec_id % 20 = 0"), k=7, block_components=80
    ).collect()
    assert index.shards.count() >= 12
    assert sorted(actual) == [
        (query_id, rank, *hit)
        for query_id in range(0, 600, 20)
        for rank, hit in enumerate(
            brute_force.top_k_by_inner_product(
                np.arange(600), vectors, vectors[query_id], 7, query_id
            ),
            start=1,
        )
    ]


def test_search_skips_invalid_rows_and_ranks_edge_case_vectors(spark):
    invalid_rows = [
        (None, [9.0, 9.0]),
        *enumerate([None, [9.0, None], [math.nan, 9.0], [-math.inf], [1e30]], start=10),
    ]
    valid_rows = [(0, [1.0, -0.1]), (1, [2.0])] * 2 + [
        (2, []),
        (3, [0.0, 0.0]),
        (4, [0.5, 0.5, 9.0]),
        (5, [4e18, 0.0]),
    ]
    expected = [(5, 2**63 - 1), (1, 8), (1, 8), (4, 1), (2, 0), (3, 0)]
    assert search(spark, invalid_rows + valid_rows, k=10) == [
        (0, rank, *hit) for rank, hit in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(1, [1.0])]], ids=["empty", "no candidate", "no query"]
)
def test_search_returns_empty_without_query_candidate_pairs(spark, rows):
    assert search(spark, rows, k=3) == []


def test_nearest_vectors_query_matches_reference_sql(spark, small):
    assert_same_rows(
        queries.nearest_vectors(spark, small),
        run_sql(queries_sql.NEAREST_VECTORS, small),
    )
