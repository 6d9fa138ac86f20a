"""Tests for MinHash near-duplicate groups against connected components from an exact all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from starcast.llm import queries, queries_sql
from starcast.llm.linking import find_components
from starcast.llm.minhash import MinHashSettings
from starcast.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    star_edges,
)
from starcast.llm.set_overlap import links_between_components
from starcast.llm.staging import store
from starcast.operators.components import clusters
from starcast.runtime import literal_table
from tests.comparing import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, make_docs_df, prose


def make_near_duplicates(count, seed):
    """Return copies of a text with one to four words replaced, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    words = prose(150, seed).split()
    edits = (rng.sample(range(len(words)), rng.randint(1, 4)) for _ in range(count))
    variants = (
        dict(enumerate(words)) | {i: f"new{rng.randrange(3)}" for i in positions}
        for positions in edits
    )
    return [" ".join(words_by_position.values()) for words_by_position in variants]


def groups(spark, texts, resemblance):
    rows = near_duplicate_groups(
        make_docs_df(spark, list(enumerate(texts))), resemblance
    ).collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return {row.doc_id: row.component_id for row in rows}


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(200):
        hashes = rng.integers(2**64, size=size, dtype=np.uint64)
        left, right = (
            MinHashSettings().signature(subset)
            for subset in (hashes[size // 4 :], hashes[: -size // 4])
        )
        estimates.append((left == right).mean())
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.015) and np.std(estimates) < 0.06
    )


def test_hashed_shingle_count_matches_brute_force():
    for text in EDGE_CASE_TEXTS:
        data = (text or "").encode()
        assert (
            len(brute_force.shingles(text))
            == len(MinHashSettings().shingles(data))
            == MinHashSettings().sketch(data)[0]
        )


def test_star_edges_link_each_bucket_member_to_centre(spark):
    buckets_df = spark.range(3000).selectExpr(
        "id % 2 AS bucket", "least(id, 2998) AS node", "1500 AS count"
    )
    assert star_edges(buckets_df).groupBy("centre").count().collect() == [(2998, 2998)]


@pytest.mark.parametrize("links_per_task", [1000, 100])
def test_components_are_independent_of_edge_partitioning(spark, links_per_task):
    edges_df = spark.range(300).selectExpr("id * 7 % 300", "id * 7 % 300 + 3")
    rows = find_components(edges_df, links_per_task).collect()
    assert sorted(node for node, _ in rows) == list(range(303))
    assert len({label for _, label in rows}) == 3 and all(
        node % 3 == label % 3 for node, label in rows
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(prefix, start, end):
        return " ".join(f"{prefix}{number}" for number in range(start, end + 4))

    texts = [
        make_text("a", 0, 100),
        make_text("A", 0, 85),
        make_text("b", 0, 100),
        make_text("b", 0, 84),
    ]
    texts += [make_text("c", 8 * step, 8 * step + 100) for step in range(12)] + [
        "Two words",
        "two\tWORDS",
        "É",
        "é",
    ]
    assert groups(spark, texts, MinHashSettings(85)) == dict(
        enumerate([0, 0, 2, 3, *[4] * 12, 16, 16, 18, 19])
    )


def test_groups_match_brute_force_near_threshold(spark):
    with_boilerplate = [
        f"{prose(99, 3)} {prose(n_words, 9 + n_words)}" for n_words in range(1, 60)
    ]
    texts = (
        make_near_duplicates(200, seed=1)
        + make_near_duplicates(30, seed=2) * 5
        + with_boilerplate
    )
    expected = brute_force.components(dict(enumerate(texts)), 85)
    assert 50 < len(set(expected.values())) < 250
    assert groups(spark, texts, MinHashSettings(85)) == expected


def test_exact_search_matches_brute_force_with_small_tiles(spark):
    texts = dict(enumerate(make_near_duplicates(80, seed=4)))
    rows = [(node, node, text.encode()) for node, text in texts.items()]
    nodes_df = literal_table(spark, rows, "node long, component long, text binary")
    edges_df = links_between_components(
        nodes_df, MinHashSettings(85), store, tile_shingles=1000
    )
    clusters_df = clusters(nodes_df.select("node"), edges_df).select(
        "node", "cluster_id"
    )
    assert dict(clusters_df.collect()) == brute_force.components(texts, 85)


def test_handles_edge_case_rows(spark):
    actual = near_duplicate_groups(make_docs_df(spark, EDGE_CASE_ROWS)).collect()
    group_ids = [
        8 if text == EDGE_CASE_TEXTS[8] else doc_id for doc_id, text in EDGE_CASE_ROWS
    ]
    sizes = [
        (doc_id, len(brute_force.shingles(text))) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, size, group_id, doc_id == group_id)
        for (doc_id, size), group_id in zip(sizes, group_ids)
    ]
    assert Counter(actual) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [
        row
        for row in dict.fromkeys(EDGE_CASE_ROWS)
        if row[1] != EDGE_CASE_TEXTS[8] or row[0] == 8
    ]
    assert_same_rows(
        drop_near_duplicates(make_docs_df(spark, EDGE_CASE_ROWS)),
        make_docs_df(spark, expected),
    )


def test_handles_empty_input(spark):
    assert groups(spark, [], MinHashSettings()) == {}


def test_query_matches_reference_sql(spark, medium):
    assert_same_rows(
        queries.near_duplicates(spark, medium),
        run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, medium),
    )
