"""Test that rating histories are shuffled as packed arrays, not as exploded pairs or neighbours."""

from __future__ import annotations

from dataclasses import replace

from starcast.operators import candidates, co_ratings, similarity
from starcast.operators.matrix import RatingPacker, RatingMatrix
from starcast.operators.neighbors import NeighborModel
from starcast.operators.voting import aggregate_votes
from tests.comparing import shuffled_columns
from tests.test_neighbors import (
    LENIENT_RULE,
    make_ratings_df,
    assert_matches_brute_force,
    assert_similarities,
    make_skewed_ratings,
)


def test_salted_businesses_are_scored_without_shuffling_exploded_rows(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(co_ratings, "RATERS_PER_PART", 5)
    monkeypatch.setattr(candidates, "CANDIDATES_PER_TASK", 50)
    ratings = make_skewed_ratings()
    model = NeighborModel.fit(make_ratings_df(cluster_like, ratings))
    similarities_df = similarity.similarities(model.matrix)
    assert any("partners" in columns for columns in shuffled_columns(similarities_df))
    assert_similarities(similarities_df, ratings)
    assert_matches_brute_force(
        model.estimate_left_out(LENIENT_RULE).collect(),
        ratings,
        LENIENT_RULE,
        hide=True,
    )

    targets_df = model.matrix.cells.selectExpr("rater", "business AS a", "user_n")
    links_df = similarity.with_similarity(model.links).select("a", "b", "n", "weight")
    rated_links_df, _ = candidates.rated_links(
        targets_df, model.matrix.history_squares, model.matrix, links_df, model.n_links
    )
    shuffles = shuffled_columns(
        aggregate_votes([rated_links_df], {"vote": LENIENT_RULE})
    )
    assert shuffles and not any({"rater", "b"} <= set(columns) for columns in shuffles)


def test_packer_uses_bigint_when_entries_exceed_32_bits(spark):
    matrix = RatingMatrix.of(
        make_ratings_df(
            spark, {("ann", "bar"): -7, ("ann", "cafe"): 5, ("bob", "deli"): 3}
        )
    )
    matrix = replace(
        matrix,
        cells=matrix.cells.selectExpr(f"business * {2**28} AS business", "stars"),
    )
    packer = RatingPacker.of(matrix)
    packed_df = matrix.cells.select(packer.pack()).selectExpr("array(entry) AS entries")
    assert packer.sql_type == "bigint"
    assert sorted(packer.unpack(packed_df, "entries").collect()) == [
        (0, -7),
        (2**28, 5),
        (2**29, 3),
    ]
