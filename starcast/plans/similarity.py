"""Jobs that compute item-item similarity between businesses and derive recommendations from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import changes, components, recommend, similarity
from starcast.operators.cleaning import PAIR_KEY
from starcast.operators.matrix import RatingMatrix
from starcast.plans.workspace import DataSource, Workspace
from starcast.runtime import materialize, sieve

# Minimum stars for a new rating to count as liked when evaluating recommendations.
MIN_LIKED_STARS = 4


def co_rating_support(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the co-raters of each business pair that meets the minimum support for neighbours.

    Returns ``(business_a, business_b, n)``, with the smaller id first.
    """
    return similarity.pair_support(
        RatingMatrix.of(Workspace(spark, data).ratings_by_user())
    )


def business_similarity(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Store the similarity and vote weight of every two businesses with at least three shared raters.

    Returns ``(business_a, business_b, n, xy, xx, yy, sim, weight)``, the smaller id first. ``xy``, ``xx`` and
    ``yy`` sum the products and squares of the centred ratings of the ``n`` shared raters.
    """
    workspace = Workspace(spark, data, work_dir)
    return workspace.store(
        "similarity",
        similarity.similarities(RatingMatrix.of(workspace.ratings_by_user())),
    )


def similar_businesses(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the ten most similar businesses for each business.

    Returns ``(business_id, similar_rank, similar_id, n_shared, sim)``. Only positive similarities are included.
    """
    return similarity.top_k_similar_by_id(
        RatingMatrix.of(Workspace(spark, data).ratings_by_user())
    )


def approx_similar_pairs(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the pairs with ten or more shared raters and a similarity of 0.7 or more, without the full table.

    The saving comes from pruning pairs that cannot reach the support, so none is missed and
    ``sim_estimate`` is in fact exact.
    """
    pairs = similarity.find_strong_pairs(
        RatingMatrix.of(Workspace(spark, data).ratings_by_user())
    )
    return pairs.selectExpr(*similarity.BUSINESS_PAIR, "sim AS sim_estimate")


def similarity_clusters(
    spark: SparkSession, data: DataSource, min_sim: float = 0.9
) -> DataFrame:
    """Cluster rated businesses into the connected components of the similarity graph thresholded at ``min_sim``.

    Returns ``(business_id, cluster_id, cluster_size)``; ``cluster_id`` is the smallest business id in the cluster.
    """
    matrix = RatingMatrix.of(Workspace(spark, data).ratings_by_user())
    edges = similarity.filter_by_min_similarity(
        similarity.similarities(matrix), min_sim
    ).select(similarity.BUSINESS_PAIR)
    return components.clusters(matrix.businesses.select("business_id"), edges)


def recommend_businesses(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Compute and write each user's top ten item-based recommendations, excluding businesses they already rated.

    Returns ``(user_id, list_rank, business_id, n_links, score)``. ``n_links`` counts the user's ratings that
    contribute to the recommendation, and ``score`` is their similarity-weighted mean.
    """
    workspace = Workspace(spark, data, work_dir)
    return workspace.store(
        "recommendations",
        _build_recommendations(RatingMatrix.of(workspace.ratings_by_user())),
    )


def recommendation_hit_rate(spark: SparkSession, data: DataSource) -> DataFrame:
    """Evaluate recommendations against the businesses that users later rated for the first time and liked.

    Returns, for each cutoff ``k`` = 1, 5 and 10, the counts of users, liked pairs and hits, the fraction of users
    with a hit (``hit_rate``) and the fraction of liked pairs that were recommended (``recall``).
    """
    workspace = Workspace(spark, data)
    matrix = RatingMatrix.of(workspace.ratings_by_user())
    liked_pairs = changes.newest_events(workspace.events()).filter(
        f"stars >= {MIN_LIKED_STARS}"
    )
    liked_pairs = materialize(liked_pairs.select(PAIR_KEY))
    liked_pairs = materialize(
        liked_pairs.join(
            sieve(matrix.ratings, liked_pairs, PAIR_KEY), PAIR_KEY, "left_anti"
        )
    )
    return recommend.hit_rates(
        _build_recommendations(matrix, users=liked_pairs), liked_pairs
    )


def _build_recommendations(
    matrix: RatingMatrix, users: DataFrame | None = None
) -> DataFrame:
    return recommend.recommend(
        matrix, similarity.top_k_similar(similarity.pair_sums(matrix)), users=users
    )
