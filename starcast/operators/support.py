"""Counts of shared raters that grow as ratings arrive.

A table of ``rated`` has both ids and ``initial``, which marks the ratings that were there from the start. A table of
``support`` has ``(business_a, business_b, n, old_n)`` for the pairs with enough shared raters, where ``old_n`` counts
those with two initial ratings. The far more numerous other pairs are never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starcast.operators.cleaning import PAIR_KEY
from starcast.operators.ids import distinct_ids
from starcast.operators.matrix import RatingMatrix
from starcast.operators.similarity import BUSINESS_PAIR, MIN_COMMON_RATERS, pair_sums
from starcast.runtime import (
    broadcast_if_small,
    materialize,
    materialize_counted,
    materialize_lookup,
)

# If a backlog updates more than this many pairs per stored rating, a full tiled recompute is cheaper.
PAIRS_PER_RATING = 1


def count_support(
    ratings: DataFrame, target_businesses: DataFrame | None = None
) -> DataFrame:
    """Count support for all pairs, or only those that include a business in ``target_businesses``."""
    # Encode initial ratings as 1 and later ones as 0, so the sum of products counts the initial common raters.
    matrix = RatingMatrix.of(ratings.selectExpr(*PAIR_KEY, "int(initial) AS stars"))
    return pair_sums(matrix, around=target_businesses).selectExpr(
        *BUSINESS_PAIR, "n", "sum_ab AS old_n"
    )


def compute_support_updates(
    support: DataFrame, ratings: DataFrame, new_ratings: DataFrame
) -> tuple[DataFrame, bool]:
    """Return the rows to upsert into ``support``, and whether they are a full recompute of the table.

    ``new_ratings`` must be deduplicated and not already in ``ratings``. Each is paired only with its user's history,
    regardless of the business's popularity. Existing pairs are incremented, and only the rest are recounted. The
    stored tables are scanned but not shuffled.
    """
    all_ratings = ratings.withColumn("new", lit(False)).unionByName(
        new_ratings.withColumn("new", lit(True))
    )
    histories = materialize(
        all_ratings.join(
            materialize_lookup(distinct_ids("user_id", new_ratings)), "user_id"
        )
    )
    user_pair_counts = histories.groupBy("user_id").agg(
        expr("double(count_if(new)) * count(*) AS n_pairs")
    )
    if (
        user_pair_counts.selectExpr("coalesce(sum(n_pairs), 0)").first()[0]
        > PAIRS_PER_RATING * ratings.count()
    ):
        return count_support(all_ratings), True

    other_ratings = histories.selectExpr(
        "user_id", "business_id AS other", "new AS other_new"
    )
    pairs = (
        histories.filter("new")
        .join(other_ratings, "user_id")
        .filter("NOT other_new OR business_id < other")
    )
    canonical_pairs = pairs.selectExpr(
        "least(business_id, other) AS business_a",
        "greatest(business_id, other) AS business_b",
    )
    increments, n_increments = materialize_counted(
        canonical_pairs.groupBy(BUSINESS_PAIR).count()
    )
    matched = support.join(broadcast_if_small(increments, n_increments), BUSINESS_PAIR)
    updated = materialize(matched.selectExpr(*BUSINESS_PAIR, "n + count AS n", "old_n"))
    unmatched = increments.join(
        broadcast_if_small(updated, n_increments), BUSINESS_PAIR, "left_anti"
    )
    return (
        updated.unionByName(
            _recount_support(unmatched.select(BUSINESS_PAIR), all_ratings).filter(
                f"n >= {MIN_COMMON_RATERS}"
            )
        ),
        False,
    )


def _recount_support(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count each pair's common raters by looking up the less-rated business's raters in the other's ratings."""
    business_ids = materialize_lookup(
        pairs.selectExpr(
            "explode(array(business_a, business_b)) AS business_id"
        ).distinct()
    )
    rating_counts = materialize_lookup(
        ratings.join(business_ids, "business_id").groupBy("business_id").count()
    )
    counts_a = rating_counts.toDF("business_a", "n_a")
    counts_b = rating_counts.toDF("business_b", "n_b")
    pairs_with_counts = pairs.join(counts_a, "business_a").join(counts_b, "business_b")
    oriented_pairs = pairs_with_counts.selectExpr(
        "if(n_a <= n_b, business_a, business_b) AS smaller",
        "if(n_a <= n_b, business_b, business_a) AS business_id",
    )
    probe_ratings = ratings.selectExpr(
        "user_id", "business_id AS smaller", "initial AS also_initial"
    )
    probes = probe_ratings.join(
        broadcast_if_small(*materialize_counted(oriented_pairs)), "smaller"
    )
    co_ratings = ratings.join(
        broadcast_if_small(*materialize_counted(probes)), PAIR_KEY
    )
    pair_cols = expr("least(smaller, business_id) AS business_a"), expr(
        "greatest(smaller, business_id) AS business_b"
    )
    return co_ratings.groupBy(*pair_cols).agg(
        expr("count(*) AS n"), expr("count_if(initial AND also_initial) AS old_n")
    )
