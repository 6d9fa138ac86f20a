"""Per-business and per-user rating aggregates, and a mean-based baseline predictor.

Totals are aggregated and joined back rather than computed in a window, which would cause skew by sending
all ratings of a popular business to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starcast.functions.stars import DEFAULT_STARS
from starcast.operators.cleaning import PAIR_KEY
from starcast.operators.ids import DICTIONARY_KEY, KINDS, unpivot_ids
from starcast.operators.ordering import number_within
from starcast.runtime import materialize_lookup

RATERS_PER_BLOCK = 1000


def means_by(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``(group_cols..., n, total, mean_stars)`` for each group of ratings."""
    totals = ratings.groupBy(*group_cols).agg(
        expr("count(*) AS n"), expr("sum(stars) AS total")
    )
    return totals.withColumn("mean_stars", expr("total / n"))


def center_ratings(ratings: DataFrame) -> DataFrame:
    """Return each rating with its business mean and its mean-centered value."""
    means = means_by(ratings, "business_id").selectExpr(
        "business_id", "mean_stars AS business_mean"
    )
    return ratings.join(materialize_lookup(means), "business_id").selectExpr(
        *PAIR_KEY, "stars", "business_mean", "stars - business_mean AS centered"
    )


def leave_one_out_means(ratings: DataFrame) -> DataFrame:
    """Return each rating with its leave-one-out business and user means; null if there are no other ratings."""
    return _with_totals(ratings, ratings).selectExpr(
        *PAIR_KEY,
        "stars",
        "try_divide(business_total - stars, business_n - 1) AS business_mean",
        "try_divide(user_total - stars, user_n - 1) AS user_mean",
    )


def mean_estimates(
    pairs: DataFrame, ratings: DataFrame, default: float = DEFAULT_STARS
) -> DataFrame:
    """Add ``estimate`` (business mean, falling back to user mean, then ``default``) and its source, ``basis``."""
    return _with_totals(pairs, ratings).selectExpr(
        *pairs.columns,
        "CASE WHEN business_n > 0 THEN 'business' WHEN user_n > 0 THEN 'user' ELSE 'default' END AS basis",
        f"coalesce(business_total / business_n, user_total / user_n, {default}D) AS estimate",
    )


def flag_cold_start(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Flag whether each user, business and pair appears in ``ratings``, which may contain duplicate pairs."""
    matched_pairs = (
        pairs.select(PAIR_KEY)
        .distinct()
        .join(ratings.select(PAIR_KEY).distinct(), PAIR_KEY)
    )
    rated_lookup = materialize_lookup(matched_pairs.withColumn("rated", lit(True)))
    return (
        _with_totals(pairs, ratings)
        .join(rated_lookup, PAIR_KEY, "left")
        .selectExpr(
            *pairs.columns,
            "user_n IS NOT NULL AS user_known",
            "business_n IS NOT NULL AS business_known",
            "rated IS NOT NULL AS already_rated",
        )
    )


def user_histories(ratings: DataFrame) -> DataFrame:
    """Return one row per user with their mean and parallel arrays of business IDs and stars, sorted by business ID.

    Each user's history must fit in a single row. No other operator requires this format.
    """
    histories = ratings.groupBy("user_id").agg(
        expr("count(*) AS n"),
        expr("sum(stars) AS total"),
        expr("sort_array(collect_list(struct(business_id, stars))) AS history"),
    )
    return histories.selectExpr(
        "user_id",
        "n",
        "total",
        "total / n AS mean_stars",
        "history.business_id AS business_ids",
        "history.stars",
    )


def rater_blocks(ratings: DataFrame, block_size: int = RATERS_PER_BLOCK) -> DataFrame:
    """Split each business's raters and their stars into numbered blocks of up to ``block_size``, sorted by user ID."""
    numbered = number_within(
        ratings.select(*PAIR_KEY, "stars"), "business_id", ["user_id"], "place"
    )
    blocks = numbered.groupBy(
        "business_id", expr(f"int(place div {block_size}) AS block_no")
    ).agg(expr("sort_array(collect_list(struct(user_id, stars))) AS raters"))
    return blocks.selectExpr(
        "business_id",
        "block_no",
        "size(raters) AS n",
        "raters.user_id AS user_ids",
        "raters.stars",
    )


def _with_totals(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``<kind>_n`` and ``<kind>_total`` for users and businesses, computed in a single pass over the ratings."""
    totals = materialize_lookup(
        means_by(unpivot_ids(ratings, "stars"), *DICTIONARY_KEY).drop("mean_stars")
    )
    for kind in KINDS:
        alias_exprs = f"id AS {kind}_id", f"n AS {kind}_n", f"total AS {kind}_total"
        pairs = pairs.join(
            totals.filter(f"kind = '{kind}'").selectExpr(*alias_exprs),
            f"{kind}_id",
            "left",
        )
    return pairs
