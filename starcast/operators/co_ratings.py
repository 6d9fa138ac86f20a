"""Aggregate co-ratings for business pairs, the only step that is not linear in the number of ratings.

A user with d ratings contributes to d(d - 1)/2 business pairs. Four optimizations limit the cost without changing
the result:

* Businesses with too few raters to reach the minimum support are filtered out first.
* Long rating histories are split into tiles across tasks, so no task pairs more than about
  ``TILE`` by ``TILE`` ratings of one user.
* Most pairs fall below the minimum support, so pairs are not shuffled. Each is assigned to its business with fewer
  ratings, which receives the rest of its raters' histories as packed arrays and aggregates its pairs within the
  partition. Popular businesses are salted to avoid skew.
* Heavy raters, who would dominate the pair count, are excluded from pair generation. Each business holds back its
  heaviest raters, fewer than the minimum support, so every qualifying pair is still generated by another
  rater. The held-back ratings are then joined to the candidate pairs. This is the prefix filter of
  set-similarity joins (Chaudhuri, Ganti and Kaushik, ICDE 2006).
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from starcast.operators.ids import filter_by_keys
from starcast.operators.matrix import RatingPacker, RatingMatrix
from starcast.operators.ordering import top_k
from starcast.runtime import (
    broadcast_if_small,
    materialize,
    materialize_counted,
    materialize_lookup,
    task_count,
)

TILE = 1024
PAIRS_PER_TASK = 250_000

# Each task keeps the aggregation buffers for all of its pairs in memory.
SUMS_PER_TASK = 500_000
RATERS_PER_PART = 10_000

# A user is a heavy rater once their squared rating count exceeds this multiple of the total rating count.
DOMINANCE = 32

# One common rater's contribution to each of a pair's sums. The sums are integers, so they are exact,
# independent of aggregation order, and allow a rater's contribution to be subtracted later.
SUM_TERMS = {
    "n": "1",
    "sum_a": "stars_a",
    "sum_b": "stars_b",
    "sum_aa": "stars_a * stars_a",
    "sum_bb": "stars_b * stars_b",
    "sum_ab": "stars_a * stars_b",
}


@dataclass(frozen=True)
class HeavyRaterLookup:
    """Selects the ratings to hold back from pair generation and look up afterwards.

    Each business holds back its top ``raters`` raters by rating count, among those with over ``longer_than`` ratings.
    """

    raters: int
    longer_than: int


def co_rating_sums(
    matrix: RatingMatrix,
    min_common: int,
    around: DataFrame | None = None,
    hold_back: HeavyRaterLookup | None = None,
    terms: Mapping[str, str] = SUM_TERMS,
) -> DataFrame:
    """The ``terms`` summed for every two businesses, keys ``a < b``, with ``min_common`` shared raters.

    Args:
        around: Rows with a ``business_id``. If given, only pairs with one of these businesses are computed.
        hold_back: Overrides which ratings are looked up. It changes the cost and never the result.
        terms: SQL over ``stars_a`` and ``stars_b`` for each sum. It must include the count ``n``.
    """
    heavy_threshold, n_heavy_raters, n_pairs = _estimate_pairing_load(matrix)
    hold_back = hold_back or HeavyRaterLookup(
        raters=min(n_heavy_raters, min_common - 1), longer_than=heavy_threshold
    )
    if not 0 <= hold_back.raters < min_common:
        raise ValueError("A business must hold back fewer raters than a pair needs.")
    cells = _flag_requested_businesses(matrix, around).filter(
        f"business_n >= {min_common} AND user_n > 1"
    )
    n_popular = matrix.businesses.filter(f"business_n > {RATERS_PER_PART}").count()
    aggregator = _PairAggregator(RatingPacker.of(matrix), n_pairs, terms, n_popular)
    if hold_back.raters:
        return _sums_with_lookups(cells, aggregator, min_common, hold_back)
    return aggregator.sums(cells, min_common)


def history_block_id(business_col: str) -> Column:
    """Hash ``business_col`` to a block of the user's rating history. Each block has about ``TILE`` ratings."""
    return expr(f"int(pmod(xxhash64({business_col}), ceil(user_n / {TILE})))")


def explode_history_blocks() -> Column:
    """Generate one row per block of the user's rating history. Nearly all users have a single block."""
    return expr(f"explode(sequence(0, int(ceil(user_n / {TILE})) - 1))")


def _estimate_pairing_load(matrix: RatingMatrix) -> tuple[int, int, float]:
    """Return the heavy-rater threshold, the number of users above it and the estimated number of remaining pairs."""
    threshold = max(TILE, math.isqrt(DOMINANCE * matrix.n_ratings))
    if matrix.longest_history <= threshold:
        return threshold, 0, matrix.history_squares / 2
    agg_exprs = (
        f"count_if(user_n > {threshold})",
        f"sum(pow(least(user_n, {threshold}), 2)) / 2",
    )
    return threshold, *matrix.users.selectExpr(*agg_exprs).first()


def _flag_requested_businesses(
    matrix: RatingMatrix, around: DataFrame | None
) -> DataFrame:
    if around is None:
        return matrix.cells.withColumn("wanted", lit(True))
    requested = materialize_lookup(
        filter_by_keys(matrix.businesses, "business_id", around).selectExpr(
            "business", "true AS wanted"
        )
    )
    return matrix.cells.join(requested, "business", "left").fillna({"wanted": False})


@dataclass(frozen=True)
class _PairAggregator:
    """Sums ``terms`` over about ``n_pairs`` rating pairs, salting the ``n_popular`` most-rated businesses.

    Partition counts are explicit because adaptive query execution would size tasks by their small, packed input.
    """

    packing: RatingPacker
    n_pairs: float
    terms: Mapping[str, str]
    n_popular: int

    def sums(self, cells: DataFrame, min_common: int) -> DataFrame:
        """The sums of the pairs that have a wanted business and ``min_common`` shared raters in ``cells``.

        Only a pair of two popular businesses is summed in parts, so no other is shuffled to be added up.
        """
        unsalted_sums = self._sums_in_place(
            self._partners(cells).filter("part = 0")
        ).filter(f"n >= {min_common}")
        if self.n_popular < 2:
            return unsalted_sums
        partial_sums = self._sums_in_place(
            self._partners(cells.filter(f"business_n > {RATERS_PER_PART}"))
        )
        return unsalted_sums.unionByName(self.add_up(partial_sums, min_common))

    def _sums_in_place(self, packed_ratings: DataFrame) -> DataFrame:
        n_partitions = task_count(
            packed_ratings.sparkSession, self.n_pairs * len(self.terms), SUMS_PER_TASK
        )
        partitioned = packed_ratings.repartition(n_partitions, "business", "part")
        co_ratings = self.packing.unpack(partitioned, "partners").selectExpr(
            "business",
            "part",
            "b",
            "if(business < b, stars, stars_b) AS stars_a",
            "if(business < b, stars_b, stars) AS stars_b",
        )
        # coalesce makes the terms non-nullable, which shortens Spark's generated aggregation code.
        agg_exprs = (
            expr(f"sum(coalesce({term}, 0)) AS {name}")
            for name, term in self.terms.items()
        )
        partial_sums = co_ratings.groupBy("business", "part", "b").agg(*agg_exprs)
        return partial_sums.selectExpr(
            "least(business, b) AS a", "greatest(business, b) AS b", *self.terms
        )

    def add_up(self, partial_sums: DataFrame, min_common: int) -> DataFrame:
        """The totals of the pairs that reach ``min_common`` shared raters."""
        totals = partial_sums.groupBy("a", "b").agg(
            *(expr(f"sum({name}) AS {name}") for name in self.terms)
        )
        return totals.filter(f"n >= {min_common}")

    def _partners(self, cells: DataFrame) -> DataFrame:
        """For each rating and tile, collect the same user's ratings of businesses with more ratings.

        ``part`` is the salt, or 0 for an unsalted business.
        """
        tile_keys = ["rater", "row", "column"]
        blocks = cells.select(
            "*",
            history_block_id("business").alias("block"),
            explode_history_blocks().alias("other"),
        )
        tiled = blocks.withColumns(
            {"row": least("block", "other"), "column": greatest("block", "other")}
        )
        cell_cols = "business_n", "business", "stars", "block", "wanted"
        tiles = (
            tiled.select(*tile_keys, *cell_cols)
            .repartition(
                task_count(cells.sparkSession, self.n_pairs, PAIRS_PER_TASK), *tile_keys
            )
            .groupBy(tile_keys)
            .agg(
                sort_array(collect_list(struct(*cell_cols, self.packing.pack()))).alias(
                    "cells"
                )
            )
        )
        pair_condition = "(row = column OR other.block != cell.block) AND (cell.wanted OR other.wanted)"
        n_salts_sql = f"ceil(cell.business_n / {RATERS_PER_PART})"
        rating_sql = f"""struct(
            cell.business AS business,
            cell.stars AS stars,
            int(if({n_salts_sql} = 1, 0, 1 + pmod(xxhash64(rater), {n_salts_sql}))) AS part,
            if(row = column AND cell.wanted,
               slice(entries, place + 2, size(cells)),
               filter(slice(cells, place + 2, size(cells)), other -> {pair_condition}).entry) AS partners)"""
        inline_sql = f"inline(transform(cells, (cell, place) -> {rating_sql}))"
        return (
            tiles.withColumn("entries", col("cells.entry"))
            .selectExpr(inline_sql)
            .filter("size(partners) > 0")
        )


def _sums_with_lookups(
    cells: DataFrame,
    aggregator: _PairAggregator,
    min_common: int,
    hold_back: HeavyRaterLookup,
) -> DataFrame:
    """Generate candidate pairs without the held-back ratings, then join those ratings back to complete the sums.

    Candidates are the pairs that can still reach ``min_common``. All businesses rank their raters in the same order,
    so any two businesses together hold back at most ``hold_back.raters`` of their common raters.
    """
    is_heavy = expr(f"user_n > {hold_back.longer_than}")
    heavy = cells.filter(is_heavy)
    join_keys = ["rater", "business"]
    top_raters = top_k(
        heavy, ["business"], [desc("user_n"), "rater"], hold_back.raters, "place"
    )
    heavy, n_heavy = materialize_counted(
        heavy.join(top_raters.select(*join_keys, "place"), join_keys, "left")
    )
    held_back = heavy.filter("place IS NOT NULL")
    included = heavy.filter("place IS NULL").drop("place")
    candidates = materialize(
        aggregator.sums(
            cells.filter(~is_heavy).unionByName(included), min_common - hold_back.raters
        )
    )

    def build_lookup(ratings: DataFrame, key: str) -> DataFrame:
        return broadcast_if_small(
            ratings.selectExpr("rater", f"business AS {key}", f"stars AS stars_{key}"),
            n_heavy,
        )

    pairs = candidates.select("a", "b")
    held_by_a = pairs.join(build_lookup(held_back, "a"), "a").join(
        build_lookup(heavy, "b"), ["rater", "b"]
    )
    held_by_b_only = pairs.join(build_lookup(held_back, "b"), "b").join(
        build_lookup(included, "a"), ["rater", "a"]
    )
    term_exprs = (f"{term} AS {name}" for name, term in aggregator.terms.items())
    held_back_terms = held_by_a.unionByName(held_by_b_only).selectExpr(
        "a", "b", *term_exprs
    )
    return aggregator.add_up(candidates.unionByName(held_back_terms), min_common)
