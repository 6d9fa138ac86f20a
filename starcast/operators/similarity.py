"""How alike two businesses are rated: the cosine, over their shared raters, of mean-centred ratings.

Each business is centred on the mean of all its ratings, not only the shared ones, so this is not ``corr``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, when

from starcast.functions.numeric import EPSILON, quantize, snap_to_zero
from starcast.operators.co_ratings import HeavyRaterLookup, co_rating_sums
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ordering import top_k

# Minimum number of common raters for a similarity to be meaningful.
MIN_COMMON_RATERS = 3

# Number of similar businesses to keep per business.
TOP_K_SIMILAR = 10

BUSINESS_PAIR = ["business_a", "business_b"]

# For histories up to this length, generating pairs is cheaper than a lookup.
SHORT_HISTORY_LENGTH = 64


@dataclass(frozen=True)
class Weighting:
    """Maps similarities to neighbour weights, boosting positive values and damping negative ones."""

    boost: float = 1.1
    damp: float = 0.1

    def weight(self, sim: Column) -> Column:
        """Return the weight for a similarity."""
        return sim * when(sim < 0, self.damp).otherwise(self.boost)

    @property
    def most(self) -> float:
        """The maximum absolute weight."""
        return max(abs(self.boost), abs(self.damp))


def with_business_ids_and_means(sums: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Add the ids ``business_a`` and ``business_b`` and the means ``mean_a`` and ``mean_b`` to pair sums."""
    for key in ("a", "b"):
        columns = (
            f"business AS {key}",
            f"business_id AS business_{key}",
            f"business_total / business_n AS mean_{key}",
        )
        sums = sums.join(matrix.business_lookup(*columns), key)
    return sums


def with_similarity(sums: DataFrame, weighting: Weighting = Weighting()) -> DataFrame:
    """Add ``sim``, ``weight`` and the centred sums ``xy``, ``xx`` and ``yy`` to pair sums that include means.

    Each centred sum is the scatter around the common raters' mean plus a correction for its offset from the overall
    mean. Neither term suffers catastrophic cancellation, and zero-variance ratings give exactly zero.
    """

    def build_centred_sum(x: str, y: str) -> Column:
        scatter = f"double(n) * sum_{x}{y} - double(sum_{x}) * sum_{y}"
        return expr(
            f"({scatter} + (sum_{x} - n * mean_{x}) * (sum_{y} - n * mean_{y})) / n"
        )

    return (
        sums.withColumns(
            {
                "xy": build_centred_sum("a", "b"),
                "xx": build_centred_sum("a", "a"),
                "yy": build_centred_sum("b", "b"),
            }
        )
        .withColumn("sim", expr("coalesce(try_divide(xy, sqrt(xx * yy)), 0)"))
        .withColumn("weight", weighting.weight(col("sim")))
    )


def pair_sums(
    matrix: RatingMatrix,
    min_common: int = MIN_COMMON_RATERS,
    around: DataFrame | None = None,
    hold_back: HeavyRaterLookup | None = None,
) -> DataFrame:
    """Return ``co_rating_sums`` joined with the ids and means of both businesses."""
    return with_business_ids_and_means(
        co_rating_sums(matrix, min_common, around, hold_back), matrix
    )


def pair_support(
    matrix: RatingMatrix, min_common: int = MIN_COMMON_RATERS
) -> DataFrame:
    """``(business_a, business_b, n)`` for every two businesses with at least ``min_common`` shared raters."""
    return pair_sums(matrix, min_common).select(*BUSINESS_PAIR, "n")


def similarities(
    matrix: RatingMatrix,
    min_common: int = MIN_COMMON_RATERS,
    weighting: Weighting = Weighting(),
    around: DataFrame | None = None,
    hold_back: HeavyRaterLookup | None = None,
) -> DataFrame:
    """Return ``(business_a, business_b, n, xy, xx, yy, sim, weight)`` for pairs that meet the minimum support.

    The smaller id comes first. See ``co_rating_sums`` for ``around`` and ``hold_back``.
    """
    sums = pair_sums(matrix, min_common, around, hold_back)
    metric_cols = (
        snap_to_zero(name).alias(name) for name in ("xy", "xx", "yy", "sim", "weight")
    )
    return with_similarity(sums, weighting).select(*BUSINESS_PAIR, "n", *metric_cols)


def filter_by_min_similarity(pairs: DataFrame, min_sim: float) -> DataFrame:
    """Return the pairs with a similarity of at least ``min_sim``."""
    return pairs.filter(quantize("sim") >= quantize(lit(min_sim)))


def find_strong_pairs(
    matrix: RatingMatrix, min_common: int = 10, min_sim: float = 0.7
) -> DataFrame:
    """Find pairs with high support and high similarity without building the full similarity table.

    A high support threshold lets candidate generation skip several raters per business. The longest histories,
    which dominate its cost, are then only looked up for pairs that already share three less active raters.
    """
    heavy_lookup = HeavyRaterLookup(
        raters=max(min_common - MIN_COMMON_RATERS, 0), longer_than=SHORT_HISTORY_LENGTH
    )
    return filter_by_min_similarity(
        similarities(
            matrix, min_common, hold_back=heavy_lookup if heavy_lookup.raters else None
        ),
        min_sim,
    )


def top_k_similar(sums: DataFrame, k: int = TOP_K_SIMILAR) -> DataFrame:
    """Return the ``k`` nearest neighbours per business as ``(business, partner, n, sim, place)``, using internal keys.

    ``sums`` holds pair sums and means. Only positive similarities are kept, and ties favour more common raters.
    """
    pairs = with_similarity(sums).filter((col("sim") > EPSILON) & expr("a != b"))
    symmetric_pairs = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (business, partner)", "n", "sim"
    )
    return top_k(
        symmetric_pairs,
        ["business"],
        [quantize("sim").desc(), desc("n"), "partner"],
        k,
        "place",
    )


def top_k_similar_by_id(matrix: RatingMatrix, k: int = TOP_K_SIMILAR) -> DataFrame:
    """Return ``top_k_similar`` with business ids: ``(business_id, similar_rank, similar_id, n_shared, sim)``."""
    return (
        top_k_similar(pair_sums(matrix), k)
        .join(matrix.business_lookup("business", "business_id"), "business")
        .join(
            matrix.business_lookup("business AS partner", "business_id AS similar_id"),
            "partner",
        )
        .selectExpr(
            "business_id", "place AS similar_rank", "similar_id", "n AS n_shared", "sim"
        )
    )
