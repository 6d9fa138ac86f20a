"""Collaborative filtering models fitted by alternating updates: user and business offsets (biases), and latent factors.

Each step joins the ratings to the fixed side's current parameters and aggregates by user or business. Large groups
are partially aggregated across many tasks, so even a business with a third of all ratings causes no skew.
MLlib's ALS would put all of that business's ratings in one block, and is limited to 32-bit ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, lit

from starcast.functions.numeric import snap_to_zero
from starcast.functions.stars import clamp_stars
from starcast.operators.matrix import RatingMatrix
from starcast.runtime import (
    is_broadcastable,
    materialize,
    materialize_lookup,
    task_count,
)

# L2 regularization for offsets, equivalent to this many extra ratings with zero residual per user or business.
OFFSET_PENALTY = 5.0

# Factor regularization also scales with the rating count (Zhou et al., AAIM 2008). Otherwise the factors of a very
# popular business would be almost unconstrained and could overfit the noise in each of its raters.
PENALTY_PER_RATING = 0.1

RATINGS_PER_TASK = 50_000

# Maximum number of ratings per user or business that are shuffled to a single task.
LARGEST_GROUP = 10_000


@dataclass(frozen=True)
class OffsetModel:
    """Predicts stars as the global mean plus a user offset and a business offset."""

    matrix: RatingMatrix
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls, matrix: RatingMatrix, iterations: int = 10, penalty: float = OFFSET_PENALTY
    ) -> OffsetModel:
        """Starting from zero, refit all business offsets and then all user offsets, ``iterations`` times."""
        if iterations < 1:
            raise ValueError("At least one iteration is needed.")

        def fit_offsets(key: str, residuals: DataFrame) -> DataFrame:
            offset_sql = f"sum(stars - {matrix.mean_stars!r}D - shift) / (count(*) + {penalty}D) AS shift"
            return residuals.groupBy(key).agg(expr(offset_sql))

        with_user_offsets = matrix.cells.withColumn("shift", lit(0.0))
        for _ in range(iterations):
            businesses = materialize_lookup(fit_offsets("business", with_user_offsets))
            users = materialize_lookup(
                fit_offsets("rater", matrix.cells.join(businesses, "business"))
            )
            with_user_offsets = matrix.cells.join(users, "rater")
        return cls(
            matrix,
            users.toDF("rater", "user_offset"),
            businesses.toDF("business", "business_offset"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the predicted ``stars`` and both offsets. An id with no ratings gets an offset of 0."""
        offset_cols = ["user_offset", "business_offset"]
        joined = (
            self.matrix.locate(pairs)
            .join(self.users, "rater", "left")
            .join(self.businesses, "business", "left")
        )
        stars = clamp_stars(
            expr(f"{self.matrix.mean_stars!r}D + user_offset + business_offset")
        )
        return joined.fillna(0.0, offset_cols).select(
            *pairs.columns,
            *(snap_to_zero(name).alias(name) for name in offset_cols),
            stars.alias("stars"),
        )


@dataclass(frozen=True)
class FactorModel:
    """Predicts stars as the global mean plus both offsets and the dot product of the user and business factors.

    Attributes:
        users: ``(user_id, user_offset, user_factors)``.
        businesses: ``(business_id, business_offset, business_factors)``; the offset includes the global mean.
    """

    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls,
        matrix: RatingMatrix,
        rank: int = 10,
        iterations: int = 4,
        penalty: float = 12.0,
        seed: int = 42,
    ) -> FactorModel:
        """Fit by alternating least squares with offsets (Koren, Bell and Volinsky, IEEE Computer 2009)."""
        if iterations < 1 or penalty <= 0:
            raise ValueError(
                "At least one iteration and a positive penalty are needed."
            )
        mean = f"{matrix.mean_stars!r}D"
        initial_weights = [
            f"(business_total - business_n * {mean}) / (business_n + {OFFSET_PENALTY}D)"
        ]
        initial_weights += [
            f"xxhash64({seed}, {index}, business_id) / pow(2, 64)"
            for index in range(rank)
        ]
        businesses = matrix.businesses.selectExpr(
            "business", f"array({', '.join(initial_weights)}) AS weights"
        )
        penalties = [OFFSET_PENALTY] + [penalty] * rank
        n_partitions = task_count(matrix.spark, matrix.n_ratings, RATINGS_PER_TASK)

        def fit_weights(
            key: str,
            count_col: str,
            join_key: str,
            fixed_weights: DataFrame,
            n_fixed: int,
        ) -> DataFrame:
            cells = matrix.cells.selectExpr(
                key, join_key, "stars", f"{count_col} > {LARGEST_GROUP} AS large"
            )
            joined = _with_weights(
                cells, key, join_key, fixed_weights, n_fixed * rank, n_partitions
            )
            return _solve(
                [df.withColumn("centred", expr(f"stars - {mean}")) for df in joined],
                key,
                penalties,
            )

        for _ in range(iterations):
            users = fit_weights(
                "rater", "user_n", "business", businesses, matrix.n_businesses
            )
            businesses = fit_weights(
                "business", "business_n", "rater", users, matrix.n_users
            )
        factors_sql = f"slice(weights, 2, {rank})"
        return cls(
            matrix.users.join(users, "rater").selectExpr(
                "user_id", "weights[0] AS user_offset", f"{factors_sql} AS user_factors"
            ),
            matrix.businesses.join(businesses, "business").selectExpr(
                "business_id",
                f"{mean} + weights[0] AS business_offset",
                f"{factors_sql} AS business_factors",
            ),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the predicted ``stars``, which is null unless both the user and the business have factors."""
        joined = pairs.join(self.users, "user_id", "left").join(
            self.businesses, "business_id", "left"
        )
        dot_product = "aggregate(zip_with(user_factors, business_factors, (x, y) -> x * y), 0D, (x, y) -> x + y)"
        stars = clamp_stars(expr(f"user_offset + business_offset + {dot_product}"))
        return joined.select(*pairs.columns, stars.alias("stars"))


def _with_weights(
    cells: DataFrame,
    key: str,
    join_key: str,
    fixed_weights: DataFrame,
    n_factors: int,
    n_partitions: int,
) -> list[DataFrame]:
    """Join ``cells`` to the fixed side's ``weights``. Return regular groups partitioned by ``key``, then ``large`` ones.

    A group's partial aggregates are several times the size of one rating with its weights. Regular groups are therefore
    repartitioned and solved locally; only large groups benefit from partial aggregation before the shuffle.
    """
    regular = cells.filter("NOT large")
    large = cells.filter("large")
    if is_broadcastable(fixed_weights, n_factors):
        return [
            df.join(broadcast(fixed_weights), join_key)
            for df in (regular.repartition(n_partitions, key), large)
        ]
    # A sort-merge join emits rows with the same weights consecutively, so they compress well in the shuffle.
    fixed_weights = fixed_weights.hint("merge")
    return [
        regular.join(fixed_weights, join_key).repartition(n_partitions, key),
        large.join(fixed_weights, join_key),
    ]


def _solve(ratings: Sequence[DataFrame], key: str, penalties: list[float]) -> DataFrame:
    """Solve a ridge regression per ``key`` for its ``weights`` (offset, then factors), holding the other side fixed."""
    n_weights = len(penalties)
    rows, columns = np.triu_indices(n_weights)
    factor_cols = [f"factor_{index}" for index in range(1, n_weights)]
    # These values are never null. Making them non-nullable with coalesce keeps Spark's generated aggregation code
    # short enough to be compiled, which triples its speed.
    select_exprs = (
        key,
        "coalesce(centred - weights[0], 0) AS target",
        *(
            f"coalesce(weights[{index}], 0) AS {name}"
            for index, name in enumerate(factor_cols, start=1)
        ),
    )
    regressors = ["1D", *factor_cols]
    moments = [
        f"sum({regressors[row]} * {regressors[column]} + {PENALTY_PER_RATING if 0 < row == column else 0}D)"
        for row, column in zip(rows, columns)
    ]
    moments += [f"sum({regressor} * target)" for regressor in regressors]

    @arrow_udf("array<double>")
    def solve_normal_equations(sums: pa.Array) -> pa.Array:
        values = sums.flatten().to_numpy().reshape(len(sums), -1)
        gram_matrices = np.zeros((len(values), n_weights, n_weights))
        gram_matrices[:, rows, columns] = gram_matrices[:, columns, rows] = values[
            :, :-n_weights
        ]
        solutions = np.linalg.solve(
            gram_matrices + np.diag(penalties), values[:, -n_weights:, None]
        ).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * n_weights, solutions
        )

    agg_expr = expr(f"array({', '.join(moments)}) AS sums")
    sums = reduce(
        DataFrame.union,
        (df.selectExpr(*select_exprs).groupBy(key).agg(agg_expr) for df in ratings),
    )
    return materialize(
        sums.select(key, solve_normal_equations("sums").alias("weights"))
    )
