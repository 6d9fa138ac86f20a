"""Predict ratings from a weighted vote of item neighbours, falling back to a mean when the vote is too weak.

A target is a user-business pair identified by the keys ``(rater, a)``. A neighbour is a business ``b`` with the
user's rating ``stars_b``, the co-rater count ``n`` and a similarity ``weight``. The neighbour DataFrames come from
``rated_links``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from starcast.functions.numeric import EPSILON, quantize
from starcast.functions.stars import DEFAULT_STARS
from starcast.operators.ordering import top_k
from starcast.operators.similarity import MIN_COMMON_RATERS

TARGET_KEY = ["rater", "a"]

# Prediction branches, in order of precedence.
BRANCHES = (
    "default",
    "cold_user",
    "cold_item",
    "no_neighbors",
    "few_neighbors",
    "gated",
    "weighted",
)
COLD_START_BRANCHES = BRANCHES[:3]


@dataclass(frozen=True)
class VoteRule:
    """Parameters for selecting neighbours and accepting their weighted vote.

    The defaults are deliberately conservative: the five *lowest*-weighted neighbours vote, and their weighted
    rating sum must exceed 25. The vote therefore replaces the business mean only if even the least similar
    neighbours agree strongly. ``NEAREST_RULE`` is the standard method (Sarwar et al., WWW 2001).

    Attributes:
        k: Number of voting neighbours. Targets with fewer use the fallback.
        min_common: Minimum number of co-raters for a rated business to qualify as a neighbour.
        lowest: Whether to select the lowest weights instead of the highest.
        gate: Threshold that the sum of weight times stars must exceed for the vote to be accepted.
        default: Prediction used when neither the user nor the business has a rating.
    """

    k: int = 5
    min_common: int = MIN_COMMON_RATERS
    lowest: bool = True
    gate: float = 25.0
    default: float = DEFAULT_STARS

    def __post_init__(self) -> None:
        if self.k < 1 or self.min_common < 1 or self.gate < 0:
            raise ValueError(
                "k and min_common must be at least 1, and the gate must not be negative."
            )

    @property
    def sign(self) -> int:
        """Weight multiplier that ranks the voting neighbours first in an ascending sort."""
        return 1 if self.lowest else -1

    def least_weight(self, max_weight: float, max_stars: int) -> float:
        """Return a strict lower bound on each absolute weight in an accepted vote.

        Given the maximum absolute weight and rating, this is the weight one neighbour needs for the vote to pass
        the gate when all others contribute the maximum, minus a rounding tolerance.
        """
        return (
            self.gate / max(max_stars, 1) - (self.k - 1) * max_weight - 1000 * EPSILON
        )


CONSERVATIVE_RULE = VoteRule()
NEAREST_RULE = VoteRule(lowest=False, gate=EPSILON)


def select_voters(
    neighbors: Sequence[DataFrame], rules: Collection[VoteRule]
) -> DataFrame:
    """Select the top-k neighbours for all rules, with a ``neighbor_rank`` per distinct ``(min_common, sign)``."""
    return reduce(
        DataFrame.unionByName,
        (_rank_neighbors(df, rules).drop("part") for df in neighbors),
    )


def count_neighbors(neighbors: Sequence[DataFrame], min_common: int) -> DataFrame:
    """Per target the ``count`` of its neighbours with ``min_common`` shared raters."""
    count_dfs = (
        df.filter(f"n >= {min_common}").groupBy(_target_group_columns(df)).count()
        for df in neighbors
    )
    return reduce(DataFrame.unionByName, (df.drop("part") for df in count_dfs))


def _target_group_columns(neighbors: DataFrame) -> list[str]:
    """Return the grouping columns. Each target has one ``part``; including it lets Spark avoid a shuffle."""
    return [*TARGET_KEY, "part"] if "part" in neighbors.columns else TARGET_KEY


def _rank_neighbors(neighbors: DataFrame, rules: Collection[VoteRule]) -> DataFrame:
    target_cols = _target_group_columns(neighbors)
    rankings = sorted({(rule.min_common, rule.sign) for rule in rules})
    # Lead with a hash of the target: Spark sorts fastest when the first sort key has high cardinality.
    partition_cols = ["spread", *target_cols]
    extra_exprs = [f"xxhash64({', '.join(TARGET_KEY)}) AS spread"]
    if len(rankings) == 1:
        ((min_common, sign),) = rankings
        extra_exprs += [f"{min_common} AS min_common", f"{sign} AS sign"]
    else:
        stack_args = ", ".join(f"{min_common}, {sign}" for min_common, sign in rankings)
        extra_exprs += [f"stack({len(rankings)}, {stack_args}) AS (min_common, sign)"]
        partition_cols += ["min_common", "sign"]
    eligible = neighbors.selectExpr(
        *target_cols, "b", "stars_b", "n", "weight", *extra_exprs
    ).filter("n >= min_common")
    order_cols = [quantize(expr("sign * weight")), "b"]
    return top_k(
        eligible,
        partition_cols,
        order_cols,
        max(rule.k for rule in rules),
        "neighbor_rank",
    )


def aggregate_votes(
    neighbors: Sequence[DataFrame], rules: Mapping[str, VoteRule]
) -> DataFrame:
    """Aggregate the votes into one struct per target and named rule.

    Each struct holds the count ``voters``, the weighted rating sum ``num`` and the sum of absolute weights ``den``.
    """
    agg_exprs = []
    for name, rule in rules.items():
        voter_filter = f"FILTER (WHERE min_common = {rule.min_common} AND sign = {rule.sign} AND neighbor_rank <= {rule.k})"
        fields = f"count(*) {voter_filter} AS voters, sum(weight * stars_b) {voter_filter} AS num, sum(abs(weight)) {voter_filter} AS den"
        agg_exprs.append(expr(f"struct({fields}) AS {name}"))
    vote_dfs = (
        _rank_neighbors(df, rules.values())
        .groupBy("spread", *_target_group_columns(df))
        .agg(*agg_exprs)
        for df in neighbors
    )
    return reduce(DataFrame.unionByName, (df.drop("spread", "part") for df in vote_dfs))


def aggregate_gated_votes(
    neighbors: Sequence[DataFrame], rules: Mapping[str, VoteRule]
) -> DataFrame:
    """Run ``aggregate_votes`` and null out the sums of rejected votes, which ``predict_from_vote`` does not need."""

    def mask_rejected_sums(vote_col: str, rule: VoteRule) -> Column:
        sums = (
            when(_passes_gate(vote_col, rule), col(f"{vote_col}.{name}")).alias(name)
            for name in ("num", "den")
        )
        return struct(f"{vote_col}.voters", *sums).alias(vote_col)

    return aggregate_votes(neighbors, rules).select(
        *TARGET_KEY, *(mask_rejected_sums(name, rule) for name, rule in rules.items())
    )


def _passes_gate(vote_col: str, rule: VoteRule) -> Column:
    return expr(f"{vote_col}.voters = {rule.k}") & (
        quantize(f"{vote_col}.num") > quantize(lit(rule.gate))
    )


def fallback_mean(default: float = DEFAULT_STARS) -> Column:
    """Return the fallback prediction: the first non-null of ``business_mean``, ``user_mean`` and ``default``."""
    return expr(f"coalesce(business_mean, user_mean, {default}D)")


def predict_from_vote(vote_col: str, rule: VoteRule) -> Column:
    """Build the ``(branch, cf_pred)`` struct from the user mean, the business mean and the vote.

    The column named by ``vote_col`` is null for targets without neighbours.
    """
    is_accepted = _passes_gate(vote_col, rule)
    fallback_branch = expr(
        f"""CASE WHEN user_mean IS NULL AND business_mean IS NULL THEN 'default'
                 WHEN user_mean IS NULL THEN 'cold_user'
                 WHEN business_mean IS NULL THEN 'cold_item'
                 WHEN coalesce({vote_col}.voters, 0) = 0 THEN 'no_neighbors'
                 WHEN {vote_col}.voters < {rule.k} THEN 'few_neighbors'
                 ELSE 'gated' END"""
    )
    weighted_mean = expr(f"try_divide({vote_col}.num, {vote_col}.den)")
    return struct(
        when(is_accepted, "weighted").otherwise(fallback_branch).alias("branch"),
        when(is_accepted, weighted_mean)
        .otherwise(fallback_mean(rule.default))
        .alias("cf_pred"),
    )
