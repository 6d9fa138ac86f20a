"""Item-based collaborative filtering: predict a rating from the user's ratings of similar businesses.

The neighbors of a (user, business) pair are the businesses that the user rated and that have enough
common raters with the target business. The prediction is a weighted vote of the selected neighbors. If there
is no vote, or it does not meet the rule's threshold, the prediction falls back to a mean.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, try_divide, when

from starcast.functions.numeric import EPSILON, snap_to_zero
from starcast.operators.candidates import slice_by_target, rated_links
from starcast.operators.cleaning import PAIR_KEY
from starcast.operators.co_ratings import SUM_TERMS, co_rating_sums
from starcast.operators.matrix import RatingMatrix
from starcast.operators.similarity import (
    BUSINESS_PAIR,
    MIN_COMMON_RATERS,
    Weighting,
    with_business_ids_and_means,
    with_similarity,
)
from starcast.operators.voting import (
    CONSERVATIVE_RULE,
    TARGET_KEY,
    VoteRule,
    count_neighbors,
    aggregate_votes,
    predict_from_vote,
    aggregate_gated_votes,
    select_voters,
)
from starcast.runtime import (
    with_lookup_hint,
    materialize,
    materialize_counted,
    materialize_measured,
    materialize_lookup,
    transient_checkpoints,
)
from starcast.sources import files

# Below this pair-generation cost, computing all links is faster than pruning the unneeded ones.
WORTH_NARROWING = 100_000_000

_CANDIDATE_COUNT_SQL = "coalesce(sum(double(user_n)), 0)"


@dataclass(frozen=True)
class NeighborModel:
    """A rating matrix and precomputed item-item links, reusable across predictions.

    ``links`` holds the co-rating sums and means for business pairs with keys ``a <= b``. It includes
    self-links, because a business that the user has already rated is its own neighbor.
    """

    matrix: RatingMatrix
    links: DataFrame
    n_links: int
    min_common: int
    weighting: Weighting

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        min_common: int = MIN_COMMON_RATERS,
        weighting: Weighting = Weighting(),
        around: DataFrame | None = None,
    ) -> NeighborModel:
        """Fit the model by computing item-item links from cleaned ratings.

        If ``around`` is given, the model must only be queried for the businesses in that DataFrame, since links
        for other businesses may be skipped.
        """
        return cls.of(RatingMatrix.of(ratings), min_common, weighting, around)

    @classmethod
    def of(
        cls,
        matrix: RatingMatrix,
        min_common: int = MIN_COMMON_RATERS,
        weighting: Weighting = Weighting(),
        around: DataFrame | None = None,
    ) -> NeighborModel:
        """Fit the model from an existing rating matrix. See ``fit``."""
        if matrix.history_squares < WORTH_NARROWING:
            around = None
        self_links = matrix.businesses.filter(f"business_n >= {min_common}").selectExpr(
            "business AS a",
            "business AS b",
            "business_n AS n",
            *(f"business_total AS {name}" for name in ("sum_a", "sum_b")),
            *(f"business_squares AS {name}" for name in ("sum_aa", "sum_bb", "sum_ab")),
        )
        sums = with_business_ids_and_means(
            co_rating_sums(matrix, min_common, around).unionByName(self_links), matrix
        )
        links, n_links = materialize_counted(sums.drop(*BUSINESS_PAIR))
        return cls(matrix, links, n_links, min_common, weighting)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighborModel:
        """Load a model written by ``save``."""
        metadata = files.read_json(spark, f"{path}/links.json")
        matrix = RatingMatrix.load(spark, f"{path}/matrix")
        links = spark.read.parquet(f"{path}/links")
        return cls(
            matrix,
            links,
            metadata["n_links"],
            metadata["min_common"],
            Weighting(**metadata["weighting"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the matrix and the links to a new directory."""
        self.matrix.save(spark, f"{path}/matrix")
        self.links.write.parquet(f"{path}/links")
        metadata = {
            "n_links": self.n_links,
            "min_common": self.min_common,
            "weighting": asdict(self.weighting),
        }
        files.write_json(spark, f"{path}/links.json", metadata)

    def estimate(
        self, pairs: DataFrame, rule: VoteRule = CONSERVATIVE_RULE
    ) -> DataFrame:
        """Add ``branch`` and the unclamped prediction ``cf_pred`` to rows with ``user_id`` and ``business_id``."""
        return self.estimate_many(pairs, {"_cf": rule}).select(*pairs.columns, "_cf.*")

    def estimate_many(
        self,
        pairs: DataFrame,
        rules: Mapping[str, VoteRule],
        without: Sequence[str] = (),
    ) -> DataFrame:
        """Add the user and business means and a ``(branch, cf_pred)`` struct per rule, using one neighbor search.

        Columns listed in ``without``, such as IDs that a report does not need, are dropped as early as possible.
        """
        self._require_links(*rules.values())
        keyed_pairs, neighbors, n_rows = self._locate(
            pairs, without, max(rule.min_common for rule in rules.values())
        )
        votes = with_lookup_hint(
            aggregate_gated_votes(neighbors, rules), n_rows * len(rules)
        )
        joined = _with_means(keyed_pairs.join(votes, TARGET_KEY, "left"))
        prediction_cols = (
            predict_from_vote(name, rule).alias(name) for name, rule in rules.items()
        )
        return joined.select(
            *pairs.drop(*without).columns,
            "user_mean",
            "business_mean",
            *prediction_cols,
        )

    def predict(
        self, pairs: DataFrame, rule: VoteRule = CONSERVATIVE_RULE
    ) -> DataFrame:
        """Add the same ``cf_pred`` as ``estimate``, omitting ``branch`` so votes below the threshold can be skipped.

        With a high threshold, a vote can only pass if all its voters have high-weight links, so it also passes when
        only those links are searched. A first pass uses this to shortlist targets, and a second pass computes their
        final votes using all links.
        """
        self._require_links(rule)
        keyed_pairs, metrics = self._with_keys(pairs)
        targets = keyed_pairs.filter(f"user_n >= {rule.k}")
        n_candidates = metrics["n_candidates"]
        links = self._weights(rule.min_common).filter(f"n >= {rule.min_common}")
        max_abs_stars = self.matrix.cells.selectExpr(
            "coalesce(max(abs(bigint(stars))), 0)"
        ).first()[0]
        min_weight = rule.least_weight(self.weighting.most, max_abs_stars)
        with transient_checkpoints(self.matrix.spark) as retain:
            if min_weight > 0:
                shortlist = self._counting_votes(
                    targets,
                    n_candidates,
                    links.filter(F.abs("weight") > min_weight),
                    rule,
                )
                targets = targets.select(*TARGET_KEY, "user_n", "business_n").join(
                    with_lookup_hint(*shortlist), TARGET_KEY, "left_semi"
                )
                targets, shortlist_metrics = materialize_measured(
                    targets, n_candidates=expr(_CANDIDATE_COUNT_SQL)
                )
                n_candidates = shortlist_metrics["n_candidates"]
            votes, n_votes = self._counting_votes(targets, n_candidates, links, rule)
            retain(votes)
        joined = _with_means(
            keyed_pairs.join(with_lookup_hint(votes, n_votes), TARGET_KEY, "left")
        )
        return joined.select(
            *pairs.columns, predict_from_vote("_cf", rule)["cf_pred"].alias("cf_pred")
        )

    def estimate_left_out(
        self, rule: VoteRule = CONSERVATIVE_RULE, keyed: bool = False, n_slices: int = 1
    ) -> DataFrame:
        """Estimate every rating as if it were hidden: ``(user_id, business_id, stars, branch, cf_pred)``.

        Nothing is recomputed per rating; its own terms are subtracted from the sums and the fallback means.
        The means used for centring still include it. With ``keyed`` the rows have the matrix's keys ``rater`` and
        ``business`` in place of the ids, which saves the widest shuffles. With several ``n_slices`` the neighbours
        are searched slice by slice, and only the votes of each stay on disk.
        """
        self._require_links(rule)
        cells = self.matrix.cells
        targets = cells.filter(f"business_n > {rule.min_common}").selectExpr(
            "rater", "business AS a", "user_n", "stars AS stars_a"
        )
        links = self.links.filter(f"a < b AND n > {rule.min_common}")
        matched_link_dfs = rated_links(
            targets, self.matrix.history_squares, self.matrix, links, self.n_links
        )
        neighbors = [self._without_own_terms(df) for df in matched_link_dfs]
        rules = {"_cf": rule}
        if n_slices > 1:
            slices = slice_by_target(neighbors, self.matrix, n_slices)
            votes = reduce(
                DataFrame.unionByName,
                (materialize(aggregate_gated_votes([df], rules)) for df in slices),
            )
        else:
            votes = aggregate_gated_votes(neighbors, rules)
        votes = with_lookup_hint(votes, self.matrix.n_ratings)
        joined = cells.drop("business_n").join(
            votes.withColumnRenamed("a", "business"), ["rater", "business"], "left"
        )
        totals = self.matrix.business_lookup("business", "business_n", "business_total")
        with_means = joined.join(totals, "business").withColumns(
            {
                "user_mean": expr("try_divide(user_total - stars, user_n - 1)"),
                "business_mean": expr(
                    "try_divide(business_total - stars, business_n - 1)"
                ),
            }
        )
        predictions = with_means.withColumn(
            "_cf", predict_from_vote("_cf", rule)
        ).select("rater", "business", "stars", "_cf.*")
        return (
            predictions
            if keyed
            else self.matrix.name(predictions).select(
                *PAIR_KEY, "stars", "branch", "cf_pred"
            )
        )

    def voters(self, pairs: DataFrame, rule: VoteRule = CONSERVATIVE_RULE) -> DataFrame:
        """Return the selected neighbors of each distinct pair, with their rank, weight and the user's rating."""
        self._require_links(rule)
        _, neighbors, _ = self._locate(pairs)
        selected = select_voters(neighbors, [rule])
        neighbor_ids = self.matrix.business_lookup(
            "business AS b", "business_id AS neighbor_id"
        )
        with_ids = self.matrix.name(selected.withColumnRenamed("a", "business"))
        return with_ids.join(neighbor_ids, "b").select(
            *PAIR_KEY,
            "neighbor_rank",
            "neighbor_id",
            expr("stars_b AS neighbor_stars"),
            expr("n AS n_shared"),
            snap_to_zero("weight").alias("weight"),
        )

    def tallies(
        self, pairs: DataFrame, rule: VoteRule = CONSERVATIVE_RULE
    ) -> DataFrame:
        """Return the candidate count, neighbor count and vote before thresholding for each distinct pair."""
        self._require_links(rule)
        keyed_pairs, neighbors, _ = self._locate(pairs.select(PAIR_KEY).distinct())
        votes = aggregate_votes(neighbors, {"_cf": rule}).join(
            count_neighbors(neighbors, rule.min_common), TARGET_KEY
        )
        num = expr("coalesce(_cf.num, 0)")
        den = expr("coalesce(_cf.den, 0)")
        return keyed_pairs.join(materialize_lookup(votes), TARGET_KEY, "left").select(
            *PAIR_KEY,
            expr("coalesce(user_n, 0) AS n_candidates"),
            expr("coalesce(count, 0) AS n_neighbors"),
            snap_to_zero(num).alias("num"),
            snap_to_zero(den).alias("den"),
            when(den >= EPSILON, snap_to_zero(try_divide(num, den))).alias("vote"),
        )

    def _locate(
        self,
        pairs: DataFrame,
        without: Sequence[str] = (),
        count_cap: int | None = None,
    ) -> tuple[DataFrame, list[DataFrame], int]:
        """Return the pairs with keys and totals, the weighted neighbors of each distinct pair, and the row count."""
        keyed_pairs, metrics = self._with_keys(pairs, without)
        return (
            keyed_pairs,
            self._search(
                keyed_pairs, metrics["n_candidates"], self._weights(count_cap)
            ),
            metrics["n_rows"],
        )

    def _with_keys(
        self, pairs: DataFrame, without: Sequence[str] = ()
    ) -> tuple[DataFrame, dict]:
        with transient_checkpoints(self.matrix.spark) as retain:
            keyed_pairs, metrics = materialize_measured(
                self.matrix.locate(pairs)
                .drop(*without)
                .withColumnRenamed("business", "a"),
                n_rows=expr("count(*)"),
                n_candidates=expr(_CANDIDATE_COUNT_SQL),
            )
            retain(keyed_pairs)
        return keyed_pairs, metrics

    def _weights(self, count_cap: int | None) -> DataFrame:
        """Return the links as ``(a, b, n, weight)``.

        If ``count_cap`` is given, the common rater count ``n`` is capped at that value. Voting only checks ``n``
        against a minimum, and the capped column costs almost nothing to shuffle.
        """
        weights = with_similarity(self.links, self.weighting).select(
            "a", "b", "n", "weight"
        )
        return (
            weights.withColumn("n", least("n", lit(count_cap)))
            if count_cap
            else weights
        )

    def _search(
        self, keyed_pairs: DataFrame, n_candidates: float, weights: DataFrame
    ) -> list[DataFrame]:
        targets = keyed_pairs.filter(
            f"rater IS NOT NULL AND business_n >= {self.min_common}"
        )
        return rated_links(
            targets.select(*TARGET_KEY, "user_n").distinct(),
            n_candidates,
            self.matrix,
            weights,
            self.n_links,
        )

    def _counting_votes(
        self,
        keyed_pairs: DataFrame,
        n_candidates: float,
        weights: DataFrame,
        rule: VoteRule,
    ) -> tuple[DataFrame, int]:
        """Materialize and count the ``_cf`` votes over the given links that meet the rule's threshold."""
        with transient_checkpoints(self.matrix.spark) as retain:
            votes = aggregate_gated_votes(
                self._search(keyed_pairs, n_candidates, weights), {"_cf": rule}
            )
            accepted_votes, n_votes = materialize_counted(
                votes.filter("_cf.num IS NOT NULL")
            )
            return retain(accepted_votes), n_votes

    def _without_own_terms(self, matched_links: DataFrame) -> DataFrame:
        """Compute link weights excluding the target user. In the co-rating sums, ``a`` is the lower business key."""
        reordered_cols = {
            "neighbor_stars": col("stars_b"),
            "stars_a": expr("if(a < b, stars_a, stars_b)"),
            "stars_b": expr("if(a < b, stars_b, stars_a)"),
        }
        adjusted_sums = {
            name: expr(f"{name} - {term}") for name, term in SUM_TERMS.items()
        }
        weighted = with_similarity(
            matched_links.withColumns(reordered_cols).withColumns(adjusted_sums),
            self.weighting,
        )
        return weighted.withColumn("stars_b", col("neighbor_stars"))

    def _require_links(self, *rules: VoteRule) -> None:
        if any(rule.min_common < self.min_common for rule in rules):
            raise ValueError(
                f"This model links only businesses with {self.min_common} or more shared raters."
            )


def _with_means(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "user_mean": expr("user_total / user_n"),
            "business_mean": expr("business_total / business_n"),
        }
    )
