"""Compact sparse rating matrix used by the collaborative filtering operators."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
)

from starcast.functions.stars import DEFAULT_STARS
from starcast.operators.cleaning import PAIR_KEY
from starcast.operators.ordering import number_rows
from starcast.operators.shares import ROWS_PER_SHARE, SHARD_KEY, with_user_shards
from starcast.runtime import (
    with_lookup_hint,
    delete_materialized,
    run_in_parallel,
    is_broadcastable,
    materialize,
    materialize_counted,
    materialize_measured,
    transient_checkpoints,
)
from starcast.sources import files

log = logging.getLogger(__name__)

_TABLES = ("ratings", "cells", "users", "businesses")


@dataclass(frozen=True)
class RatingMatrix:
    """Cleaned ratings with 64-bit surrogate keys, plus per-user and per-business aggregates.

    Generating rating pairs multiplies the row count, so those rows carry only surrogate keys. Business keys
    preserve ID order, so breaking ties and ordering a pair do not require the string IDs.

    Attributes:
        ratings: The input ``(user_id, business_id, stars)`` rows.
        cells: ``(rater, business, stars, user_n, user_total, business_n)``, one row per rating.
        users: ``(user_id, rater, user_n, user_total)``.
        businesses: ``(business_id, business, business_n, business_total, business_squares)``.
        longest_history: The maximum number of ratings per user.
        history_squares: The sum of squared per-user rating counts, which estimates the cost of pair generation.
    """

    ratings: DataFrame
    cells: DataFrame
    users: DataFrame
    businesses: DataFrame
    n_ratings: int
    n_businesses: int
    n_users: int
    total_stars: int
    longest_history: int
    history_squares: float

    @classmethod
    def of(cls, ratings: DataFrame, keep_copy: bool = True) -> RatingMatrix:
        """Build the matrix from ``(user_id, business_id, stars)`` with one row per pair.

        Users get their keys and totals where their ratings meet, so these are shuffled by user id just once. Those
        of ``clean_ratings_by_user`` have met already. Without ``keep_copy`` the stored ratings with their text ids,
        larger than all other tables together, are deleted, and the attribute ``ratings`` reads the given rows again.
        """
        checkpoint, histories, user_stats = _build_histories(ratings)
        ratings_copy = histories.select("user_id", inline("rated"))
        business_stats = ratings_copy.groupBy("business_id").agg(
            expr("count(*) AS business_n"),
            expr("sum(stars) AS business_total"),
            expr("sum(stars * stars) AS business_squares"),
        )
        (users, metrics), (businesses, n_businesses) = run_in_parallel(
            ratings.sparkSession,
            lambda: materialize_measured(
                user_stats,
                n_ratings=expr("coalesce(sum(user_n), 0)"),
                n_users=expr("count(*)"),
                total_stars=expr("coalesce(sum(user_total), 0)"),
                longest_history=expr("coalesce(max(user_n), 0)"),
                history_squares=expr("coalesce(sum(pow(user_n, 2)), 0)"),
            ),
            lambda: number_rows(business_stats, ["business_id"], "business"),
        )
        log.info(
            "%d ratings by %d users of %d businesses",
            metrics["n_ratings"],
            metrics["n_users"],
            n_businesses,
        )
        business_keys = businesses.drop("business_total", "business_squares")
        cells = (
            histories.filter("user_id IS NOT NULL")
            .select("rater", "user_n", "user_total", inline("rated"))
            .join(with_lookup_hint(business_keys, n_businesses), "business_id")
            .select("rater", "business", "stars", "user_n", "user_total", "business_n")
        )
        if not is_broadcastable(business_keys, n_businesses):
            # Co-locate each user's ratings again after the shuffle join so they can be packed before later shuffles.
            cells = cells.repartition(
                "rater",
                expr(f"pmod(xxhash64(business), ceil(user_n / {ROWS_PER_SHARE}))"),
            )
        cells = materialize(cells)
        if not keep_copy:
            delete_materialized(checkpoint)
        source_ratings = (
            ratings_copy if keep_copy else ratings.select(ratings_copy.columns)
        )
        return cls(
            source_ratings,
            cells,
            users,
            businesses,
            n_businesses=n_businesses,
            **metrics,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingMatrix:
        """Load a matrix written by ``save``."""
        tables = {name: spark.read.parquet(f"{path}/{name}") for name in _TABLES}
        if "user_total" not in tables["cells"].columns:
            # Earlier versions stored user_total only in the users table.
            tables["cells"] = tables["cells"].join(
                tables["users"].select("rater", "user_total"), "rater"
            )
        return cls(**tables, **files.read_json(spark, f"{path}/sizes.json"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tables and their sizes to a new directory."""
        run_in_parallel(
            spark,
            *(
                partial(vars(self)[name].write.parquet, f"{path}/{name}")
                for name in _TABLES
            ),
        )
        sizes = {
            name: value for name, value in vars(self).items() if name not in _TABLES
        }
        files.write_json(spark, f"{path}/sizes.json", sizes)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession associated with this matrix."""
        return self.cells.sparkSession

    @property
    def mean_stars(self) -> float:
        """The global mean rating, or ``DEFAULT_STARS`` if there are no ratings."""
        return self.total_stars / self.n_ratings if self.n_ratings else DEFAULT_STARS

    def locate(self, pairs: DataFrame) -> DataFrame:
        """Join surrogate keys and totals on ``user_id`` and ``business_id``; IDs with no ratings get nulls.

        Small inputs, such as a micro-batch, are broadcast to avoid shuffling a large matrix.
        """
        businesses = self.businesses.drop("business_squares")
        lookups = {
            "business_id": (businesses, self.n_businesses),
            "user_id": (self.users, self.n_users),
        }
        large_lookup_keys = [
            key for key, lookup in lookups.items() if not is_broadcastable(*lookup)
        ]
        if large_lookup_keys:
            pairs, n_pairs = materialize_counted(pairs)
        keyed_pairs = pairs
        for key, (lookup_df, n_rows) in lookups.items():
            if key in large_lookup_keys and is_broadcastable(lookup_df, n_pairs):
                lookup_df = lookup_df.join(
                    broadcast(pairs.select(key)), key, "left_semi"
                )
                n_rows = n_pairs
            keyed_pairs = keyed_pairs.join(
                with_lookup_hint(lookup_df, n_rows), key, "left"
            )
        return keyed_pairs

    def name(self, keyed: DataFrame) -> DataFrame:
        """Add ``user_id`` and ``business_id`` to rows keyed by ``rater`` and ``business``.

        Users are joined first because that table is larger and more likely to require a shuffle.
        """
        with_users = keyed.join(
            with_lookup_hint(self.users.select("rater", "user_id"), self.n_users),
            "rater",
            "left",
        )
        return with_users.join(
            self.business_lookup("business", "business_id"), "business", "left"
        )

    def with_profiles(
        self, keyed: DataFrame, users: DataFrame, businesses: DataFrame
    ) -> DataFrame:
        """Join user and business profiles on ``rater`` and ``business``; missing profiles yield nulls.

        Profile IDs are mapped to surrogate keys once, so the large table never carries string IDs.
        """
        users = (
            self.users.select("rater", "user_id").join(users, "user_id").drop("user_id")
        )
        businesses = self.businesses.select("business", "business_id").join(
            businesses, "business_id"
        )
        with_users = keyed.join(with_lookup_hint(users, self.n_users), "rater", "left")
        return with_users.join(
            with_lookup_hint(businesses.drop("business_id"), self.n_businesses),
            "business",
            "left",
        )

    def business_lookup(self, *exprs: str) -> DataFrame:
        """Select SQL expressions from ``businesses``, with a hint for joining to a larger table."""
        return with_lookup_hint(self.businesses.selectExpr(*exprs), self.n_businesses)


def _build_histories(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Group ratings by user and return a checkpoint, plus the histories and user totals derived from it.

    Both have the user's key and totals. Histories have one row per shard, with its ratings in the ``rated`` array;
    user totals have one row per user.
    """
    with transient_checkpoints(ratings.sparkSession) as retain:
        if "share" not in ratings.columns:
            ratings, _ = materialize_counted(ratings.select(*PAIR_KEY, "stars"))
            ratings, _ = with_user_shards(ratings)
        grouped = ratings.groupBy(SHARD_KEY).agg(
            expr("count(*) AS user_n"),
            expr("sum(stars) AS user_total"),
            expr("collect_list(struct(business_id, stars)) AS rated"),
        )
        keyed = grouped.withColumn("rater", monotonically_increasing_id())
        checkpoint, metrics = materialize_measured(
            keyed, n_pieces=expr("count_if(share > 0)")
        )
        retain(checkpoint)
    unsharded = checkpoint.filter("share = 0").drop("share")
    shards = checkpoint.filter("share > 0")
    if not metrics["n_pieces"]:
        return checkpoint, unsharded, unsharded.drop("rated")
    agg_exprs = (
        "sum(user_n) AS user_n",
        "sum(user_total) AS user_total",
        "min(rater) AS rater",
    )
    sharded_users, n_sharded_users = materialize_counted(
        shards.groupBy("user_id").agg(*map(expr, agg_exprs))
    )
    shards = shards.select("user_id", "rated").join(
        with_lookup_hint(sharded_users, n_sharded_users), "user_id", "left"
    )
    return (
        checkpoint,
        unsharded.unionByName(shards),
        unsharded.drop("rated").unionByName(sharded_users),
    )


@dataclass(frozen=True)
class RatingPacker:
    """Packs a business key and an integer rating into one integer, so histories shuffle as compact arrays."""

    lowest: int
    span: int
    sql_type: str

    @classmethod
    def of(cls, matrix: RatingMatrix) -> RatingPacker:
        """Create a packer with the narrowest encoding that fits every cell of the matrix."""
        bounds = matrix.cells.selectExpr(
            "max(business)", "min(stars)", "max(stars)"
        ).first()
        max_key, min_stars, max_stars = (int(bound or 0) for bound in bounds)
        span = max_stars - min_stars + 1
        return cls(min_stars, span, "int" if (max_key + 1) * span < 2**31 else "bigint")

    def pack(self) -> Column:
        """Encode ``business`` and ``stars`` as a single ``entry`` column."""
        return expr(
            f"{self.sql_type}(business * {self.span} + (stars - {self.lowest})) AS entry"
        )

    def unpack(self, rows: DataFrame, packed_col: str) -> DataFrame:
        """Explode and drop the ``packed_col`` array, decoding each entry into business key ``b`` and ``stars_b``."""
        fields = {
            "b": expr(f"entry div {self.span}"),
            "stars_b": expr(f"int(entry % {self.span} + {self.lowest})"),
        }
        return (
            rows.withColumn("entry", explode(packed_col))
            .withColumns(fields)
            .drop(packed_col, "entry")
        )
