"""Validate ratings, requests and events, and deduplicate ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, max_by, when

from starcast.functions.stars import has_valid_ids, is_header, parse_stars
from starcast.operators.shares import SHARD_KEY, with_user_shards
from starcast.sources.parsing import HEADER, OK

PAIR_KEY = ["user_id", "business_id"]


def check_ratings(df: DataFrame) -> DataFrame:
    """Add ``status`` to raw rating rows: ``header``, ``missing_id``, ``bad_stars`` or ``ok``."""
    status = (
        when(is_header("stars"), HEADER)
        .when(~has_valid_ids(), "missing_id")
        .when(parse_stars("stars").isNull(), "bad_stars")
    )
    return df.withColumn("status", status.otherwise(OK))


def check_requests(df: DataFrame) -> DataFrame:
    """Add ``status`` to raw request rows: ``header``, ``missing_id`` or ``ok``."""
    status = when(_is_request_header(), HEADER).when(~has_valid_ids(), "missing_id")
    return df.withColumn("status", status.otherwise(OK))


def check_events(events: DataFrame) -> DataFrame:
    """Add ``status`` to raw rating events: ``missing_id``, ``missing_time``, ``bad_stars`` or ``ok``."""
    status = (
        when(~has_valid_ids(), "missing_id")
        .when(isnull("rated_at"), "missing_time")
        .when(parse_stars("stars").isNull(), "bad_stars")
    )
    return events.withColumn("status", status.otherwise(OK))


def valid_ratings(df: DataFrame) -> DataFrame:
    """Return rows with both ids and a valid ``stars`` value, parsed as an integer. Duplicates are kept."""
    return (
        df.filter(has_valid_ids())
        .withColumn("stars", parse_stars("stars"))
        .filter("stars IS NOT NULL")
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Return events that are valid ratings and have a timestamp. Redelivered duplicates are kept."""
    return valid_ratings(events).filter("rated_at IS NOT NULL")


def clean_ratings(df: DataFrame) -> DataFrame:
    """Return the last valid rating by line number for each user and business, with the pair's valid line count."""
    return _deduplicate_ratings(valid_ratings(df))


def clean_ratings_by_user(df: DataFrame) -> DataFrame:
    """Return ``clean_ratings`` ids and stars partitioned by ``SHARD_KEY``, so grouping by it needs no extra shuffle."""
    ratings, n_long_histories = with_user_shards(
        valid_ratings(df).select(*PAIR_KEY, "stars", "line_no")
    )
    if n_long_histories:
        # A long history may consist of duplicates of one pair, so deduplicate before repartitioning to avoid skew.
        long_histories = _deduplicate_ratings(
            ratings.filter("share > 0"), "share"
        ).drop("n_lines")
        ratings = ratings.filter("share = 0").unionByName(long_histories)
    return _deduplicate_ratings(ratings.repartition(*SHARD_KEY), "share").select(
        *PAIR_KEY, "stars", "share"
    )


def _deduplicate_ratings(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    return ratings.groupBy(*PAIR_KEY, *extra_keys).agg(
        max_by("stars", "line_no").alias("stars"),
        F.max("line_no").alias("line_no"),
        count("*").alias("n_lines"),
    )


def clean_requests(df: DataFrame) -> DataFrame:
    """Return the pairs to score, including duplicates. ``true_stars`` is the held-out rating, if provided."""
    valid_df = df.filter(has_valid_ids() & ~_is_request_header())
    return valid_df.withColumn("true_stars", parse_stars("stars")).drop("stars")


def _is_request_header() -> Column:
    """Detect a request header row. Also checks ``user_id``, because a two-column request file has no stars column."""
    return col("user_id").eqNullSafe("user_id") | is_header("stars")
