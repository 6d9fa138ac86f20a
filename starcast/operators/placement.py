"""Bucket assignment that co-locates related businesses in the same task.

A user's rating history is replicated to every business in it. Spread over all tasks, the shuffle size is quadratic in
the history length, but within one shuffle block the copies compress to little more than one. Businesses are therefore
bucketed by their most active rater. The number of distinct co-location keys among a user's businesses is then bounded
by the number of users with at least as many ratings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, least, lit, pmod, xxhash64

# Buckets are hash-partitioned across tasks, so each task needs several to balance the load.
BUCKETS_PER_TASK = 4


def colocation_key(business_col: str, max_history_length: int) -> Column:
    """Build the ``anchor`` aggregate: a business's most active rater with at most ``max_history_length`` ratings.

    Falls back to a key unique to the business if no rater qualifies.
    """
    return expr(
        f"coalesce(max_by(rater, user_n) FILTER (WHERE user_n <= {max_history_length}), -1 - {business_col}) AS anchor"
    )


def assign_buckets(
    businesses: DataFrame, business_col: str, load_per_task: float
) -> DataFrame:
    """Replace ``anchor`` and ``load`` with the bucket id ``home``, salting skewed keys across several buckets."""
    max_bucket_load = max(load_per_task / BUCKETS_PER_TASK, 1.0)
    key_load = F.sum(least("load", lit(max_bucket_load))).over(
        Window.partitionBy("anchor")
    )
    bucket = F.hash(
        "anchor", pmod(xxhash64(business_col), floor(key_load / max_bucket_load) + 1)
    )
    return businesses.withColumn("home", bucket.cast("long")).drop("anchor", "load")
