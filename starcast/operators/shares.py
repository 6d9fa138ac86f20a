"""Sharding of ratings by user, salting very long histories to avoid task skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from starcast.runtime import with_lookup_hint, materialize_counted

SHARD_KEY = ["user_id", "share"]
ROWS_PER_SHARE = 20_000

# Skewed users are detected by sampling one in this many rows. Sampling only affects partitioning; no rows are dropped.
COUNTING_STEP = 256


def with_user_shards(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with the shard id ``share`` added, and the number of users with multiple shards.

    The id is 0 for unsplit histories and starts at 1 for split ones. Rows with the same user and business are
    always assigned to the same shard.
    """
    sample_counts = (
        rows.filter(pmod(xxhash64(*rows.columns), COUNTING_STEP) == 0)
        .groupBy("user_id")
        .count()
    )
    shard_counts = sample_counts.selectExpr(
        "user_id", f"ceil(count * {COUNTING_STEP} / {ROWS_PER_SHARE}) AS _shares"
    )
    shard_counts, n_skewed = materialize_counted(shard_counts.filter("_shares > 1"))
    with_counts = (
        rows.join(with_lookup_hint(shard_counts, n_skewed), "user_id", "left")
        if n_skewed
        else rows.withColumn("_shares", lit(1))
    )
    n_shards_expr = "coalesce(_shares, 1)"
    shard_expr = f"int(pmod(xxhash64(business_id), {n_shards_expr})) + int({n_shards_expr} > 1) AS share"
    return with_counts.select(*rows.columns, expr(shard_expr)), n_skewed
