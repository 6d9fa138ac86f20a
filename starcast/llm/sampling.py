"""Size-limited sampling of whole texts for fitting small models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, length, lit, pmod, xxhash64

from starcast.llm.documents import tuples
from starcast.runtime import broadcast_if_small, materialize_via_parquet

HASH_RANGE = 1 << 53


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and total text bytes in a training sample. Texts over a quarter of the byte limit are excluded."""

    rows: int
    bytes: int


def sample_texts(
    df: DataFrame, limits: SampleLimits, balance_by: str | None = None
) -> list[tuple]:
    """Collect a randomly ordered sample of distinct rows within ``limits``. ``df`` needs a binary ``text`` column.

    Sampling depends only on the texts, so it is independent of partitioning and duplicates appear once. If
    ``balance_by`` is set, the sample is stratified so that each value of that column gets an equal share of the limits.
    """
    eligible_df = df.filter(length("text") <= limits.bytes // 4)
    load_factor = greatest(
        count("*") / limits.rows, F.sum(length("text")) / limits.bytes
    ).alias("load")
    if balance_by:
        strata_df, n_strata = materialize_via_parquet(
            eligible_df.groupBy(balance_by).agg(load_factor)
        )
        eligible_df = eligible_df.join(
            broadcast_if_small(strata_df, n_strata), balance_by
        )
        downsample_factor = col("load") * n_strata
    else:
        downsample_factor = lit(eligible_df.agg(load_factor).first()[0])
    sample_key = (
        pmod(xxhash64("text"), lit(HASH_RANGE))
        / HASH_RANGE
        * greatest(downsample_factor, lit(1))
    )
    keyed_df = eligible_df.select(sample_key.alias("draw"), *df.columns)
    candidates_df = (
        keyed_df.filter("draw < 1")
        .distinct()
        .orderBy(*keyed_df.columns)
        .limit(limits.rows)
    )
    cumulative_bytes = F.sum(length("text")).over(Window.orderBy(*keyed_df.columns))
    sample_df = candidates_df.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= limits.bytes
    )
    return list(tuples(sample_df.toArrow().sort_by("so_far").select(df.columns)))
