"""Staging tables on shared storage, which survive executor loss and give Spark accurate size statistics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from starcast.runtime import scratch_folder, session_settings
from starcast.sources import files

Store = Callable[[DataFrame], DataFrame]

# Shuffle files can be as large as the corpus and are never read again once a step's table is written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

STATIC_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table.

    When joining two stored tables, Spark broadcasts a side if it is small and otherwise splits any skewed key.
    """
    return materialize_at(
        rows,
        f"{folder}/{uuid.uuid4().hex}" if folder else scratch_folder(rows.sparkSession),
    )


def materialize_at(rows: DataFrame, path: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table at ``path``, which must not already exist."""
    spark = rows.sparkSession
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``store`` function that writes to a temporary directory, which is deleted on exit.

    Within the block, automatic broadcasts use only AQE runtime statistics. Static estimates are based on file size,
    which is hundreds of times too low for shingles or anchors exploded from a compressed table.
    """
    threshold = spark.conf.get(
        ADAPTIVE_BROADCAST_THRESHOLD_KEY, None
    ) or spark.conf.get(STATIC_BROADCAST_THRESHOLD_KEY)
    with (
        session_settings(
            spark,
            {
                ADAPTIVE_BROADCAST_THRESHOLD_KEY: threshold,
                STATIC_BROADCAST_THRESHOLD_KEY: "-1",
            },
        ),
        files.staging_folder(spark, scratch_folder(spark)) as folder,
    ):
        yield partial(store, folder=folder)


def with_optimizer_barrier(aggregated_df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so an aggregation can be joined back to its input without being materialized first.

    Skew join handling requires a fresh shuffle on both sides. The generator stops Spark from reusing the aggregation's.
    """
    return aggregated_df.select(inline(array(struct("*"))))
