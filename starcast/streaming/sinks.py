"""Exactly-once streaming sinks and a runner for a job's streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starcast.plans.workspace import Workspace
from starcast.runtime import (
    broadcast_if_small,
    materialize,
    materialize_counted,
    session_settings,
    transient_checkpoints,
)
from starcast.sources.tables import Table

ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
POLL_SECONDS = 1

# The streams keep state for every event, which would outgrow the executor heap. With changelog checkpointing,
# each micro-batch uploads only the state that it changed.
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_SETTINGS = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch's new or updated rows and its batch id.

    The rows are materialized first, so the stream's state advances exactly once whether ``process_batch`` reads
    them repeatedly or skips a replayed batch that is already committed. The rows, and anything that
    ``process_batch`` materializes, are deleted when it returns.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution in their own session. The batch processing that
        # follows is stateless and needs it to handle skewed joins.
        aqe_settings = {
            ADAPTIVE_SETTING: stream.sparkSession.conf.get(ADAPTIVE_SETTING)
        }
        with transient_checkpoints(batch.sparkSession):
            materialized = materialize(batch)
            with session_settings(batch.sparkSession, aqe_settings):
                process_batch(materialized, batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(handle_batch)


def to_log(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends to a Parquet folder. Spark's file sink tracks committed files to avoid duplicates."""
    return stream.writeStream.format("parquet").option("path", path)


def read_log(stream: DataFrame, path: str) -> DataFrame:
    """Read all rows that ``to_log`` has written from ``stream``."""
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def add_to_totals(table: Table, increments: DataFrame, batch_id: int) -> None:
    """Add increments to a table of running totals, upserting only the affected keys."""
    keys = list(table.keys)
    sums = [
        F.sum(column).alias(column)
        for column in increments.columns
        if column not in keys
    ]
    totals = increments.groupBy(keys).agg(*sums)
    if table.exists():
        totals, n_totals = materialize_counted(totals)
        totals = _add(
            totals, table.rows_for(broadcast_if_small(totals, n_totals)), keys
        )
    table.upsert(totals, batch_id)


def _add(new: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    sum_exprs = (
        f"new.{column} + coalesce(stored.{column}, 0) AS {column}"
        for column in new.columns
        if column not in keys
    )
    return (
        new.alias("new")
        .join(stored.alias("stored"), keys, "left")
        .selectExpr(*keys, *sum_exprs)
    )


def run_streams(
    workspace: Workspace, every: str | None, **writers: DataStreamWriter
) -> None:
    """Run the named streams from their checkpoints until they have caught up, or indefinitely if ``every`` is set.

    If one query fails or is stopped, all are stopped, and any failure is raised. RocksDB replaces Spark's default
    on-heap state store; any other provider configured on the session is left unchanged.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    uses_default_store = workspace.spark.conf.get(STATE_PROVIDER).endswith(
        ".HDFSBackedStateStoreProvider"
    )
    queries = []
    try:
        with session_settings(
            workspace.spark, ROCKSDB_STATE_SETTINGS if uses_default_store else {}
        ):
            for name, writer in writers.items():
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=workspace.path(f"streams/{name}")
                    )
                )
        should_stop = any if every else all
        while not should_stop(
            [query.awaitTermination(POLL_SECONDS) for query in queries]
        ):
            pass
    finally:
        for query in queries:
            query.stop()
