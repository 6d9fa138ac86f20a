"""Spark runtime helpers: shared storage, checkpoints, size-checked broadcasts and parallel actions."""

from __future__ import annotations

import io
import math
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context, ContextVar
from functools import cache
from pathlib import Path
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.sources import files

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Size limits, in values (rows times columns), for a broadcast table and for a single task's hash table.
# Each corresponds to tens of megabytes.
BROADCAST_VALUES = 2_000_000
MAX_HASH_TABLE_VALUES = 4_000_000

# The ratio of the maximum to the minimum efficient task size, and the maximum number of tasks per step.
TASK_SPAN = 16
MAX_TASKS = 1_000_000

# Steps that process more ratings than this run in slices to limit peak shuffle disk usage.
ROWS_AT_ONCE = 1_000_000
SLICES = 4

_SHIP_PACKAGE_LOCK = Lock()
_CONFIG_LOCK = Lock()
_TRANSIENT_CHECKPOINTS: ContextVar[list[DataFrame]] = ContextVar(
    "transient checkpoints"
)
_JOB_CHECKPOINT_FOLDERS: ContextVar[list[str]] = ContextVar(
    "checkpoint folders of a job"
)


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if needed.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode, where all tasks run on one
    machine, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="starcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
        return ensure_shared_folder(spark)
    return folder.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss.

    Spark then deletes the upstream shuffle files, which would otherwise remain until garbage collection.
    """
    ensure_shared_folder(rows.sparkSession)
    # A DataFrame captures the shuffle cleanup setting when it is created.
    with _CONFIG_LOCK, session_settings(
        rows.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}
    ):
        rows = rows.select("*")
    checkpointed_df = rows.checkpoint()
    _TRANSIENT_CHECKPOINTS.get([]).append(checkpointed_df)
    _JOB_CHECKPOINT_FOLDERS.get([]).append(_checkpoint_folder(checkpointed_df))
    return checkpointed_df


def delete_materialized(checkpointed_df: DataFrame) -> None:
    """Delete the checkpoint behind a ``materialize`` result. The DataFrame must not be read afterwards."""
    _delete_checkpoint(
        checkpointed_df.sparkSession, _checkpoint_folder(checkpointed_df)
    )


def _checkpoint_folder(checkpointed_df: DataFrame) -> str:
    return checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()


def _delete_checkpoint(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.locate(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def transient_checkpoints(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the checkpoints this thread writes inside the block and delete them on exit.

    Spark would keep them at least until garbage collection. Yields a function that retains a ``materialize`` result.
    Results computed by ``once`` are also retained; no other checkpoint from the block may be read afterwards.
    """
    outer_checkpoints = _TRANSIENT_CHECKPOINTS.get([])
    checkpoints = []

    def retain(checkpointed_df: DataFrame) -> DataFrame:
        checkpoints.remove(checkpointed_df)
        outer_checkpoints.append(checkpointed_df)
        return checkpointed_df

    token = _TRANSIENT_CHECKPOINTS.set(checkpoints)
    try:
        yield retain
    finally:
        _TRANSIENT_CHECKPOINTS.reset(token)
        for checkpointed_df in checkpoints:
            delete_materialized(checkpointed_df)


def run_with_checkpoint_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run a job that returns a ``materialize`` result, then delete its intermediate checkpoints.

    This covers its parallel actions and any ``once`` it created, but not a ``once`` created by the caller.
    """
    checkpoint_folders: list[str] = []
    token = _JOB_CHECKPOINT_FOLDERS.set(checkpoint_folders)
    try:
        result = job()
        checkpoint_folders.remove(_checkpoint_folder(result))
        return result
    finally:
        _JOB_CHECKPOINT_FOLDERS.reset(token)
        for folder in checkpoint_folders:
            _delete_checkpoint(spark, folder)


def _job_context() -> Context:
    """Create a context whose checkpoints are scoped to the current job rather than to one of its steps."""
    context = Context()
    context.run(_JOB_CHECKPOINT_FOLDERS.set, _JOB_CHECKPOINT_FOLDERS.get([]))
    return context


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate checkpoints."""
    with transient_checkpoints(spark) as retain:
        return retain(materialize(build()))


def materialize_measured(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate the named aggregates over them in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed_df, observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    checkpointed_df, metrics = materialize_measured(rows, n_rows=F.expr("count(*)"))
    return checkpointed_df, metrics["n_rows"]


def scratch_folder(spark: SparkSession, name: str | None = None) -> str:
    """Return a scratch path in shared storage for this Spark application. ``name`` defaults to a random ID."""
    return f"{ensure_shared_folder(spark)}/starcast/{spark.sparkContext.applicationId}/{name or uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers once per application, unless it was loaded from an archive."""
    package = Path(__file__).parent
    archive = scratch_folder(spark, "starcast-workers.zip")
    with _SHIP_PACKAGE_LOCK:
        if not package.is_dir() or files.exists(spark, archive):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
            for module in package.rglob("*.py"):
                zip_file.write(module, module.relative_to(package.parent))
        files.write_bytes(spark, archive, buffer.getvalue())
        spark.sparkContext.addPyFile(archive)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings to actions started inside the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize_via_parquet(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count ``rows`` like ``materialize_counted``, using Parquet instead of a checkpoint.

    A checkpoint inherits the size estimate of its plan. Iterative self-joins compound those estimates
    until query planning takes minutes, whereas a Parquet table reports its actual size.
    """
    spark = rows.sparkSession
    observation = Observation()
    path = scratch_folder(spark)
    rows.observe(observation, F.expr("count(*) AS n_rows")).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), observation.get["n_rows"]


def is_broadcastable(df: DataFrame, max_rows: int) -> bool:
    """Return whether broadcast joins are enabled and ``max_rows`` rows of ``df`` fit the broadcast limit."""
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and max_rows * len(df.columns) <= BROADCAST_VALUES


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows`` rows of ``df`` can be broadcast; otherwise leave it to be shuffled."""
    return broadcast(df) if is_broadcastable(df, max_rows) else df


def with_lookup_hint(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a join hint to a lookup table (unique keys, at most ``max_rows`` rows) to avoid sorting the other side.

    Unique keys are evenly distributed, so a table that is too large to broadcast can often still use a shuffle
    hash join. Larger tables fall back to a sort-merge join, which can spill to disk.
    """
    if (
        BROADCAST_VALUES
        < max_rows * len(df.columns)
        <= MAX_HASH_TABLE_VALUES * shuffle_partitions(df.sparkSession)
    ):
        return df.hint("shuffle_hash")
    return broadcast_if_small(df, max_rows)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a table with one row per key, such as aggregates to join back, and apply ``with_lookup_hint``.

    Materializing also helps above the broadcast limit: AQE skew join optimization only applies when both sides
    come directly from a shuffle, not when one side continues from an aggregation.
    """
    return with_lookup_hint(*materialize_counted(df))


def sieve(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-filter ``df`` with a Bloom filter of the ``keys`` in ``wanted``. Key types must match on both sides.

    Apply this before an exact join to avoid shuffling unmatched rows. The broadcast filter has a bounded size and
    sets three bits per key within a single word, so the false positive rate grows with the number of keys.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    n_words = max(BROADCAST_VALUES // 2, 1)
    word_index = f"pmod(shiftright({key_hash}, 18), {n_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    bloom_filter = wanted.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    if not is_broadcastable(bloom_filter, n_words):
        return df
    return df.join(
        broadcast(bloom_filter),
        F.expr(f"_word = {word_index} AND (~_bits & ({mask})) = 0"),
        "left_semi",
    )


def task_count(spark: SparkSession, work: float, least_per_task: float) -> int:
    """Return the partition count for a step whose cost Spark cannot estimate from its input size.

    Uses the session's default parallelism unless that would give each task less than ``least_per_task`` units
    of work or more than ``TASK_SPAN`` times that amount.
    """
    default_partitions = max(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    max_partitions = max(math.ceil(work / least_per_task), 2)
    return min(
        max(default_partitions, max_partitions // TASK_SPAN), max_partitions, MAX_TASKS
    )


def slice_count(n_rows: int) -> int:
    """Return the number of slices to materialize sequentially for a shuffle-heavy step."""
    return SLICES if n_rows > ROWS_AT_ONCE else 1


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so their stages share the cluster."""
    ensure_shared_folder(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(_job_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls ``compute`` on first use and caches the result."""
    cached_compute = cache(compute)
    lock = Lock()
    context = _job_context()

    def get_result() -> Result:
        with lock:
            # The result is cached, so its checkpoints must outlive the step that first requests it.
            return context.run(cached_compute)

    return get_result


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as fixed report lines, without starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
