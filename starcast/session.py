"""SparkSession builders for the CLI and local runs. The jobs also work with any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    # Delete unreferenced checkpoints, which would otherwise accumulate in streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reduce overhead, as the jobs build many expressions and repeatedly run many small plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# On small datasets, task time is dominated by allocating memory pages and loading generated classes.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "4m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_session() -> SparkSession:
    """A session that takes its master, resources and ``spark.checkpoint.dir`` from ``spark-submit``."""
    return SparkSession.builder.appName("starcast").config(map=SETTINGS).getOrCreate()


def local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Return a local-mode session."""
    resource_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
    }
    builder = SparkSession.builder.appName("starcast").master(f"local[{cores}]")
    return builder.config(
        map=SETTINGS | LOCAL_SETTINGS | resource_settings
    ).getOrCreate()
