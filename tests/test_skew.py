"""Test that shuffle reads stay balanced across tasks when one business has a third of all rows."""

from __future__ import annotations

import json
import subprocess
import sys
from collections import defaultdict
from pathlib import Path
from statistics import median

import pytest
from pyspark.sql import SparkSession

from starcast.operators.factors import OffsetModel
from starcast.operators.neighbors import NeighborModel
from starcast.session import LOCAL_SETTINGS, SETTINGS

N_ROWS = 60_000

# Simulate large-scale execution: disable automatic broadcasts and lower the skew threshold to a few kilobytes.
# Spark splits skewed partitions by bytes, so disable compression, which makes tiny blocks larger per row than big ones.
LARGE_SCALE_SPARK_CONF = {
    "spark.sql.shuffle.partitions": 24,
    "spark.shuffle.compress": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.eventLog.enabled": True,
    "spark.eventLog.compress": False,
    "spark.eventLog.rolling.enabled": False,
}


def run_logged(log_dir: str) -> None:
    """Run the jobs in a new session with event logging, which can only be enabled at session startup."""
    spark_conf = (
        SETTINGS
        | LOCAL_SETTINGS
        | LARGE_SCALE_SPARK_CONF
        | {"spark.eventLog.dir": log_dir}
    )
    with SparkSession.builder.master("local[4]").config(
        map=spark_conf
    ).getOrCreate() as spark:
        ids_df = spark.range(N_ROWS, numPartitions=24)
        business_id_expr = "if(id % 3 = 0, 'hot', string(id % 5003)) AS business_id"
        model = NeighborModel.fit(
            ids_df.selectExpr(
                "string(id div 3) AS user_id",
                business_id_expr,
                "int(id % 5 + 1) AS stars",
            )
        )
        requests_df = ids_df.selectExpr(
            "string(if(id % 3 = 0, -1 - id, id % 20000)) AS user_id", business_id_expr
        )
        jobs = {
            "offsets": lambda: OffsetModel.fit(model.matrix, iterations=2).predict(
                requests_df
            ),
            "tallies": lambda: model.tallies(requests_df),
        }
        for name, job in jobs.items():
            spark.sparkContext.setJobGroup(name, name)
            job().write.format("noop").mode("append").save()


@pytest.fixture(scope="module")
def rows_per_task(tmp_path_factory):
    """Return the number of shuffle records read by each task, keyed by job group and stage."""
    log_dir = tmp_path_factory.mktemp("events")
    command = [
        sys.executable,
        "-c",
        f"from {__name__} import run_logged; run_logged({str(log_dir)!r})",
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    job_group_by_stage = {}
    records_read = defaultdict(lambda: defaultdict(list))
    for event in map(
        json.loads, next(log_dir.glob("local-*")).read_text().splitlines()
    ):
        if event["Event"] == "SparkListenerJobStart":
            job_group_by_stage |= dict.fromkeys(
                event["Stage IDs"], event["Properties"].get("spark.jobGroup.id")
            )
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            stage_id = event["Stage ID"]
            records_read[job_group_by_stage[stage_id]][stage_id].append(
                event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
    return records_read


@pytest.mark.parametrize("job", ["offsets", "tallies"])
def test_task_shuffle_reads_do_not_exceed_three_times_median(rows_per_task, job):
    large_stages = [
        row_counts
        for row_counts in rows_per_task[job].values()
        if sum(row_counts) >= N_ROWS / 3
    ]
    assert large_stages
    assert [
        (max(row_counts), median(row_counts))
        for row_counts in large_stages
        if max(row_counts) > 3 * median(row_counts)
    ] == []
