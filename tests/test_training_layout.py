"""Test that training rows are partitioned without shuffling feature vectors and that shuffle files are cleaned up."""

from __future__ import annotations

import time
from pathlib import Path

import pytest

from starcast import runtime
from starcast.plans.features import prepare
from starcast.plans.workspace import Workspace


@pytest.fixture(scope="module")
def prepared(spark, small):
    return prepare(Workspace(spark, small))


def test_checkpoint_removes_upstream_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    shuffled_df = spark.range(1000).repartition(3, "id")
    checkpointed_df = runtime.materialize(shuffled_df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert sorted(checkpointed_df.collect()) == sorted(shuffled_df.collect())


def test_training_matrix_is_clustered_by_business(prepared, cluster_like):
    rows = (
        prepared.training_matrix()
        .selectExpr("spark_partition_id()", "business_id", "user_id")
        .collect()
    )
    assert len(rows) == prepared.neighbors.matrix.n_ratings and rows == sorted(rows)


def test_scoring_matrix_is_clustered_by_business(
    prepared, cluster_like, small, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_VALUES", 100)
    workspace = Workspace(cluster_like, small)
    scoring_df = prepared.scoring_matrix(workspace.unlabelled_requests())
    rows = scoring_df.selectExpr(
        "spark_partition_id()", "business_id", "business_stars"
    ).collect()
    sort_keys = [row[:2] for row in rows]
    assert len(rows) == workspace.requests().count() and sort_keys == sorted(sort_keys)


def test_training_and_scoring_ids_are_computed_once(spark, small):
    input_files = Workspace(spark, small).profiles_in_use("user").inputFiles()
    assert input_files and all("user_profiles" in file for file in input_files)
