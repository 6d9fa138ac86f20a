"""Tests that checkpoints are deleted when the step that needs them finishes."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from starcast import runtime
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import NeighborModel
from starcast.plans import model
from starcast.plans.features import prepare
from starcast.plans.workspace import Workspace
from tests.comparing import shuffled_columns
from tests.test_neighbors import (
    LENIENT_RULE,
    make_ratings_df,
    create_pairs_df,
    assert_matches_brute_force,
    make_skewed_ratings,
)


@pytest.fixture
def new_checkpoints(spark):
    """Return a function that lists the checkpoints created during the test that are still on disk."""
    runtime.ensure_shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    return lambda: set(checkpoint_dir.iterdir()) - existing_checkpoints


def test_step_deletes_only_its_own_unretained_checkpoints(spark, new_checkpoints):
    upstream_df = runtime.materialize(spark.range(3))
    get_shared_df = runtime.once(lambda: runtime.materialize(spark.range(2)))
    with runtime.transient_checkpoints(spark) as retain:
        retained_df = retain(
            runtime.materialize(runtime.materialize(upstream_df.union(get_shared_df())))
        )
    with pytest.raises(ZeroDivisionError), runtime.transient_checkpoints(spark):
        runtime.materialize(retained_df).count() / 0
    assert len(new_checkpoints()) == 3
    assert [df.count() for df in (upstream_df, get_shared_df(), retained_df)] == [
        3,
        2,
        5,
    ]


def test_training_set_retains_only_training_rows_checkpoint(
    cluster_like, small, new_checkpoints
):
    prepared = prepare(Workspace(cluster_like, small))
    existing_checkpoints = new_checkpoints()
    training_set = prepared.training_set()
    assert len(new_checkpoints() - existing_checkpoints) == 1
    assert training_set.rows.count() == prepared.neighbors.matrix.n_ratings


def test_estimate_checkpoints_input_pairs_once(cluster_like, new_checkpoints):
    ratings = make_skewed_ratings()
    neighbor_model = NeighborModel.fit(make_ratings_df(cluster_like, ratings))
    existing_checkpoints = new_checkpoints()
    estimates_df = neighbor_model.estimate(
        create_pairs_df(cluster_like, [("u1", "b1"), ("u2", "hot")]), LENIENT_RULE
    )
    # One checkpoint each for the resolved pairs, their business sizes and their routes.
    assert len(new_checkpoints() - existing_checkpoints) == 3
    assert_matches_brute_force(estimates_df.collect(), ratings, LENIENT_RULE)


def test_later_batch_is_scored_after_model_publish_and_deduplicated_once(
    spark, unrated, tmp_path, monkeypatch
):
    calls = []
    original_estimate = NeighborModel.estimate

    def estimate_spy(self, pairs):
        calls.append(
            (
                Workspace(spark, unrated, str(tmp_path)).is_published("model"),
                shuffled_columns(pairs),
            )
        )
        return original_estimate(self, pairs)

    monkeypatch.setattr(NeighborModel, "estimate", estimate_spy)
    model.score_with_saved_model(spark, unrated, str(tmp_path))
    assert calls == [(True, [])]


def test_sliced_training_set_preserves_rows_and_partitioning(
    cluster_like, small, monkeypatch
):
    prepared = prepare(Workspace(cluster_like, small))
    monkeypatch.setattr("starcast.operators.features.ROWS_PER_TASK", 100)
    monkeypatch.setattr("starcast.operators.features.ROWS_PER_PART", 40)
    unsliced = prepared.training_set()
    monkeypatch.setattr(runtime, "ROWS_AT_ONCE", 100)
    monkeypatch.setattr(runtime, "SLICES", 2)
    sliced = prepared.training_set()
    assert len(sliced.slices) == 2 and all(
        df.count() < 0.7 * unsliced.n_rows for df in sliced.slices
    )
    actual, expected = (
        training_set.rows.selectExpr("spark_partition_id()", "*").collect()
        for training_set in (sliced, unsliced)
    )
    assert actual == expected


def test_sliced_search_matches_brute_force_without_copying_ratings(
    cluster_like, new_checkpoints
):
    ratings = make_skewed_ratings()
    neighbor_model = NeighborModel.of(
        RatingMatrix.of(make_ratings_df(cluster_like, ratings), keep_copy=False)
    )
    # One checkpoint each for the matrix cells, users, businesses and links.
    assert len(new_checkpoints()) == 4 and neighbor_model.matrix.ratings.count() == len(
        ratings
    )
    assert_matches_brute_force(
        neighbor_model.estimate_left_out(LENIENT_RULE, n_slices=3).collect(),
        ratings,
        LENIENT_RULE,
        hide=True,
    )


def test_job_cleanup_retains_result_and_caller_owned_checkpoints(
    spark, new_checkpoints
):
    get_shared_df = runtime.once(lambda: runtime.materialize(spark.range(2)))
    intermediate_dfs = []

    def run_job():
        get_local_df = runtime.once(lambda: runtime.materialize(spark.range(3)))
        intermediate_dfs.extend(
            runtime.run_in_parallel(
                spark,
                get_local_df,
                get_shared_df,
                lambda: runtime.materialize(spark.range(4)),
            )
        )
        return runtime.materialize(
            intermediate_dfs[0].union(intermediate_dfs[1]).union(intermediate_dfs[2])
        )

    result_df = runtime.run_with_checkpoint_cleanup(spark, run_job)
    assert len(new_checkpoints()) == 2 and (
        result_df.count(),
        get_shared_df().count(),
    ) == (9, 2)
