"""Test checkpoint directories, size-based join hints and distributed row numbering."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from starcast import runtime
from starcast.operators import means, ordering
from tests.comparing import physical_plan


def make_session_stub(master, **settings):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_uses_configured_checkpoint_dir():
    session = make_session_stub("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        runtime.ensure_shared_folder(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.ensure_shared_folder(make_session_stub(master))


def test_local_session_reuses_temporary_checkpoint_dir():
    session = make_session_stub("local[2]")
    assert runtime.ensure_shared_folder(session) == runtime.ensure_shared_folder(
        session
    )


@pytest.mark.parametrize(
    ("n_rows", "strategy"),
    [
        (10**3, "BroadcastHashJoin"),
        (10**7, "ShuffledHashJoin"),
        (10**10, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_lookup_size(spark, n_rows, strategy):
    joined_df = spark.range(10**12).join(
        runtime.with_lookup_hint(spark.range(n_rows), n_rows), "id"
    )
    assert strategy in physical_plan(joined_df)


def test_parallel_actions_share_memoized_result_and_propagate_errors(spark):
    get_shared_result = runtime.once(object)
    first, second = runtime.run_in_parallel(spark, get_shared_result, get_shared_result)
    assert first is second
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(spark, get_shared_result, lambda: 1 / 0)


def test_rows_are_numbered_across_partitions(cluster_like):
    numbered_df, row_count = ordering.number_rows(
        cluster_like.range(999, -1, -1), ["id"], "position"
    )
    assert numbered_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert row_count == numbered_df.filter("id = position").count() == 1000


def test_hot_business_is_split_into_blocks_across_partitions(cluster_like):
    ratings_df = cluster_like.range(2600).selectExpr(
        "format_string('u%04d', id) AS user_id",
        "if(id < 2500, 'hot', 'cool') AS business_id",
        "int(id % 5) AS stars",
    )
    blocks = sorted(means.rater_blocks(ratings_df).collect())
    assert [row[:3] for row in blocks] == [
        ("cool", 0, 100),
        ("hot", 0, 1000),
        ("hot", 1, 1000),
        ("hot", 2, 500),
    ]
    assert [user_id for row in blocks[1:] for user_id in row.user_ids] == [
        f"u{i:04d}" for i in range(2500)
    ]
    assert blocks[2].stars[:6] == [0, 1, 2, 3, 4, 0]
