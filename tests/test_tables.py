"""Test that table writes are atomic and each micro-batch is applied exactly once."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from starcast.runtime import literal_table
from starcast.sources import files, tables, versions
from starcast.sources.tables import Table


def rows(spark, **values):
    return literal_table(spark, list(values.items()), "key string, value int")


def read_sorted_rows(table):
    return sorted(table.read().collect())


def test_upserts_apply_in_order_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LAYERS", 3)
    table = Table(spark, str(tmp_path), ["key"])
    expected = {}
    for updates in ({"a": 1, "b": 1}, {"a": 2}, {"a": None, "c": 3}, {}, {"b": 5}):
        table.upsert(rows(spark, **updates))
        expected |= updates
        assert read_sorted_rows(table) == sorted(expected.items())
    assert [
        version.manifest["whole"]
        for version in versions.iter_versions_desc(spark, table.path)
    ].count(True) == 1


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"])
    original_df = table.replace(rows(spark, a=1))
    with pytest.raises(PySparkException):
        table.upsert(
            original_df.selectExpr("key", "int(raise_error('stopped')) AS value")
        )
    assert read_sorted_rows(table) == [("a", 1)]
    table.upsert(rows(spark, a=2))
    assert read_sorted_rows(table) == [("a", 2)]
    assert original_df.collect() == [("a", 1)]


def test_version_without_manifest_is_not_visible(spark, tmp_path):
    with pytest.raises(KeyboardInterrupt), versions.publish(
        spark, str(tmp_path)
    ) as path:
        rows(spark, a=1).write.parquet(path)
        raise KeyboardInterrupt
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2):
        table.append(rows(spark, a=batch_id), batch_id)
    assert read_sorted_rows(table) == [("a", 0), ("a", 1), ("a", 2)]
    table.replace(rows(spark, b=0))
    assert read_sorted_rows(table) == [("b", 0)]


def test_manifest_reads_per_append_do_not_grow_with_table_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LAYERS", 3)
    table = Table(spark, str(tmp_path))
    manifest_read_counts = {}
    for batch_id in range(30):
        with patch.object(files, "read_json", wraps=files.read_json) as read_json_spy:
            for _ in range(2):
                assert table.append(rows(spark, a=batch_id), batch_id).collect() == [
                    ("a", batch_id)
                ]
            table.read()
        manifest_read_counts[batch_id] = read_json_spy.call_count
        monkeypatch.setattr(
            files,
            "list_names",
            lambda *_: pytest.fail("The versions were listed again."),
        )
    assert read_sorted_rows(table) == [("a", batch_id) for batch_id in range(30)]
    assert manifest_read_counts[28] == manifest_read_counts[4]


def test_versions_before_latest_full_snapshot_are_not_required(spark, tmp_path):
    (tmp_path / "v00000041").mkdir()
    table = Table(spark, str(tmp_path), ["key"])
    table.replace(rows(spark, a=1))
    table.upsert(rows(spark, b=2))
    assert (
        read_sorted_rows(table) == [("a", 1), ("b", 2)]
        and versions.get_current_version(spark, table.path).number == 43
    )
