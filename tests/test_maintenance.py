"""Tests that stored tables converge to the same state when input batches are split, replayed or interrupted."""

from __future__ import annotations

import pytest

from starcast.plans import (
    estimates,
    estimates_sql,
    ratings,
    ratings_sql,
)
from starcast.sources import versions
from starcast.sources.tables import Table
from tests import folders
from tests.comparing import assert_same_rows, run_sql


def test_neighbor_links_are_reused_until_ratings_change(spark, small, tmp_path):
    data_dir = folders.write_tables(tmp_path / "data", base=small)
    work_dir = f"{tmp_path}/work"
    estimates.neighbor_votes(spark, data_dir, work_dir)
    assert_same_rows(
        estimates.cf_predict(spark, data_dir, work_dir),
        run_sql(estimates_sql.REQUEST_ESTIMATES, data_dir),
    )
    assert len(list(versions.iter_versions_desc(spark, f"{work_dir}/neighbors"))) == 1

    folders.write_tables(
        tmp_path / "data", base=small, ratings=folders.EDGE_CASE_ROWS["ratings"]
    )
    leave_one_out_df = estimates.cf_predict_leave_one_out(spark, data_dir, work_dir)
    assert_same_rows(
        leave_one_out_df, run_sql(estimates_sql.LEAVE_ONE_OUT_ESTIMATES, data_dir)
    )
    assert len(list(versions.iter_versions_desc(spark, f"{work_dir}/neighbors"))) == 2


def test_extend_id_dictionaries_is_idempotent(spark, messy, tmp_path):
    ratings.extend_id_dictionaries(spark, messy, str(tmp_path))
    rerun_df = ratings.extend_id_dictionaries(spark, messy, str(tmp_path))
    expected_sql = (
        f"SELECT * REPLACE (false AS is_new) FROM ({ratings_sql.EXTENDED_DICTIONARIES})"
    )
    assert_same_rows(rerun_df, run_sql(expected_sql, messy))
