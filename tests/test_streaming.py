"""Test that streaming results match batch results regardless of arrival order, micro-batch boundaries or restarts."""

from __future__ import annotations

import json
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from starcast.operators.matrix import RatingMatrix
from starcast.plans import ingest_sql
from starcast.sources.inputs import Inputs
from starcast.sources.tables import Table
from starcast.streaming import ratings, ratings_sql
from tests import folders
from tests.comparing import assert_same_rows, run_sql
from tests.failures import stop_after_writing

# Each stream's side-output table for rejected events, and the query for its expected rows.
SIDE_OUTPUTS = {
    ratings.stream_upsert_ratings: (
        "invalid_events",
        f"SELECT event_id FROM rating_events ANTI JOIN ({ingest_sql.VALID_EVENTS}) USING (event_id)",
    ),
    ratings.stream_daily_business_ratings: (
        "late_events",
        f"SELECT event_id FROM ({ingest_sql.VALID_EVENTS}) WHERE received_at > rated_at + INTERVAL 1 DAY",
    ),
}

REQUESTS_WITHOUT_IDS_SQL = f"""
SELECT line_no FROM score_requests WHERE NOT {ingest_sql.HAS_IDS} AND NOT {ingest_sql.REQUEST_HEADER}
"""


def run_stream_with_interruption(spark, job, data_dir, input_name, table_name, folder):
    """Stream the input in three randomly ordered batches, failing between the second batch's write and commit."""
    rows = folders.read_rows(data_dir, input_name)
    random.Random(1).shuffle(rows)
    source_dir = folders.add_input_file(folder / f"{input_name}.parquet", rows[0::3])
    inputs = Inputs(spark, data_dir, **{input_name: source_dir})
    job(spark, inputs, str(folder))
    folders.add_input_file(source_dir, rows[1::3])
    with stop_after_writing(table_name), pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        job(spark, inputs, str(folder))
    folders.add_input_file(source_dir, rows[2::3])
    return job(spark, inputs, str(folder))


def test_small_batches_on_hot_business_update_support_without_rebuilding_matrix(
    spark, medium, tmp_path, monkeypatch
):
    events = folders.read_rows(medium, "rating_events")
    data_dir = tmp_path / "data"
    folders.add_input_file(
        data_dir / "ratings.parquet", folders.read_rows(medium, "ratings")
    )
    ((hot_business_id, _),) = Counter(
        row["business_id"] for row in folders.read_rows(medium, "ratings")
    ).most_common(1)
    for batch in ([], events[:100], events[100:200]):
        assert not batch or hot_business_id in {event["business_id"] for event in batch}
        folders.add_input_file(data_dir / "rating_events.parquet", batch)
        support_df = ratings.stream_co_rating_support(spark, data_dir, str(tmp_path))
        monkeypatch.setattr(RatingMatrix, "of", None)
    assert_same_rows(support_df, run_sql(ratings_sql.CURRENT_SUPPORT, data_dir))
    assert support_df.filter("old_n < 3").count() > 0


def test_uploaded_text_files_are_ingested_exactly_once(spark, messy, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    files = run_sql(
        "SELECT file_name, list(raw_line ORDER BY line_no) AS lines FROM rating_lines GROUP BY 1",
        messy,
    )
    for file in files.to_pylist():
        (upload_dir / file["file_name"]).write_text(
            "".join(f"{line}\n" for line in file["lines"]), encoding="utf-8"
        )
        summary_df = ratings.stream_ingest_rating_files(
            spark, Inputs(spark, rating_lines=upload_dir), str(tmp_path)
        )
    assert_same_rows(summary_df, run_sql(ratings_sql.UPLOAD_SUMMARY, messy))


def test_single_parquet_file_can_be_streamed(spark, messy):
    assert_same_rows(
        ratings.stream_ingest_rating_files(spark, messy),
        run_sql(ratings_sql.UPLOAD_SUMMARY, messy),
    )


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path):
    source_dir = tmp_path / "rating_events.parquet"
    source_dir.mkdir()
    assert (
        ratings.stream_daily_business_ratings(spark, tmp_path, str(tmp_path)).count()
        == 0
    )
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            ratings.stream_daily_business_ratings,
            spark,
            tmp_path,
            str(tmp_path),
            every="1 second",
        )
        folders.add_input_file(
            source_dir, [(1, "ann", "cafe", "4", folders.NOON, folders.NOON)]
        )
        deadline = time.monotonic() + 120
        while (
            not Table(spark, f"{tmp_path}/daily_business_ratings").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        spark.streams.active[0].stop()
        assert stream_future.result().collect() == [
            ("cafe", folders.NOON.date(), 1, 0, 4.0)
        ]
    assert not spark.streams.active
