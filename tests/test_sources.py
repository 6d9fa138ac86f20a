"""Test text file reading, line parsing and CSV export. The malformed lines are synthetic test data."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starcast.operators import cleaning
from starcast.plans import ingest, model
from starcast.runtime import literal_table
from starcast.sources import parsing, schemas
from starcast.sources.inputs import Inputs
from starcast.sources.tables import Table
from starcast.sources.text import read_lines
from tests import folders
from tests.comparing import assert_same_rows, physical_plan

PREDICTIONS_SCHEMA = "line_no long, user_id string, business_id string, stars double"


def parse_businesses(spark, *lines):
    lines_df = literal_table(spark, list(enumerate(lines)), schemas.EXPORTED_LINES)
    return sorted(
        parsing.parse_profile_lines(lines_df, schemas.BUSINESS_PROFILES).collect()
    )


def test_lines_are_numbered_across_files_and_splits(cluster_like, tmp_path):
    lines_by_file = {
        "b 1+1.csv": [f"second {n}" for n in range(3000)],
        "a.csv": ["first", "", "first again"],
        "c.csv": [],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("".join(f"{line}\r\n" for line in lines))
    ordered_lines = [
        (name, line) for name in sorted(lines_by_file) for line in lines_by_file[name]
    ]
    actual = sorted(read_lines(cluster_like, str(tmp_path)).collect())
    assert actual == [
        (line_no, *line) for line_no, line in enumerate(ordered_lines, start=1)
    ]


@pytest.mark.parametrize("name", ["user_profiles", "business_profiles"])
def test_json_profiles_match_source_table(spark, small, tmp_path, name):
    text_inputs = Inputs(spark, folders.write_text_files(tmp_path, small))
    assert_same_rows(
        text_inputs.profiles(name), Inputs(spark, small).profiles(name), tolerance=0
    )


def test_profile_field_can_map_to_custom_json_key(spark, tmp_path):
    (tmp_path / "user_profiles.json").write_text(
        '{"user_id": "ann", "joined.on": "2020-01-02", "member_since": "x"}'
    )
    users_df = Inputs(
        spark, str(tmp_path), json_keys={"member_since": "joined.on"}
    ).profiles("user_profiles")
    assert users_df.select("user_id", "member_since").collect() == [
        ("ann", "2020-01-02")
    ]


def test_load_ratings_deduplicates_and_quarantines_invalid_rows_with_reason(
    spark, tmp_path
):
    lines = [
        "who,what,stars",
        "ann,cafe,2.0",
        "ann,cafe,5,extra",
        "a,b,4,stars",
        "ann,cafe,9",
        ",bar,3",
        "x",
    ]
    (tmp_path / "ratings.csv").write_text("\n".join(lines))
    clean_df = ingest.load_ratings(spark, tmp_path, f"{tmp_path}/work")
    assert clean_df.collect() == [("ann", "cafe", 5, 3, 2)]
    quarantine_df = (
        Table(spark, f"{tmp_path}/work/quarantine/ratings")
        .read()
        .select("line_no", "status")
    )
    assert sorted(quarantine_df.collect()) == [
        (5, "bad_stars"),
        (6, "missing_id"),
        (7, "missing_id"),
    ]


def test_stars_column_is_optional_in_requests_file(spark, tmp_path):
    path = tmp_path / "today.txt"
    path.write_text(
        "﻿user_id,business_id\nann,cafe\nann,cafe\nbob,bar,4.0\nbob\n", encoding="utf-8"
    )
    requests_df = cleaning.clean_requests(
        Inputs(spark, score_requests=path).csv_rows("score_requests")
    )
    assert sorted(requests_df.collect()) == [
        (2, "ann", "cafe", None),
        (3, "ann", "cafe", None),
        (4, "bob", "bar", 4),
    ]


def test_line_is_malformed_unless_exactly_one_json_object(spark):
    valid_line = '{"business_id": "x"}'
    lines = [
        "",
        " ",
        "null",
        "7",
        '"x"',
        "[]",
        f"[{valid_line}]",
        valid_line[:-1],
        valid_line + "x",
        valid_line + valid_line,
        f"{valid_line},{valid_line}",
    ]
    lines += [
        f"{valid_line}]",
        valid_line.replace('"', "'"),
        '{"business_id": "x",}',
        '{"business_id": "x", "stars": NaN}',
    ]
    lines += [
        '{"business_id": "x", "state": [1*]}',
        '{"business_id": "x", "hours": {]"a": "1"}}',
        valid_line + "]}",
    ]
    lines += [
        f'],"items":[{valid_line}',
        f'{valid_line}],"items":[{valid_line}',
        f'{valid_line}],"items":[{valid_line},{valid_line}',
        f'{valid_line}],"x":[7',
    ]
    rows = parse_businesses(spark, *lines)
    assert [(row.status, row.business_id) for row in rows] == [
        ("malformed", None)
    ] * len(lines)
    assert [
        row.status for row in parse_businesses(spark, f"\t{valid_line} ", "{}")
    ] == ["ok", "missing_id"]


def test_duplicate_json_key_uses_last_value(spark):
    first, second, third = parse_businesses(
        spark,
        '{"business_id": "", "business_id": "x", "stars": 1, "stars": null, "hours": {"a": "1", "a": "2"}}',
        '{"business_id": "x", "hours": {"a": "1"}, "hours": 7, "stars": {"stars": 2}, "city": "Ely"}',
        '{"business_id": "x", "hours": 7, "hours": {"b": null}}',
    )
    assert (first.business_id, first.stars, first.hours) == ("x", None, {"a": "2"})
    assert (second.hours, second.stars, second.city) == (None, None, "Ely")
    assert third.hours == {"b": None}


def test_non_object_hours_parse_as_null(spark):
    values = [
        '"{\\"Monday\\": \\"1\\"}"',
        "[]",
        '[{"Monday": "1"}]',
        '""',
        "null",
        "{}",
    ]
    rows = parse_businesses(
        spark, *(f'{{"hours": {value}, "business_id": "x"}}' for value in values)
    )
    assert [(row.status, row.hours) for row in rows] == [("ok", None)] * 5 + [
        ("ok", {})
    ]


def test_parsed_lines_are_accepted_or_quarantined(spark, messy, tmp_path):
    parsed_df = ingest.parse_rating_lines(spark, messy, str(tmp_path))
    status_counts = dict(parsed_df.groupBy("status").count().collect())
    quarantine_df = Table(spark, f"{tmp_path}/quarantine/rating_lines").read()
    assert (
        Table(spark, f"{tmp_path}/accepted/rating_lines").read().count()
        == status_counts["ok"]
    )
    assert quarantine_df.columns == ["line_no", "file_name", "raw_line", "status"]
    assert (
        quarantine_df.count()
        == parsed_df.count() - status_counts["ok"] - status_counts["header"]
    )


def test_validation_rejects_schema_mismatch(spark, small, tmp_path):
    path = tmp_path / "ratings.parquet"
    pq.write_table(pa.table({"line_no": [1], "user_id": ["ann"], "stars": [4.0]}), path)
    with pytest.raises(
        ValueError,
        match="business_id should be string but is absent; stars should be string",
    ):
        ingest.validate_inputs(spark, Inputs(spark, small, ratings=path))


def test_missing_and_unknown_input_errors_include_input_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ratings"):
        Inputs(spark, str(tmp_path)).path("ratings")
    with pytest.raises(ValueError, match="raitings"):
        Inputs(spark, raitings="x.csv")


@pytest.mark.parametrize("output", ["ratings.csv", "notes", "folder.csv"])
def test_overwriting_non_export_path_fails_before_reading_inputs(
    spark, tmp_path, output
):
    (tmp_path / "folder.csv").mkdir()
    for name in ("ratings.csv", "notes"):
        (tmp_path / name).write_text("user_id,business_id,stars\n")
    with pytest.raises(FileExistsError):
        model.predict_ratings(
            spark, tmp_path / "no data", output=str(tmp_path / output)
        )


def test_text_input_is_read_and_parsed_once(spark, tmp_path):
    path = tmp_path / "user_profiles.json"
    path.write_text('{"user_id": "ann", "fans": 3}\nbroken')
    inputs = Inputs(spark, str(tmp_path))
    assert sorted(
        inputs.parsed_profiles("user_profiles").select("line_no", "raw_line").collect()
    ) == [
        (1, None),
        (2, "broken"),
    ]
    path.write_text("")
    assert inputs.profiles("user_profiles").first().fans == 3
    assert "json" not in physical_plan(inputs.profiles("user_profiles")).lower()
