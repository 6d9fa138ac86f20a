"""Helpers for building test data folders. All ids, profiles and malformed lines are synthetic."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starcast.sources.inputs import SCHEMAS
from starcast.sources.parsing import CSV_FIELDS

FIRST_EXTRA_LINE_NO = 1_000_000
NOON = datetime(2024, 1, 15, 12)

# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
EDGE_CASE_IDS = [
    " padded ",
    "Padded",
    '"quoted"',
    "#hash",
    "back\\slash",
    "null",
    "～",
    "\U0001f31f",
]
EDGE_CASE_STARS = [
    None,
    "",
    "0.0",
    "10",
    "4.",
    " 4.0",
    "4.0 ",
    "４",
    "4 stars",
    "stars",
    "NaN",
    "5.999",
    "1",
]


def _with_line_numbers(rows: Sequence[tuple]) -> list[tuple]:
    return [(FIRST_EXTRA_LINE_NO + 3 * i, *row) for i, row in enumerate(rows)]


# Each user gives all of these businesses the same rating, so that some weighted sums exceed the gate threshold.
_CORRELATED_RATINGS = [
    (user, business, "5" if i % 2 else "1")
    for i, user in enumerate(EDGE_CASE_IDS)
    for business in EDGE_CASE_IDS
    if user != business
]
_CONSTANT_RATINGS = [(user, "always three", "3.0") for user in EDGE_CASE_IDS[::2]]
_DIRTY_RATINGS = [
    *(("fickle", EDGE_CASE_IDS[0], stars) for stars in EDGE_CASE_STARS),
    ("fickle", EDGE_CASE_IDS[0], "n/a"),
    ("lone user", "lone business", "2"),
    ("user_id", "business_id", None),
    ("user_id", "fickle", "4"),
    (None, EDGE_CASE_IDS[0], "4"),
    ("fickle", "", "4"),
    (None, None, None),
]

EDGE_CASE_ROWS: dict[str, list[Any]] = {
    "ratings": _with_line_numbers(
        _CORRELATED_RATINGS + _CONSTANT_RATINGS + _DIRTY_RATINGS
    ),
    "score_requests": _with_line_numbers(
        [(name, name, "5") for name in EDGE_CASE_IDS * 2]
        + _CONSTANT_RATINGS
        + _DIRTY_RATINGS
        + [("nobody", "nowhere", "1")]
    ),
    "user_profiles": [
        {"user_id": EDGE_CASE_IDS[0]},
        {
            "user_id": EDGE_CASE_IDS[1],
            "fans": 2**40,
            "friends": "",
            "member_since": "2023-02-29",
        },
        {
            "user_id": EDGE_CASE_IDS[2],
            "fans": -7,
            "friends": "none",
            "member_since": "2024-03-01",
        },
        {
            "user_id": EDGE_CASE_IDS[3],
            "average_stars": float("nan"),
            "friends": "a,b,",
            "member_since": "2020-1-5",
        },
        {
            "user_id": EDGE_CASE_IDS[4],
            "average_stars": float("inf"),
            "friends": "None",
            "compliment_hot": 900,
        },
        {"user_id": "never seen", "compliment_hot": 10**9},
    ],
    "business_profiles": [
        {"business_id": EDGE_CASE_IDS[0]},
        {
            "business_id": EDGE_CASE_IDS[1],
            "state": "",
            "city": "",
            "categories": "",
            "hours": [],
        },
        {
            "business_id": EDGE_CASE_IDS[2],
            "state": "a.b`c",
            "city": EDGE_CASE_IDS[-1],
            "categories": "A,B, A, a, A, ",
        },
        {
            "business_id": EDGE_CASE_IDS[3],
            "state": "flags",
            "city": EDGE_CASE_IDS[-2],
            "stars": float("nan"),
        },
        {
            "business_id": EDGE_CASE_IDS[4],
            "state": "zz",
            "hours": [("monday", "9:0-17:0"), ("Sunday", None)],
        },
        {
            "business_id": "never seen",
            "state": "AA",
            "city": "Unused",
            "categories": "Unused",
        },
    ],
    "rating_events": 2
    * _with_line_numbers(
        [
            ("fickle", EDGE_CASE_IDS[0], "2", NOON, NOON + timedelta(hours=24)),
            (
                "fickle",
                EDGE_CASE_IDS[0],
                "3",
                NOON,
                NOON + timedelta(hours=24, microseconds=1),
            ),
            ("fickle", EDGE_CASE_IDS[0], "4", NOON - timedelta(days=400), NOON),
            ("fickle", EDGE_CASE_IDS[0], "5", None, NOON),
            ("lone user", "lone business", "2.5", NOON + timedelta(days=1), NOON),
            *((user, "just opened", "5", NOON, NOON) for user in EDGE_CASE_IDS),
            ("", None, "5", NOON, NOON),
        ]
    ),
    "rating_lines": _with_line_numbers(
        [
            ("odd name+1%.csv", line)
            for line in (
                "",
                ",,",
                "a,b",
                "a,b,4,5 stars",
                "a,b,4.5,x",
                " a,b ,5",
                "a,b,Stars",
            )
        ]
        + [("headers only.csv", "﻿user_id,business_id,stars")]
    ),
    "user_lines": _with_line_numbers(
        [
            (
                '{"user_id": "fickle", "fans": "12", "useful": 2.9, "cool": "n/a", "Fans": 1}',
            ),
            ('{"user_id": "fickle", "funny": -2.9, "badges": {"fans": 3}}',),
            ('{"user_id": "fickle"} trailing',),
            ('[{"user_id": "fickle"}]',),
            ('{"user_id": ""}',),
        ]
    ),
    "business_lines": _with_line_numbers(
        [
            (
                '{"business_id": "Padded", "city": "Caf\\u00e9", "hours": {"Sunday": null, "Friday": "1:0-2:0"}}',
            ),
            (
                '{"business_id": "just opened", "state": "??", "categories": "New, A, New", "hours": "always"}',
            ),
            ('{"business_id": "null", "hours": {}}',),
            ('{"attributes": {"business_id": "nested"}}',),
        ]
    ),
}


def to_arrow_table(name: str, rows: Sequence[Any]) -> pa.Table:
    """Build an Arrow table with the named input's schema from dictionaries or tuples in column order."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def read_rows(folder: str, name: str) -> list[dict[str, Any]]:
    """Read all rows of an input table."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_tables(folder: Path, base: str | None = None, **rows: Sequence[Any]) -> str:
    """Write every input table as Parquet, appending the given rows to those from the optional ``base`` folder."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        base_rows = read_rows(base, name) if base else []
        pq.write_table(
            to_arrow_table(name, [*base_rows, *rows.get(name, [])]),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_text_files(folder: Path, base: str) -> str:
    """Write the four main inputs of the ``base`` folder as CSV and JSON-lines files."""
    folder.mkdir(exist_ok=True)
    for name in ("ratings", "score_requests"):
        rows = sorted(read_rows(base, name), key=lambda row: row["line_no"])
        lines = (",".join(row[field] or "" for field in CSV_FIELDS) for row in rows)
        (folder / f"{name}.csv").write_text("\n".join(lines), encoding="utf-8")
    for name in ("user_profiles", "business_profiles"):
        rows = pq.read_table(f"{base}/{name}.parquet").to_pylist(
            maps_as_pydicts="strict"
        )
        (folder / f"{name}.json").write_text(
            "\n".join(map(json.dumps, rows)), encoding="utf-8"
        )
    return str(folder)


def add_input_file(table_dir: Path, rows: Sequence[Any]) -> Path:
    """Atomically add a Parquet file to an input table's folder, simulating a delivery from an upstream system."""
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(to_arrow_table(table_dir.stem, rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)
    return table_dir
