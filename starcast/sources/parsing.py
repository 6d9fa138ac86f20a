"""Parse text lines into typed rows, with a status column that records why a line was excluded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    isnull,
    max_by,
    split,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, MapType, StructType

from starcast.functions import json_fields
from starcast.functions.stars import has_valid_ids, is_header, is_valid_id, parse_stars

OK = "ok"
HEADER = "header"

CSV_FIELDS = ("user_id", "business_id", "stars")


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows whose ``status`` is ``ok``."""
    return df.filter(col("status") == OK).drop("status", "raw_line")


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their source columns and ``status``. Headers are not quarantined."""
    source_columns = df.columns[: df.columns.index("status")]
    return df.filter(~col("status").isin(OK, HEADER)).select(*source_columns, "status")


def split_csv_lines(lines: DataFrame) -> DataFrame:
    """Add the first three fields of ``raw_line`` as string columns, null if missing. The format has no quoting."""
    fields = split("raw_line", ",", len(CSV_FIELDS) + 1)
    return lines.withColumns(
        {name: get(fields, position) for position, name in enumerate(CSV_FIELDS)}
    )


def csv_fields(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with the three fields of a rating or request, as strings."""
    # A header may have any number of columns; use its last one so the row can still be identified as a header.
    stars = when(is_header("raw_line"), substring_index("raw_line", ",", -1)).otherwise(
        col("stars")
    )
    return split_csv_lines(lines).withColumn("stars", stars).drop("raw_line")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into a ``status`` and, for ``ok`` rows, its IDs and whole-number stars."""
    status = (
        when(is_header("raw_line"), HEADER)
        .when(isnull("stars"), "short")
        .when(~has_valid_ids(), "missing_id")
        .when(parse_stars("stars").isNull(), "bad_stars")
        .otherwise(OK)
    )
    values = {
        "user_id": col("user_id"),
        "business_id": col("business_id"),
        "stars": parse_stars("stars"),
    }
    return _with_values_if_ok(
        split_csv_lines(lines).withColumn("status", status), lines.columns, values
    )


def parse_profile_lines(
    lines: DataFrame, schema: StructType, json_keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each JSON ``raw_line`` into a ``status`` and, for ``ok`` rows, the fields of ``schema``.

    A line is ``malformed`` unless it is exactly one JSON object, and ``missing_id`` if it has no value for the
    schema's first field. A type mismatch nulls only the affected field. JSON keys default to the field names
    and can be overridden with ``json_keys``.
    """
    keys = [(json_keys or {}).get(name, name) for name in schema.names]
    parsed_df = json_fields.with_json_object(lines, "raw_line", keys, "_record")
    record = col("_record")
    status = (
        when(record.isNull(), "malformed")
        .when(~is_valid_id(record[keys[0]]), "missing_id")
        .otherwise(OK)
    )
    # Cast all counters in one transform; separate expressions would make the generated code too large to compile.
    counter_keys = [
        key for key, field in zip(keys, schema) if isinstance(field.dataType, LongType)
    ]
    counts = transform(
        array([record[key] for key in counter_keys]), json_fields.to_long
    )

    def cast_field(key: str, data_type: DataType) -> Column:
        if key in counter_keys:
            return col("_counts")[counter_keys.index(key)]
        if isinstance(data_type, DoubleType):
            return json_fields.to_double(record[key])
        if isinstance(data_type, MapType):
            return json_fields.to_text_map("raw_line", key, record[key])
        return record[key]

    values = {
        field.name: cast_field(key, field.dataType) for key, field in zip(keys, schema)
    }
    return _with_values_if_ok(
        parsed_df.withColumns({"status": status, "_counts": counts}),
        lines.columns,
        values,
    )


def get_latest_profiles(
    parsed_df: DataFrame, schema: StructType, order_by: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Return the latest accepted profile for each ID, as determined by the ``order_by`` columns."""
    key, *fields = schema.fieldNames()
    latest_record = max_by(struct(*fields, *order_by), struct(*order_by))
    return (
        filter_accepted(parsed_df)
        .groupBy(key)
        .agg(latest_record.alias("newest"))
        .select(key, "newest.*")
    )


def _with_values_if_ok(
    df: DataFrame, source_columns: list[str], values: dict[str, Column]
) -> DataFrame:
    is_ok = col("status") == OK
    return df.select(
        *source_columns,
        "status",
        *(when(is_ok, value).alias(name) for name, value in values.items()),
    )
