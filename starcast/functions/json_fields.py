"""JSON Lines parsing with strict syntax validation and lenient type coercion."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode_outer,
    from_json,
    get,
    lit,
    map_concat,
    map_entries,
    map_filter,
    regexp_replace,
    size,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from starcast.functions.numeric import as_column

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def with_json_object(
    df: DataFrame, json_col: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Parse the top-level ``keys`` of ``json_col`` into a struct of strings in ``output_col``.

    The result is null unless the line is exactly one valid JSON object. By default, ``from_json`` recovers from some
    syntax errors and ignores trailing content. To catch both, reject any record flagged as corrupt and require the
    line to be the only element between two sentinels in a wrapper array. A line that closes the array early loses a
    sentinel and cannot forge one, because the sentinel holds the line's own hash.
    """
    record_schema = StructType([StructField(key, StringType()) for key in keys])
    schema = StructType(
        [
            StructField("items", ArrayType(record_schema)),
            StructField("complaint", StringType()),
        ]
    )
    digest = xxhash64(json_col).cast("string")
    sentinel = concat(lit(f'{{{json.dumps(keys[0])}:"'), digest, lit('"}'))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), json_col, lit(","), sentinel, lit("]}")
    )
    parsed = from_json(
        wrapped, schema, STRICT_JSON | {"columnNameOfCorruptRecord": "complaint"}
    )
    # The generator blocks predicate pushdown, so a downstream filter cannot make Spark parse a line twice.
    df = df.withColumn(output_col, explode_outer(array(parsed)))
    items = col(output_col)["items"]
    is_intact = (
        (size(items) == 3)
        & (get(items, 0)[keys[0]] == digest)
        & (get(items, 2)[keys[0]] == digest)
    )
    return df.withColumn(
        output_col,
        when(col(output_col)["complaint"].isNull() & is_intact, get(items, 1)),
    )


def to_double(text: Column | str) -> Column:
    """Parse a string as a double, returning null if it is not numeric."""
    column = as_column(text)
    return when(column.rlike(NUMBER_PATTERN), column.try_cast("double"))


def to_long(text: Column | str) -> Column:
    """Parse a string as a long, truncating any fraction. Return null for non-numeric input or 64-bit overflow."""
    column = as_column(text)
    number = column.try_cast("double")
    truncated = when(F.abs(number) < 2.0**63, number.try_cast("long"))
    integer_part = regexp_replace(column, r"\.[0-9]*\z", "").try_cast("long")
    return when(column.rlike(NUMBER_PATTERN), coalesce(integer_part, truncated))


def to_text_map(json_col: Column | str, key: str, text: Column) -> Column:
    """Parse the JSON field ``key`` as a string map, returning null if its value, ``text``, is not an object.

    The line is parsed again because ``text`` alone does not distinguish an object from a JSON-encoded string. If the
    object has duplicate keys, the last value is kept.
    """
    schema = StructType([StructField(key, MapType(StringType(), StringType()))])
    entries = map_entries(from_json(json_col, schema, STRICT_JSON)[key])

    def upsert_entry(acc: Column, entry: Column) -> Column:
        other_entries = map_filter(acc, lambda k, _: k != entry["key"])
        return map_concat(other_entries, create_map(entry["key"], entry["value"]))

    return when(
        text.startswith("{"),
        aggregate(entries, create_map().cast(schema[key].dataType), upsert_entry),
    )


def sorted_entries(map_col: Column | str) -> Column:
    """Convert a map to an array of ``(key, value)`` structs sorted by key, so it can be compared and grouped."""
    return sort_array(map_entries(map_col))
