"""Read text files with line numbers, which are used to deduplicate ratings and to order the output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
)

from starcast.runtime import materialize, materialize_lookup, materialize_via_parquet

LineConverter = Callable[[DataFrame], DataFrame]

_SPLIT_KEY = ["file_path", "file_block_start"]


def unescape_path(path: Column) -> Column:
    """Percent-decode a file URI. Unlike in query string decoding, plus signs are preserved."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def with_splits(text_df: DataFrame) -> DataFrame:
    """Select each ``raw_line`` of a batch or streaming text source along with its file split metadata."""
    return text_df.select(
        *(f"_metadata.{name}" for name in _SPLIT_KEY), col("value").alias("raw_line")
    )


def read_lines(
    spark: SparkSession,
    path: str,
    skip: str | None = None,
    convert: LineConverter | None = None,
) -> DataFrame:
    """Read a file or folder as ``(line_no, file_name, raw_line)``, numbered from 1 across files in name order.

    Lines equal to ``skip`` are dropped before numbering. ``convert`` optionally parses ``raw_line`` into other columns.
    The files are read and converted once, then materialized as Parquet so later steps read only the columns they need.
    """
    text_df = spark.read.text(path)
    if skip is not None:
        text_df = text_df.filter(col("value") != skip)
    lines = with_splits(text_df).withColumn("serial", monotonically_increasing_id())
    materialized, _ = materialize_via_parquet(convert(lines) if convert else lines)
    return _with_line_numbers(materialized, restart_for=[])


def number_lines_by_file(batch: DataFrame) -> DataFrame:
    """Return a ``with_splits`` micro-batch as ``(line_no, file_name, raw_line)``, numbered from 1 in each file."""
    return _with_line_numbers(
        materialize(batch.withColumn("serial", monotonically_increasing_id())),
        ["file_path"],
    )


def _with_line_numbers(lines: DataFrame, restart_for: list[str]) -> DataFrame:
    """Assign line numbers without sorting the lines, using per-split row counts to compute each split's offset."""
    splits = lines.groupBy(_SPLIT_KEY).agg(
        F.min("serial").alias("first"), count("*").alias("size")
    )
    n_preceding = F.sum("size").over(
        Window.partitionBy(*restart_for).orderBy(*_SPLIT_KEY)
    ) - col("size")
    file_name = unescape_path(substring_index("file_path", "/", -1))
    offsets = splits.select(
        *_SPLIT_KEY,
        file_name.alias("file_name"),
        (n_preceding + 1 - col("first")).alias("shift"),
    )
    line_no = expr("serial + shift AS line_no")
    data_columns = lines.drop(*_SPLIT_KEY, "serial").columns
    return lines.join(materialize_lookup(offsets), _SPLIT_KEY).select(
        line_no, "file_name", *data_columns
    )
