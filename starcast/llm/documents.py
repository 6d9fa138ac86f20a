"""Shared helpers for corpus operators: document keys, text access and Arrow-based batch transformations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.runtime import ship_package

Rows = Iterable[Sequence[Any]]

# Approximate bytes of text passed to each Python call, to bound worker memory.
SLICE_BYTES = 1 << 20

# Spark does not split files into input partitions smaller than this.
MIN_SPLIT_BYTES = 4 << 20


def quoted_column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col(_quote_identifier(name))


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [quoted_column(name) for name in df.columns if name.lower() not in excluded]


def text_bytes(text_col: str) -> Column:
    """Cast the text column to UTF-8 bytes, treating null as empty."""
    return coalesce(quoted_column(text_col).cast("binary"), lit(b""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a join key from the id and text hash, which distinguishes documents even with null or duplicate ids."""
    return struct(
        quoted_column(id_col).alias("id"),
        xxhash64(text_bytes(text_col)).alias("text_hash"),
    )


def keyed_rows(
    docs: DataFrame, id_col: str, text_col: str, without: Iterable[str] = ()
) -> DataFrame:
    """Return ``(key, row)`` per document, with its columns nested in the ``row`` struct to avoid name collisions."""
    row = struct(*columns_except(docs, without))
    return docs.select(document_key(id_col, text_col).alias("key"), row.alias("row"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is too small for Spark to read on all cores; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(parallelism)
        if estimated_bytes < parallelism * MIN_SPLIT_BYTES
        else df
    )


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each totalling at most ``limit`` plus the size of its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    slice_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*slice_starts, len(sizes)]))


def to_record_batch(rows: Rows, schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def annotate(
    docs: DataFrame,
    batch_fn: Callable[..., Rows],
    schema: str,
    text: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``batch_fn`` receives a list of binary ``text`` values plus one list per column in ``extra_cols``, and returns one
    tuple per text. Only these columns are serialised to Python, and each row is evaluated once even if a downstream
    filter uses the results.
    """
    ship_package(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            for chunk in slices(pc.binary_length(inputs[0]).to_numpy(), SLICE_BYTES):
                results = batch_fn(*(values[chunk].to_pylist() for values in inputs))
                yield to_record_batch(results, arrow_schema).to_struct_array()

    udf_input = struct(
        *(
            column.alias(f"input_{index}")
            for index, column in enumerate((text, *extra_cols))
        )
    )
    output_cols = inline(array(arrow_udf(annotate_batches, spark_schema)(udf_input)))
    return docs.select(*columns_except(docs, spark_schema.names), output_cols)


def rewrite_texts(
    docs: DataFrame, rewrite_fn: Callable[[list[bytes]], Rows], text_col: str
) -> DataFrame:
    """Replace each text with the result of ``rewrite_fn``, keeping the original where the result is null."""
    nested_df = docs.select(
        text_bytes(text_col).alias("text"), struct("*").alias("row")
    )
    return with_new_texts(
        annotate(
            repartition_if_small(nested_df), rewrite_fn, "new_text string", col("text")
        ),
        text_col,
    )


def with_new_texts(df: DataFrame, text_col: str) -> DataFrame:
    """Flatten the ``row`` struct, overwriting ``text_col`` wherever ``new_text`` is not null."""
    text = coalesce("new_text", col("row")[text_col])
    return df.select(
        col("row").withField(_quote_identifier(text_col), text).alias("row")
    ).select("row.*")


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Rows]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's Arrow batches. It must yield bounded-size lists of row tuples."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(rows, arrow_schema) for rows in partition_fn(batches)
        ),
        spark_schema,
    )


def tuples(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Iterate over the rows of an Arrow batch as tuples."""
    return zip(*(values.to_pylist() for values in batch.columns))


def schema_with_leading_column(
    df: DataFrame, name: str, trailing_ddl: str
) -> StructType:
    """Build a nullable schema from the ``name`` field of ``df`` followed by the fields in ``trailing_ddl``."""
    return StructType([df.schema[name], *StructType.fromDDL(trailing_ddl)]).toNullable()
