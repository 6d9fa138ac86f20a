"""Row numbering and ranking that avoid processing a whole table or a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number, spark_partition_id

from starcast.functions.positions import position_in_partition
from starcast.runtime import materialize, materialize_lookup

RANGE_SIZE = 10_000


def number_rows(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a global zero-based row index in the given order, and return the result with its row count.

    The sort range-partitions the rows, and per-partition counts give each partition's starting offset.
    The sorted rows are materialized, so the indexes stay stable if an executor is lost.
    """
    position_cols = {
        "_partition": spark_partition_id(),
        index_col: position_in_partition(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    counts = dict(sorted_df.groupBy("_partition").count().collect())
    offsets = list(
        accumulate(
            (counts.get(part_id, 0) for part_id in range(max(counts, default=0) + 1)),
            initial=0,
        )
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_partition]"
    return (
        sorted_df.withColumn(index_col, expr(f"{offset_expr} + {index_col}")).drop(
            "_partition"
        ),
        offsets[-1],
    )


def number_within(
    df: DataFrame, group_col: str, order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Add a zero-based row index within each group. Unlike a window, this distributes a large group across tasks."""
    numbered, _ = number_rows(df, [group_col, *order_by], index_col)
    # Join each group's starting offset back by (group, index bucket) to avoid skewed join keys.
    numbered = numbered.withColumn("_stretch", expr(f"{index_col} div {RANGE_SIZE}"))
    buckets = numbered.groupBy(group_col, "_stretch").agg(
        F.min(index_col).alias("_first")
    )
    offsets = materialize_lookup(
        buckets.withColumn(
            "_first", F.min("_first").over(Window.partitionBy(group_col))
        )
    )
    joined = numbered.join(offsets, [group_col, "_stretch"])
    return joined.withColumn(index_col, expr(f"{index_col} - _first")).drop(
        "_first", "_stretch"
    )


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group with a one-based rank.

    Spark applies the limit in each task before the shuffle, which reduces the data shuffled for large groups.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(f"{rank_col} <= {k}")
