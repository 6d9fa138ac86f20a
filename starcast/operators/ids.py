"""Map string user and business IDs to dense integer indexes for tools that require numeric IDs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starcast.operators.ordering import number_within
from starcast.runtime import broadcast_if_small

KINDS = ("user", "business")
DICTIONARY_KEY = ["kind", "id"]


def unpivot_ids(df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Unpivot each row's user and business IDs into two ``(kind, id)`` rows, with any extra SQL expressions."""
    return df.selectExpr(
        "stack(2, 'user', user_id, 'business', business_id) AS (kind, id)", *extra_exprs
    )


def distinct_ids(id_col: str, *dfs: DataFrame) -> DataFrame:
    """Return the distinct values of ``id_col`` across all given DataFrames."""
    return reduce(DataFrame.union, (df.select(id_col) for df in dfs)).distinct()


def filter_by_keys(
    df: DataFrame, join_key: str, *reference_dfs: DataFrame
) -> DataFrame:
    """Keep the rows of ``df`` (e.g. profiles) whose ``join_key`` appears in any reference DataFrame."""
    return df.join(distinct_ids(join_key, *reference_dfs), join_key, "left_semi")


def build_dictionaries(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(kind, id, idx, in_ratings, in_requests)``, with each kind's IDs indexed from 0 in byte order."""
    all_ids = unpivot_ids(ratings, "true AS rated").union(
        unpivot_ids(requests, "false")
    )
    entries = all_ids.groupBy(DICTIONARY_KEY).agg(
        expr("bool_or(rated) AS in_ratings"), expr("bool_or(NOT rated) AS in_requests")
    )
    return number_within(entries, "kind", ["id"], "idx").select(
        *DICTIONARY_KEY, "idx", "in_ratings", "in_requests"
    )


def new_entries(dictionaries: DataFrame, df: DataFrame) -> DataFrame:
    """Return ``(kind, id, idx)`` for IDs in ``df`` missing from the dictionaries, continuing each kind's index."""
    new_ids = unpivot_ids(df).distinct().join(dictionaries, DICTIONARY_KEY, "left_anti")
    offsets = dictionaries.groupBy("kind").agg(expr("max(idx) + 1 AS next_free"))
    numbered = number_within(new_ids, "kind", ["id"], "place")
    with_offsets = numbered.join(
        broadcast_if_small(offsets, len(KINDS)), "kind", "left"
    )
    return with_offsets.selectExpr(
        *DICTIONARY_KEY, "coalesce(next_free, 0) + place AS idx"
    )


def encode_ids(df: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Replace ``user_id`` and ``business_id`` with ``user_idx`` and ``business_idx``; unknown IDs map to null."""
    return _map_ids(df, dictionaries, "id", "idx")


def decode_ids(df: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Map indexes back to string IDs, reversing ``encode_ids``."""
    return _map_ids(df, dictionaries, "idx", "id")


def _map_ids(
    df: DataFrame, dictionaries: DataFrame, source: str, target: str
) -> DataFrame:
    for kind in KINDS:
        src_col = f"{kind}_{source}"
        dst_col = f"{kind}_{target}"
        lookup = dictionaries.filter(f"kind = '{kind}'").selectExpr(
            f"{source} AS {src_col}", f"{target} AS {dst_col}"
        )
        df = df.join(lookup, src_col, "left").drop(src_col)
    return df
