"""Exact substring deduplication: find and remove repeated passages in a corpus using a sparse suffix array.

A window is a substring of ``min_length`` bytes. Sorting the suffixes of all windows would shuffle hundreds of times
the corpus size, so only a subset is sorted, chosen so that no repeat is missed:

1. A window's *anchor* is the position of its minimizer, the short substring (seed) with the smallest hash. Identical
   windows have their anchor at the same offset, and on the order of a hundred adjacent windows share one. Anchors are
   bucketed by that hash and counted without their text. An anchor in a singleton bucket cannot be part of a repeat.
2. Each remaining anchor gets its *context*: the bytes its windows cover, split at the anchor. Within a bucket, the
   suffixes starting at the anchors are sorted, as are the reversed bytes preceding them. A window is repeated if and
   only if another anchor matches far enough in both directions, which is determined from the two sort orders.
3. A bucket too large for one sort is salted into partitions. Repeats within a partition are found immediately. To find
   repeats across partitions, each emits its distinct contexts for another pass, split into narrower window ranges and
   rebucketed by the longer substring those windows share. Duplicates collapse and different contexts go to different
   buckets, so this converges in a few passes.

Hashes are used only for partitioning and speed. Every reported match is verified byte by byte.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby
from operator import attrgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from starcast.llm import documents
from starcast.llm.hashing import PrefixHashes, run_starts
from starcast.llm.staging import Store, with_optimizer_barrier, store, temporary_tables
from starcast.llm.suffix_sort import sort_suffixes

# Each pass over an oversized bucket splits a context's windows into this many ranges.
FAN_OUT = 8

# Small buckets are batched into one sort until the batch reaches this many rows.
SORT_BATCH_SIZE = 4096

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_PARTITION_KEY = attrgetter("bucket", "part")


class _Context(NamedTuple):
    key: Any
    place: int
    before: bytes
    after: bytes
    bucket: int
    n_parts: int
    part: int


def find_repeats(
    docs: DataFrame,
    min_length: int = 400,
    bucket_rows: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``spans``: the maximal byte ranges covered by substrings of ``min_length`` bytes that occur more than once.

    Spans are half-open ``(start, end)`` UTF-8 byte offsets in ascending order. All occurrences count, including the
    first and overlapping ones in the same text, but matches never cross document boundaries. Null, empty and shorter
    texts have no spans. Ids may be null or duplicated; duplicate rows count as repeats. An existing ``spans`` column is
    replaced. ``bucket_rows`` is the approximate maximum number of anchors per sort and does not affect the result.
    """
    spans_df = _spans_by_key(docs, min_length, bucket_rows, id_col, text_col)
    joined_df = documents.keyed_rows(docs, id_col, text_col, without=["spans"]).join(
        _hint_hash_join(spans_df), "key", "left"
    )
    return joined_df.select("row.*", coalesce("spans", array()).alias("spans"))


def remove_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``remainder``, the bytes of each text outside its ``spans``. A span may split a multi-byte character."""

    def strip_spans(texts: list[bytes], spans: list[list[dict]]) -> documents.Rows:
        return [
            (b"".join(_bytes_outside_spans(text, doc_spans)),)
            for text, doc_spans in zip(texts, spans)
        ]

    return documents.annotate(
        docs,
        strip_spans,
        "remainder binary",
        documents.text_bytes(text_col),
        col("spans"),
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    bucket_rows: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, along with any character that a span splits.

    Rows left with only whitespace after the removal are dropped. Texts without repeats (including null and empty
    texts) and all other columns are unchanged.
    """

    def strip_spans(
        texts: list[bytes], spans: list[list[dict] | None]
    ) -> documents.Rows:
        for text, doc_spans in zip(texts, spans):
            new_text = (
                "".join(
                    segment.decode(errors="ignore")
                    for segment in _bytes_outside_spans(text, doc_spans)
                )
                if doc_spans
                else None
            )
            yield new_text, new_text is not None and not new_text.strip()

    spans_df = _spans_by_key(docs, min_length, bucket_rows, id_col, text_col)
    joined_df = documents.keyed_rows(docs, id_col, text_col).join(
        _hint_hash_join(spans_df), "key", "left"
    )
    affected_text = when(col("spans").isNull(), lit(b"")).otherwise(
        col("row")[text_col].cast("binary")
    )
    stripped_df = documents.annotate(
        joined_df,
        strip_spans,
        "new_text string, emptied boolean",
        affected_text,
        col("spans"),
    )
    return documents.with_new_texts(stripped_df.filter("NOT emptied"), text_col)


def _spans_by_key(
    docs: DataFrame, min_length: int, bucket_rows: int, id_col: str, text_col: str
) -> DataFrame:
    if min_length < 1 or bucket_rows < 4:
        raise ValueError("min_length must be positive and bucket_rows at least 4.")
    key = documents.document_key(id_col, text_col)
    text = documents.text_bytes(text_col)
    texts_df = docs.select(key.alias("key"), text.alias("text")).filter(
        length("text") >= min_length
    )
    with temporary_tables(docs.sparkSession) as store_temp:
        contexts_df = _shared_contexts(texts_df, min_length, bucket_rows, store_temp)
        return store(
            _merge_spans(
                _find_repeated_ranges(contexts_df, min_length, bucket_rows, store_temp)
            )
        )


def _hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for per-document arrays, which avoids sorting the texts they are joined to.

    A task's arrays are much smaller than its texts. They are never broadcast, as file size far understates their size.
    """
    return df.hint("shuffle_hash")


def _bytes_outside_spans(text: bytes, spans: list[dict]) -> list[bytes]:
    boundaries = [
        0,
        *chain.from_iterable((span["start"], span["end"]) for span in spans),
        len(text),
    ]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def _offsets(min_length: int) -> int:
    """Return the number of possible anchor offsets in a window. The last quarter is reserved for the seed."""
    return min_length - math.ceil(min_length / 4) + 1


def find_anchors(
    text: bytes, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's bucket, position, and context start and end. ``text`` must be at least one window long."""
    n_offsets = _offsets(min_length)
    seed_hashes = PrefixHashes(np.frombuffer(text, np.uint8)).windows(
        min_length - n_offsets + 1
    )
    minimizers = seed_hashes & ~_POSITION_MASK | np.arange(
        len(seed_hashes), dtype=np.uint64
    )
    width = 1
    while width < n_offsets:
        step = min(width, n_offsets - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    starts = np.flatnonzero(run_starts(minimizers))
    ends = np.append(starts[1:], len(minimizers)) + min_length - 1
    positions = (minimizers[starts] & _POSITION_MASK).view(np.int64)
    buckets = seed_hashes[positions].view(np.int64)

    # Short-period text has an anchor in every period. Keep only enough identical contexts to cover each run.
    keep_mask = run_starts(buckets) | run_starts(starts // n_offsets)
    keep_mask[-1] = True
    for i in np.flatnonzero(~keep_mask).tolist():
        previous, current, following = (
            text[starts[j] : ends[j]] for j in (i - 1, i, i + 1)
        )
        keep_mask[i] = not previous == current == following
    return buckets[keep_mask], positions[keep_mask], starts[keep_mask], ends[keep_mask]


def _drop_singleton_buckets(df: DataFrame, bucket_rows: int) -> DataFrame:
    """Drop single-row buckets and add ``n_parts``, the number of partitions each remaining bucket needs."""
    counts_df = df.groupBy("bucket").count().filter("count > 1")
    return df.join(
        with_optimizer_barrier(
            counts_df.selectExpr(
                "bucket", f"int(ceil(count / {bucket_rows})) AS n_parts"
            )
        ),
        "bucket",
    )


def _shared_contexts(
    texts_df: DataFrame, min_length: int, bucket_rows: int, store_temp: Store
) -> DataFrame:
    annotated_df = documents.annotate(
        documents.repartition_if_small(texts_df),
        lambda batch: [find_anchors(text, min_length) for text in batch],
        "bucket array<long>, place array<long>, start array<long>, end array<long>",
        col("text"),
    )
    anchors_df = store_temp(
        annotated_df.select(
            "key", inline(arrays_zip("bucket", "place", "start", "end"))
        )
    )
    anchor = array("bucket", "n_parts", "start", "place", "end")
    candidates_df = (
        _drop_singleton_buckets(anchors_df, bucket_rows)
        .groupBy("key")
        .agg(collect_set(anchor).alias("anchors"))
    )
    schema = documents.schema_with_leading_column(
        texts_df,
        "key",
        "place long, before binary, after binary, bucket long, n_parts int",
    )
    return documents.map_batches(
        texts_df.join(_hint_hash_join(store_temp(candidates_df)), "key"),
        _extract_contexts,
        schema,
    )


def _extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[documents.Rows]:
    for batch in batches:
        key_counts = Counter()
        for batch_slice in documents.slices(
            pc.binary_length(batch["text"]).to_numpy(), documents.SLICE_BYTES
        ):
            contexts = []
            for key, text, anchors in documents.tuples(batch[batch_slice]):
                # Duplicate rows share a key and therefore a result, so two copies are enough to detect the repeat.
                key_counts[key_tuple := tuple(key.values())] += 1
                if key_counts[key_tuple] <= 2:
                    contexts += [
                        (
                            key,
                            position,
                            text[start:position],
                            text[position:end],
                            bucket,
                            n_parts,
                        )
                        for bucket, n_parts, start, position, end in anchors
                    ]
            yield contexts


def _find_repeated_ranges(
    contexts_df: DataFrame, min_length: int, bucket_rows: int, store_temp: Store
) -> DataFrame:
    """Return ``(key, start, end)`` for each context's repeated windows, iterating until no bucket is oversized."""
    schema = documents.schema_with_leading_column(
        contexts_df,
        "key",
        "start long, end long, place long, before binary, after binary, bucket long",
    )
    range_dfs, width = [], _offsets(min_length)
    while True:
        width = math.ceil(width / FAN_OUT)
        salt = pmod(xxhash64("key", "place", lit(len(range_dfs))), "n_parts")
        salted_df = (
            contexts_df.withColumn("part", salt)
            .select(*_Context._fields)
            .repartition("bucket", "part")
        )
        compare = partial(_compare_buckets, min_length=min_length, next_width=width)
        result_df = store_temp(
            documents.map_batches(
                salted_df.sortWithinPartitions("bucket", "part"), compare, schema
            )
        )
        range_dfs.append(
            result_df.filter("start IS NOT NULL").select("key", "start", "end")
        )
        pending_df = result_df.filter("bucket IS NOT NULL").drop("start", "end")
        if pending_df.isEmpty():
            return reduce(DataFrame.union, range_dfs)
        contexts_df = _drop_singleton_buckets(pending_df, bucket_rows)


def _compare_buckets(
    batches: Iterator[pa.RecordBatch], min_length: int, next_width: int
) -> Iterator[documents.Rows]:
    rows = map(_Context._make, chain.from_iterable(map(documents.tuples, batches)))
    for contexts, partition_ids in _batch_contexts(rows):
        yield [
            (*span, None, None, None, None)
            for span in _find_repeats_in_batch(contexts, partition_ids, min_length)
        ]
        salted_partitions = groupby(
            (context for context in contexts if context.n_parts > 1), _PARTITION_KEY
        )
        rebucketed = chain.from_iterable(
            _rebucket_contexts(group, min_length, next_width)
            for _, group in salted_partitions
        )
        yield [(key, None, None, *rest) for key, *rest in rebucketed]


def _batch_contexts(
    rows: Iterable[_Context],
) -> Iterator[tuple[list[_Context], np.ndarray]]:
    """Yield batches of about ``SORT_BATCH_SIZE`` contexts with their partition ids, never splitting a partition."""
    contexts, partition_ids = [], []
    for partition_id, (_, group) in enumerate(groupby(rows, _PARTITION_KEY)):
        contexts += group
        partition_ids += [partition_id] * (len(contexts) - len(partition_ids))
        if len(contexts) >= SORT_BATCH_SIZE:
            yield contexts, np.array(partition_ids)
            contexts, partition_ids = [], []
    if contexts:
        yield contexts, np.array(partition_ids)


def _find_repeats_in_batch(
    contexts: list[_Context], partition_ids: np.ndarray, min_length: int
) -> Iterator[tuple[Any, int, int]]:
    """Yield the range covered by each context's repeated windows. It is contiguous, as they all contain the anchor."""
    forward = sort_suffixes([context.after for context in contexts], partition_ids)
    backward = sort_suffixes(
        [context.before[::-1] for context in contexts], partition_ids
    )
    min_offsets = np.full(len(contexts), min_length)
    max_offsets = np.full(len(contexts), -1)
    for offset in range(min_length - forward.common.max(), backward.common.max() + 1):
        window_keys = forward.classes(min_length - offset) << 32 | backward.classes(
            offset
        )
        order = np.argsort(window_keys)
        duplicates = np.flatnonzero(~run_starts(window_keys[order]))
        repeated = order[np.concatenate([duplicates - 1, duplicates])]
        min_offsets[repeated], max_offsets[repeated] = (
            np.minimum(min_offsets[repeated], offset),
            offset,
        )
    for context, min_offset, max_offset in zip(
        contexts, min_offsets.tolist(), max_offsets.tolist()
    ):
        if max_offset >= 0:
            yield context.key, context.place - max_offset, context.place - min_offset + min_length


def _rebucket_contexts(
    contexts: Iterable[_Context], min_length: int, width: int
) -> Iterable[tuple]:
    """Split a partition's contexts into ranges of ``width`` offsets and assign each distinct segment a new bucket.

    Identical segments within a partition are already known repeats, so one is enough to match against other partitions.
    """
    segments = {}
    for (before, after), context in {
        (context.before, context.after): context for context in contexts
    }.items():
        for low in range(
            (min_length - len(after)) // width * width, len(before) + 1, width
        ):
            high = low + width - 1
            segment = before[max(len(before) - high, 0) :], after[: min_length - low]
            if segment not in segments:
                shared_bytes = (
                    before[len(before) - low :] + after[: max(min_length - high, 0)]
                )
                segments[segment] = (
                    context.key,
                    context.place,
                    *segment,
                    xxhash.xxh3_64_intdigest(shared_bytes, low) >> 1,
                )
    return segments.values()


def _merge_spans(ranges_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges, sorting starts and ends separately to find the gaps."""
    grouped_df = ranges_df.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("found")
    )
    boundaries_df = grouped_df.selectExpr(
        "key", "sort_array(found.start) AS starts", "sort_array(found.end) AS ends"
    )
    return boundaries_df.selectExpr(
        "key",
        """zip_with(
            filter(starts, (start, i) -> i = 0 OR start > ends[i - 1]),
            filter(ends, (end, i) -> i = size(ends) - 1 OR end < starts[i + 1]),
            (start, end) -> named_struct('start', start, 'end', end)
        ) AS spans""",
    )
