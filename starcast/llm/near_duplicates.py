"""Near-duplicate document clustering using MinHash LSH buckets and star-shaped candidate edges.

Documents with identical shingle sets are first collapsed into one node. Each bucket then generates candidate edges
only from its centre to its other members, so a node adds at most one edge per band regardless of bucket size. Each
edge is verified against the full shingle sets. Bucket members that end up in different components may still be near
duplicates of each other, so ``set_overlap`` resolves those exactly.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    monotonically_increasing_id,
)

from starcast.llm import documents
from starcast.llm.linking import find_components
from starcast.llm.minhash import MinHashSettings
from starcast.llm.set_overlap import links_between_components
from starcast.llm.staging import Store, with_optimizer_barrier, store, temporary_tables
from starcast.runtime import materialize, materialize_counted


def near_duplicate_groups(
    docs: DataFrame,
    resemblance: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals the row's
    id. Texts that are null or have no words never match. Rows with a null id are included, but ``component_id`` is
    null only if the component has no other id. Rows with duplicate ids are each matched on their own text.
    """
    return _group_documents(docs, resemblance, id_col, text_col).select(
        col("key.id").alias(id_col),
        "n_shingles",
        col("leader.id").alias("component_id"),
        col("key.id").eqNullSafe(col("leader.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one full row with the smallest id per ``near_duplicate_groups`` group.

    Rows with the same id and text count as one document, even if that text is empty.
    """
    leaders = (
        _group_documents(docs, resemblance, id_col, text_col)
        .filter("key = leader")
        .select("key")
    )
    distinct_rows = documents.keyed_rows(docs, id_col, text_col).dropDuplicates(["key"])
    return distinct_rows.join(leaders.distinct(), "key", "left_semi").select("row.*")


def _group_documents(
    docs: DataFrame, resemblance: MinHashSettings, id_col: str, text_col: str
) -> DataFrame:
    """Return ``(key, n_shingles, leader)`` per row, where ``leader`` is its component's minimum key (null ids last)."""
    key = documents.document_key(id_col, text_col)
    text = documents.text_bytes(text_col)
    texts = docs.select(key.alias("key"), text.alias("text"))
    sketched_texts = documents.annotate(
        documents.repartition_if_small(texts),
        lambda batch: map(resemblance.sketch, batch),
        "n_shingles long, fingerprint binary, buckets array<long>",
        col("text"),
    )
    min_key = expr("min(struct(key.id IS NULL, key)).key")
    with temporary_tables(docs.sparkSession) as stage:
        sketches = stage(sketched_texts.drop("text"))
        by_fingerprint = sketches.filter("n_shingles > 0").groupBy(
            "fingerprint", "n_shingles"
        )
        nodes = by_fingerprint.agg(
            min_key.alias("key"), first("buckets").alias("buckets")
        )
        nodes = stage(nodes.withColumn("node", monotonically_increasing_id()))
        members = materialize(
            _with_components(
                nodes.drop("buckets"),
                _find_duplicate_components(nodes, texts, resemblance, stage),
            )
        )
        leaders = with_optimizer_barrier(
            members.groupBy("component").agg(min_key.alias("leader"))
        )
        fingerprint_leaders = members.join(leaders, "component").select(
            "fingerprint", "leader"
        )
        docs_with_leaders = sketches.join(fingerprint_leaders, "fingerprint", "left")
        return store(
            docs_with_leaders.select(
                "key", "n_shingles", coalesce("leader", "key").alias("leader")
            )
        )


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, resemblance: MinHashSettings, stage: Store
) -> DataFrame:
    """Return ``(node, component)`` for every node with a near duplicate. Isolated nodes may also be included."""
    bucket_entries = nodes.select("node", explode("buckets").alias("bucket"))
    collisions = stage(
        bucket_entries.join(
            with_optimizer_barrier(
                bucket_entries.groupBy("bucket").count().filter("count > 1")
            ),
            "bucket",
        )
    )
    candidate_keys = nodes.join(collisions, "node", "left_semi").select("key", "node")
    # A shuffle hash join avoids sorting the corpus, and each task holds only the keys for its own partition.
    candidates = stage(
        texts.join(candidate_keys.hint("shuffle_hash"), "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    candidate_edges = materialize(star_edges(collisions))
    verified_edges = _verify_edges(
        candidate_edges.select("node", "centre").distinct(), candidates, resemblance
    )
    components = stage(
        _with_components(
            candidates.select("node"), stage(find_components(verified_edges))
        )
    )

    labelled_edges = candidate_edges.join(components, "node")
    mixed_buckets = (
        labelled_edges.groupBy("bucket")
        .agg(expr("min(component) != max(component) AS divided"))
        .filter("divided")
    )
    unresolved_nodes = (
        labelled_edges.join(with_optimizer_barrier(mixed_buckets), "bucket")
        .select("node", "component")
        .distinct()
    )
    unresolved_nodes, n_unresolved = materialize_counted(unresolved_nodes)
    if not n_unresolved:
        return components
    merges = find_components(
        links_between_components(
            unresolved_nodes.join(candidates, "node"), resemblance, stage
        )
    )
    merged_components = components.join(
        stage(merges.toDF("component", "merged")), "component", "left"
    )
    return merged_components.select(
        "node", coalesce("merged", "component").alias("component")
    )


def star_edges(bucket_entries: DataFrame) -> DataFrame:
    """Build a ``(bucket, node, centre)`` edge for each non-centre bucket member from ``(bucket, node, count)`` rows.

    The centre is the member with the largest total bucket size. Among variants of a text it is the most
    representative, and therefore the most likely to match all the others.
    """
    node_scores = bucket_entries.groupBy("node").agg(
        F.sum("count").alias("company"), collect_list("bucket").alias("buckets")
    )
    centre_candidates = node_scores.select(
        "node", "company", explode("buckets").alias("bucket")
    )
    centres = centre_candidates.groupBy("bucket").agg(
        expr("max(struct(company, node)).node AS centre")
    )
    return (
        bucket_entries.join(with_optimizer_barrier(centres), "bucket")
        .filter("node != centre")
        .select("bucket", "node", "centre")
    )


def _verify_edges(
    edges: DataFrame, texts: DataFrame, resemblance: MinHashSettings
) -> DataFrame:
    def verify_batch(
        member_texts: list[bytes], centre_texts: list[bytes]
    ) -> documents.Rows:
        get_shingles = lru_cache(maxsize=4)(resemblance.shingles)
        for member_set, centre_set in zip(
            map(get_shingles, member_texts), map(get_shingles, centre_texts)
        ):
            yield (
                resemblance.links(
                    len(member_set & centre_set), len(member_set), len(centre_set)
                ),
            )

    # Join the centre's text last, so that hot keys show up in the shuffle size and Spark splits the skewed partitions.
    pairs = edges.join(texts, "node").join(
        texts.toDF("centre", "centre_text"), "centre"
    )
    checked_pairs = documents.annotate(
        pairs, verify_batch, "linked boolean", col("text"), col("centre_text")
    )
    return checked_pairs.filter("linked").select("node", "centre")


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
