"""Find each target's neighbours among the businesses that its user rated.

The neighbours of ``(rater, a)`` are the intersection of the user's history and the adjacency list of business ``a``.
Either can be huge, so the join strategy is chosen from the measured sizes. All strategies return the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, inline, struct

from starcast.operators import co_ratings
from starcast.operators.co_ratings import explode_history_blocks, history_block_id
from starcast.operators.matrix import RatingPacker, RatingMatrix
from starcast.operators.placement import colocation_key, assign_buckets
from starcast.runtime import (
    with_lookup_hint,
    broadcast_if_small,
    is_broadcastable,
    materialize,
    materialize_counted,
    materialize_measured,
    shuffle_partitions,
    task_count,
    transient_checkpoints,
)

# Choosing a join strategy per target costs a few passes over the ratings and links. It pays off once joining
# every user's full history would produce this many times as many rows.
ROUTING_GAIN = 16

CANDIDATES_PER_TASK = 100_000

# Maximum length, in tiles, of a history or adjacency list that is packed into a single array.
TILES_PER_ARRAY = 4

# Array lookups are linear scans, so links are split into this many short buckets.
LOOKUP_BUCKETS = 16


def rated_links(
    targets: DataFrame,
    n_candidates: float,
    matrix: RatingMatrix,
    links: DataFrame,
    n_links: int,
) -> list[DataFrame]:
    """Join each target to the links between ``a`` and a business ``b`` that the user rated, adding ``stars_b``.

    All rows for a target are in the same returned DataFrame. A DataFrame with a ``part`` column is partitioned by
    that column, so ranking or grouping it by target and part needs no shuffle.

    Args:
        targets: Distinct ``(rater, a)`` with ``user_n``, the length of the user's history.
        n_candidates: Upper bound on the sum of ``user_n``.
        links: At most ``n_links`` rows with distinct keys ``a <= b``. Links are undirected: each also applies from
            ``b`` to ``a``, with its other columns unchanged.
    """
    ratings = _select_history_ratings(matrix.cells)
    undirected_links = links.withColumnsRenamed({"a": "low", "b": "high"})
    is_linked = expr("low = least(a, b) AND high = greatest(a, b)")

    def generate_candidates(target_df: DataFrame) -> DataFrame:
        blocks = target_df.withColumn("block", explode_history_blocks())
        return blocks.join(
            broadcast_if_small(ratings, matrix.n_ratings), ["rater", "block"]
        )

    routing_threshold = ROUTING_GAIN * (matrix.n_ratings + 2 * n_links)
    if is_broadcastable(ratings, matrix.n_ratings):
        if n_candidates <= routing_threshold:
            # A broadcast join does not shuffle the targets, and Spark would size tasks by the input before fan-out.
            repartitioned = targets.repartition(
                task_count(matrix.spark, n_candidates, CANDIDATES_PER_TASK), "rater"
            )
            return [
                generate_candidates(repartitioned)
                .join(with_lookup_hint(undirected_links, n_links), is_linked)
                .drop("low", "high")
            ]
    elif is_broadcastable(ratings, n_candidates):
        # Broadcast a small batch so that the ratings and links are scanned without a shuffle.
        candidates = broadcast(targets).join(ratings, "rater")
        return [
            broadcast(candidates).join(undirected_links, is_linked).drop("low", "high")
        ]

    directed_links = undirected_links.selectExpr(
        "inline(slice(array(struct(low AS a, high AS b), struct(high AS a, low AS b)), 1, if(low = high, 1, 2)))",
        *links.drop("a", "b").columns,
    )
    max_array_len = TILES_PER_ARRAY * co_ratings.TILE
    has_short_history = f"user_n <= {max_array_len}"
    with transient_checkpoints(matrix.spark) as retain:
        # Materialize the targets: they are read three times, and deduplicating them requires a shuffle.
        targets, metrics = materialize_measured(
            targets, load=expr(f"coalesce(sum(if({has_short_history}, user_n, 0)), 0)")
        )
        total_load = metrics["load"] + 2 * n_links
        n_tasks = max(
            task_count(matrix.spark, total_load, CANDIDATES_PER_TASK),
            shuffle_partitions(matrix.spark),
        )
        loads = targets.groupBy("a").agg(
            expr(f"sum(if({has_short_history}, user_n, 0)) AS load"),
            expr("max(user_n) AS heaviest"),
            colocation_key("a", max_array_len),
        )
        loads = (
            loads.join(directed_links.groupBy("a").agg(expr("count(*) AS degree")), "a")
            .withColumn("parts", expr(f"int(ceil(load / {CANDIDATES_PER_TASK}))"))
            .withColumn(
                "load",
                expr(
                    f"if(parts > 0 AND degree <= {max_array_len}, load / parts + degree, 0)"
                ),
            )
        )
        business_stats, n_stats = materialize_counted(
            assign_buckets(loads, "a", total_load / n_tasks)
        )
        retain(business_stats)
        routed = retain(
            materialize(
                targets.join(
                    with_lookup_hint(business_stats.drop("heaviest"), n_stats), "a"
                )
            )
        )

    def get_outgoing_links(business_filter: str, *columns: str) -> DataFrame:
        return directed_links.join(
            with_lookup_hint(
                business_stats.filter(business_filter).select("a", *columns), n_stats
            ),
            "a",
        )

    packer = RatingPacker.of(matrix)
    entries = matrix.cells.filter(has_short_history).select("rater", packer.pack())
    histories = (
        entries.groupBy("rater")
        .agg(expr("collect_list(entry) AS history"))
        .hint("merge")
    )
    fits_arrays = expr(f"{has_short_history} AND degree <= {max_array_len}")
    low_degree_links = get_outgoing_links(
        f"parts > 0 AND degree <= {max_array_len}", "home", "parts"
    )
    packed_targets = routed.filter(fits_arrays).drop("degree").join(histories, "rater")
    packed_matches = _join_via_packed_histories(
        packed_targets, packer, low_degree_links, n_tasks
    )

    # For the remaining targets, expand the shorter list and probe the longer one, so neither a very active user nor
    # a high-degree business causes a row explosion.
    skewed_targets = routed.filter(~fits_arrays)
    high_degree_links = with_lookup_hint(
        get_outgoing_links(f"degree > {max_array_len}"), 2 * n_links
    )
    candidates = packer.unpack(
        skewed_targets.filter(has_short_history).join(histories, "rater"), "history"
    )
    if matrix.longest_history > max_array_len:
        long_history_candidates = generate_candidates(
            skewed_targets.filter(f"degree >= user_n AND NOT {has_short_history}")
        )
        candidates = candidates.unionByName(
            long_history_candidates, allowMissingColumns=True
        )
    skewed_matches = candidates.join(high_degree_links, ["a", "b"])
    if matrix.longest_history > max_array_len:
        skewed_matches = skewed_matches.unionByName(
            skewed_targets.filter("degree < user_n")
            .join(
                get_outgoing_links(f"heaviest > greatest(degree, {max_array_len})"), "a"
            )
            .join(
                with_lookup_hint(
                    _select_history_ratings(
                        matrix.cells.filter(f"NOT {has_short_history}")
                    ),
                    matrix.n_ratings,
                ),
                ["rater", "b"],
            )
        )
    return [packed_matches, skewed_matches]


def slice_by_target(
    neighbors: list[DataFrame], matrix: RatingMatrix, n_slices: int
) -> list[DataFrame]:
    """Slice the ``rated_links`` output without splitting a target. Spark pushes each filter below the join's shuffle.

    Slicing by ``part`` keeps the copies of a history colocated. If there are too many businesses to broadcast, all
    links must be shuffled to determine their ``part``, so the business is used as the slice key instead.
    """
    key = (
        "part"
        if is_broadcastable(
            matrix.businesses.select("business"), 3 * matrix.n_businesses
        )
        else "a"
    )
    predicates = [
        f"pmod({key}, {n_slices}) = {slice_id}" for slice_id in range(n_slices)
    ]
    return [
        df.filter(predicate)
        for df in neighbors
        for predicate in (predicates if "part" in df.columns else ["true"])
    ]


def _select_history_ratings(cells: DataFrame) -> DataFrame:
    block = history_block_id("business").alias("block")
    return cells.select("rater", block, expr("business AS b"), expr("stars AS stars_b"))


def _join_via_packed_histories(
    targets: DataFrame, packer: RatingPacker, directed_links: DataFrame, n_tasks: int
) -> DataFrame:
    """Co-partition each target's packed history with the links of its business, and intersect them locally.

    The targets of a hot business are salted across ``parts`` buckets, and its links are replicated to each bucket.
    Bucket ids start at the business's ``home``.
    """
    group_keys = ["a", "part"]
    target_cols = targets.drop("a", "user_n", "home", "parts", "history").columns
    salted_targets = targets.withColumn(
        "part", expr("home + pmod(xxhash64(rater), parts)")
    )
    target_structs = salted_targets.select(
        *group_keys, struct(*target_cols, "history").alias("target")
    )
    link_cols = directed_links.drop("a", "b", "home", "parts").columns
    link_replicas = directed_links.withColumn(
        "part", expr("explode(sequence(home, home + parts - 1))")
    )
    # Sort so that consecutive links mostly share their keys, which improves shuffle compression.
    link_replicas = link_replicas.sortWithinPartitions(*group_keys, "b")
    link_buckets = f"transform(sequence(0, {LOOKUP_BUCKETS - 1}), drawer -> filter(links, link -> link.b % {LOOKUP_BUCKETS} = drawer))"
    cogrouped = (
        target_structs.unionByName(
            link_replicas.select(*group_keys, struct("b", *link_cols).alias("link")),
            allowMissingColumns=True,
        )
        .repartition(n_tasks, "part")
        .groupBy(group_keys)
        .agg(
            expr("collect_list(target) AS targets"), expr("collect_list(link) AS links")
        )
        .withColumn("links", expr(link_buckets))
        .withColumn("linked", expr("transform(links, drawer -> drawer.b)"))
        .select(*group_keys, "links", "linked", inline("targets"))
    )
    candidates = packer.unpack(
        cogrouped.withColumn("user_n", expr("bigint(size(history))")), "history"
    )
    bucket_index = f"int(b % {LOOKUP_BUCKETS})"
    matches = candidates.withColumn(
        "found", expr(f"int(array_position(linked[{bucket_index}], b))")
    ).filter("found > 0")
    link_exprs = (
        f"links[{bucket_index}][found - 1].{name} AS {name}" for name in link_cols
    )
    return matches.selectExpr(
        *group_keys, *target_cols, "user_n", "b", "stars_b", *link_exprs
    )
