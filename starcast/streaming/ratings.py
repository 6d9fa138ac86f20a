"""Streaming jobs that ingest ratings and incrementally update the derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, to_date

from starcast.operators import changes, cleaning, ids, means
from starcast.operators.cleaning import PAIR_KEY
from starcast.operators.similarity import BUSINESS_PAIR
from starcast.operators.support import compute_support_updates, count_support
from starcast.plans.workspace import DataSource, Workspace
from starcast.runtime import materialize_counted, sieve
from starcast.sources import parsing
from starcast.streaming.sinks import (
    add_to_totals,
    for_each_batch,
    read_log,
    run_streams,
    to_log,
)
from starcast.streaming.sources import table_stream, upload_stream

# An event is late if received_at exceeds rated_at by more than this interval.
ALLOWED_LATENESS = "INTERVAL 24 HOURS"


def deduplicate_valid_events(events: DataFrame) -> DataFrame:
    """Filter a raw stream to valid events and deduplicate by ``event_id``, however late a duplicate arrives."""
    return cleaning.valid_events(events).dropDuplicates(["event_id"])


def stream_ingest_rating_files(
    spark: SparkSession,
    data: DataSource,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Watch the folder of uploaded rating files and ingest every line exactly once.

    Returns ``(file_name, n_accepted, n_rejected, n_pairs, stars_total)``, read from the log and the quarantine.
    """
    workspace = Workspace(spark, data, work_dir)
    return ingest_uploads(workspace, upload_stream(workspace.inputs), every)


def ingest_uploads(
    workspace: Workspace, uploads: DataFrame, every: str | None = None
) -> DataFrame:
    """Append the accepted lines of a ``(file_name, raw_line)`` stream to the ratings log and quarantine rejected lines.

    Returns a per-file summary of accepted and rejected lines.
    """
    lines = parsing.parse_rating_lines(uploads)
    accepted = parsing.filter_accepted(lines)
    log_path = workspace.path("logs/ratings")
    rejected = parsing.rejected(lines)
    quarantine_path = workspace.path("logs/rejected_uploads")
    run_streams(
        workspace,
        every,
        accepted_uploads=to_log(accepted, log_path),
        rejected_uploads=to_log(rejected, quarantine_path),
    )

    logged = read_log(accepted, log_path).unionByName(
        read_log(rejected, quarantine_path), allowMissingColumns=True
    )
    per_pair = logged.groupBy("file_name", *PAIR_KEY).agg(
        count("stars").alias("n_accepted"),
        count("status").alias("n_rejected"),
        F.sum("stars").alias("stars"),
    )
    return per_pair.groupBy("file_name").agg(
        expr("sum(n_accepted) AS n_accepted"),
        expr("sum(n_rejected) AS n_rejected"),
        expr("count(stars) AS n_pairs"),
        expr("coalesce(sum(stars), 0) AS stars_total"),
    )


def stream_upsert_ratings(
    spark: SparkSession,
    data: DataSource,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest valid event and the event count of each user-business pair into the ratings table.

    Returns ``(user_id, business_id, stars, event_id, n_events)``. Invalid events are logged with a rejection reason.
    """
    workspace = Workspace(spark, data, work_dir)
    table = workspace.table("live_ratings", PAIR_KEY)
    table.read_or_create(
        lambda: changes.as_stored_ratings(workspace.ratings()).selectExpr(
            "*", "0L AS n_events"
        )
    )
    events = table_stream(workspace.inputs, "rating_events")
    run_streams(
        workspace,
        every,
        live_ratings=for_each_batch(
            changes.newest_events(deduplicate_valid_events(events)), table.upsert
        ),
        invalid_events=to_log(
            parsing.rejected(cleaning.check_events(events)),
            workspace.path("logs/invalid_events"),
        ),
    )
    return table.read().drop("rated_at")


def stream_rating_means(
    spark: SparkSession,
    data: DataSource,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the mean rating per user and business. An updated rating changes the total, not the count.

    Returns ``(kind, id, n, total, mean_stars)``.
    """
    workspace = Workspace(spark, data, work_dir)
    ratings_table = workspace.table("live_means_ratings", PAIR_KEY)
    totals_table = workspace.table("live_means", ids.DICTIONARY_KEY)
    stored = ratings_table.read_or_create(
        lambda: workspace.ratings().select(*PAIR_KEY, "stars")
    )
    totals_table.read_or_create(
        lambda: means.means_by(
            ids.unpivot_ids(stored, "stars"), *ids.DICTIONARY_KEY
        ).drop("mean_stars")
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        joined = updates.join(
            ratings_table.rows_for(updates).withColumnRenamed("stars", "old_stars"),
            PAIR_KEY,
            "left",
        )
        increments = ids.unpivot_ids(
            joined,
            "int(old_stars IS NULL) AS n",
            "stars - coalesce(old_stars, 0) AS total",
        )
        # Write the totals first: until they are committed, a replayed batch must still see the previous ratings.
        add_to_totals(totals_table, increments, batch_id)
        ratings_table.upsert(updates, batch_id)

    latest_events = changes.newest_events(
        cleaning.valid_events(table_stream(workspace.inputs, "rating_events"))
    )
    run_streams(
        workspace,
        every,
        live_means=for_each_batch(
            latest_events.select(*PAIR_KEY, "stars"), process_batch
        ),
    )
    return totals_table.read().withColumn("mean_stars", expr("total / n"))


def stream_co_rating_support(
    spark: SparkSession,
    data: DataSource,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep the counts of shared raters current. ``old_n`` below 3 marks businesses that became neighbours.

    A batch costs as much as the histories of its own users, however popular the businesses that they rate.
    Returns ``(business_a, business_b, n, old_n)``; ``old_n`` counts the shared raters before any event.
    """
    workspace = Workspace(spark, data, work_dir)
    ratings_table = workspace.table("live_support_ratings", PAIR_KEY)
    support_table = workspace.table("live_support", BUSINESS_PAIR)
    # Sort by user so that repeated user ids compress well, both in the table and in any shuffle by user.
    stored = ratings_table.read_or_create(
        lambda: workspace.ratings_by_user()
        .selectExpr(*PAIR_KEY, "true AS initial")
        .sortWithinPartitions("user_id")
    )
    support_table.read_or_create(lambda: count_support(stored))

    def process_batch(events: DataFrame, batch_id: int) -> None:
        new_ratings = events.distinct().join(
            sieve(ratings_table.read(), events, PAIR_KEY), PAIR_KEY, "left_anti"
        )
        new_ratings, n_new = materialize_counted(
            new_ratings.withColumn("initial", lit(False))
        )
        if not n_new:
            return
        # Write the counts first: until they are committed, a replayed batch must still see these ratings as new.
        if not support_table.has_batch(batch_id):
            counts, is_full_refresh = compute_support_updates(
                support_table.read(), ratings_table.read(), new_ratings
            )
            write = support_table.replace if is_full_refresh else support_table.upsert
            write(counts, batch_id)
        ratings_table.upsert(new_ratings, batch_id)

    events = cleaning.valid_events(table_stream(workspace.inputs, "rating_events"))
    run_streams(
        workspace,
        every,
        live_support=for_each_batch(events.select(PAIR_KEY), process_batch),
    )
    return support_table.read()


def stream_daily_business_ratings(
    spark: SparkSession,
    data: DataSource,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count and average incoming ratings per business and day. Late events are counted and logged separately.

    Returns ``(business_id, rated_on, n_on_time, n_late, mean_stars)``; the mean excludes late events.
    """
    workspace = Workspace(spark, data, work_dir)
    table = workspace.table("daily_business_ratings", ["business_id", "rated_on"])
    events = table_stream(workspace.inputs, "rating_events").withColumns(
        {
            "rated_on": to_date("rated_at"),
            "late": expr(f"received_at > rated_at + {ALLOWED_LATENESS}"),
        }
    )
    by_day = deduplicate_valid_events(events).groupBy(*table.keys)
    daily_stats = by_day.agg(
        expr("count_if(NOT late) AS n_on_time"),
        expr("count_if(late) AS n_late"),
        expr("avg(if(late, NULL, stars)) AS mean_stars"),
    )
    run_streams(
        workspace,
        every,
        daily_business_ratings=for_each_batch(daily_stats, table.upsert),
        late_events=to_log(
            deduplicate_valid_events(events.filter("late").drop("late")),
            workspace.path("logs/late_events"),
        ),
    )
    return table.read_or_empty(daily_stats.schema)
