"""Jobs that aggregate, group and index the clean ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import evaluation, ids, means
from starcast.operators.cleaning import PAIR_KEY
from starcast.plans.workspace import DataSource, Workspace
from starcast.runtime import run_in_parallel, materialize
from starcast.sources import csv_export, versions


def business_means(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the rating count, sum and mean per business. The mean is the default fallback estimate.

    Returns ``(business_id, n, total, mean_stars)``.
    """
    return means.means_by(Workspace(spark, data).ratings(), "business_id")


def user_means(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the rating count, sum and mean per user. The mean is the fallback estimate for unrated businesses.

    Returns ``(user_id, n, total, mean_stars)``.
    """
    return means.means_by(Workspace(spark, data).ratings(), "user_id")


def ratings_by_user(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate each user's full rating history and mean rating into one row.

    Returns ``(user_id, n, total, mean_stars, business_ids, stars)``, with both arrays ordered by business id.
    """
    return means.user_histories(Workspace(spark, data).ratings())


def ratings_by_business(spark: SparkSession, data: DataSource) -> DataFrame:
    """Group each business's raters into blocks of up to 1,000 to bound the row size for popular businesses.

    Returns ``(business_id, block_no, n, user_ids, stars)``, ordered by user id within and across blocks.
    """
    return means.rater_blocks(Workspace(spark, data).ratings())


def center_ratings(spark: SparkSession, data: DataSource) -> DataFrame:
    """Mean-centre ratings by business, as in the similarity calculation.

    Returns ``(user_id, business_id, stars, business_mean, centered)``.
    """
    return means.center_ratings(materialize(Workspace(spark, data).ratings()))


def leave_one_out_means(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute leave-one-out business and user means for each rating to avoid target leakage.

    Returns ``(user_id, business_id, stars, business_mean, user_mean)``; a mean is null if there are no other ratings.
    """
    return means.leave_one_out_means(materialize(Workspace(spark, data).ratings()))


def flag_cold_start(spark: SparkSession, data: DataSource) -> DataFrame:
    """Flag requests whose user or business has no ratings yet, and requests whose pair is already rated.

    Returns each request with ``user_known``, ``business_known`` and ``already_rated``.
    """
    workspace = Workspace(spark, data)
    return means.flag_cold_start(
        workspace.unlabelled_requests(), workspace.valid_ratings()
    )


def holdout_split(
    spark: SparkSession,
    data: DataSource,
    work_dir: str | None = None,
    fraction: float = 0.25,
    seed: int = 42,
) -> DataFrame:
    """Split the ratings deterministically and publish the ``train`` and ``test`` CSV directories as one version.

    Returns ``(user_id, business_id, stars, side)``. Other jobs can use either directory as their ratings or
    requests input.
    """
    workspace = Workspace(spark, data, work_dir)
    split = materialize(
        evaluation.holdout_split(workspace.ratings().drop("n_lines"), fraction, seed)
    )
    with versions.publish(
        spark, workspace.path("holdout"), fraction=fraction, seed=seed
    ) as path:
        run_in_parallel(
            spark,
            lambda: csv_export.write_ratings(
                split.filter("side = 'train'"), f"{path}/train"
            ),
            lambda: csv_export.write_ratings(
                split.filter("side = 'test'"), f"{path}/test"
            ),
        )
    return split.drop("line_no")


def id_dictionaries(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Assign a dense index to every user and business in the ratings and requests, and write the dictionaries.

    Returns ``(kind, id, idx, in_ratings, in_requests)``. All ids are reindexed on each run; use
    ``extend_id_dictionaries`` to preserve existing indices.
    """
    workspace = Workspace(spark, data, work_dir)
    return workspace.store(
        "id_dictionaries",
        ids.build_dictionaries(workspace.valid_ratings(), workspace.requests()),
    )


def encode_ids(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Write ratings and requests with dictionary-encoded ids. Raises if any id fails to round-trip.

    Returns ``(source, line_no, user_idx, business_idx, stars)``; ``stars`` is null for requests.
    """
    workspace = Workspace(spark, data, work_dir)
    ratings = workspace.ratings().selectExpr(
        "'rating' AS source", "line_no", *PAIR_KEY, "stars"
    )
    requests = workspace.requests().selectExpr(
        "'request'", "line_no", *PAIR_KEY, "NULL"
    )
    dictionaries, input_df = run_in_parallel(
        spark,
        lambda: id_dictionaries(spark, workspace.inputs, workspace.folder),
        lambda: materialize(ratings.union(requests)),
    )
    encoded = ids.encode_ids(input_df, dictionaries).select(
        "source", "line_no", "user_idx", "business_idx", "stars"
    )
    encoded = workspace.store("encoded_rows", encoded)
    n_unmatched = input_df.join(
        ids.decode_ids(encoded, dictionaries),
        ["source", "line_no", *PAIR_KEY],
        "left_anti",
    ).count()
    if n_unmatched:
        raise RuntimeError(f"{n_unmatched} encoded rows do not decode to their ids.")
    return encoded


def extend_id_dictionaries(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Append new ids from the rating events to the stored dictionaries, preserving existing indices.

    Returns all entries as ``(kind, id, idx, is_new)``.
    """
    workspace = Workspace(spark, data, work_dir)
    table = workspace.table("id_dictionaries")
    existing = table.read_or_create(
        lambda: ids.build_dictionaries(workspace.valid_ratings(), workspace.requests())
    )
    new_entries = ids.new_entries(existing, workspace.events()).selectExpr(
        "*", "true AS in_ratings", "false AS in_requests"
    )
    new_entries = table.append(new_entries)
    return existing.selectExpr(*ids.DICTIONARY_KEY, "idx", "false AS is_new").union(
        new_entries.selectExpr(*ids.DICTIONARY_KEY, "idx", "true")
    )
