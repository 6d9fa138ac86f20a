"""Ingestion jobs that load raw files into clean tables, quarantine invalid rows and report on data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.json_fields import sorted_entries
from starcast.operators import quality
from starcast.plans.workspace import MAIN_INPUTS, DataSource, Workspace
from starcast.runtime import run_in_parallel, materialize
from starcast.sources import parsing


def load_ratings(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Write the last valid rating for each pair. Headers are dropped and invalid rows quarantined with a reason.

    Returns ``(user_id, business_id, stars, line_no, n_lines)``. ``line_no`` identifies the retained line, and
    ``n_lines`` counts the pair's valid lines before deduplication.
    """
    workspace = Workspace(spark, data, work_dir)
    workspace.set_invalid_rows_aside("ratings")
    return workspace.store("clean_ratings", workspace.ratings())


def load_requests(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Write the scoring requests, preserving order, duplicates and labels. Rows missing an ID are quarantined.

    Returns ``(line_no, user_id, business_id, true_stars)``; ``true_stars`` is null if missing or malformed.
    """
    workspace = Workspace(spark, data, work_dir)
    workspace.set_invalid_rows_aside("score_requests")
    return workspace.store("requests", workspace.requests())


def parse_rating_lines(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Parse and classify the uploaded rating lines, writing valid ratings and quarantining rejected lines.

    Returns every line's ``line_no``, ``file_name`` and ``status`` (``ok``, ``header``, ``short``, ``missing_id`` or
    ``bad_stars``), with both IDs and the rating for ``ok`` lines.
    """
    workspace = Workspace(spark, data, work_dir)
    return _store_and_quarantine_lines(
        workspace,
        "rating_lines",
        parsing.parse_rating_lines(workspace.inputs.lines("rating_lines")),
    )


def parse_user_lines(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Parse a JSON Lines export of users into typed columns, quarantining invalid lines with their raw text.

    Returns every line's ``line_no`` and ``status`` (``ok``, ``malformed`` or ``missing_id``), with the profile
    fields for ``ok`` lines.
    """
    workspace = Workspace(spark, data, work_dir)
    parsed_df = workspace.inputs.parse_as(
        "user_profiles", workspace.inputs.lines("user_lines")
    )
    return _store_and_quarantine_lines(workspace, "user_lines", parsed_df)


def parse_business_lines(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Parse a JSON Lines export of businesses into typed columns, returning opening hours sorted by key.

    Returns every line's ``line_no``, ``status`` and profile fields, as in ``parse_user_lines``.
    """
    workspace = Workspace(spark, data, work_dir)
    parsed_df = workspace.inputs.parse_as(
        "business_profiles", workspace.inputs.lines("business_lines")
    )
    return _store_and_quarantine_lines(
        workspace, "business_lines", parsed_df
    ).withColumn("hours", sorted_entries("hours"))


def _store_and_quarantine_lines(
    workspace: Workspace, name: str, parsed_df: DataFrame
) -> DataFrame:
    """Write accepted records, quarantine the raw text of rejected lines, and return all rows without ``raw_line``."""
    parsed_df = materialize(parsed_df)
    run_in_parallel(
        workspace.spark,
        lambda: workspace.store(f"accepted/{name}", parsing.filter_accepted(parsed_df)),
        lambda: workspace.set_aside(name, parsed_df),
    )
    return parsed_df.drop("raw_line")


def validate_inputs(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on the four main inputs, counting rows a run would drop, replace or find incomplete.

    Raises if an input column is missing or has the wrong type. Returns ``(check_name, n_rows, n_failed)`` for
    each of the ten checks.
    """
    workspace = Workspace(spark, data, work_dir)
    for name in MAIN_INPUTS:
        workspace.inputs.check_schema(name)
    report = quality.input_checks(
        workspace.inputs.csv_rows("ratings"),
        workspace.inputs.csv_rows("score_requests"),
        workspace.profiles("user"),
        workspace.profiles("business"),
    )
    return workspace.store("input_report", report)


def profile_coverage(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the ratings and requests with both profiles, one or none. Missing profiles mean missing model features.

    Returns ``n_rows``, ``n_users`` and ``n_businesses`` for each ``source`` and each of the four cases, including
    cases with no rows.
    """
    workspace = Workspace(spark, data)
    sources = {"rating": workspace.ratings(), "request": workspace.requests()}
    return quality.profile_coverage(
        sources, workspace.profiles("user"), workspace.profiles("business")
    )


def approx_distinct_ids(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute approximate distinct counts of users, businesses and pairs in one scan, to size a run in advance.

    Returns the exact ``n_rows`` and the approximate ``n_users``, ``n_businesses`` and ``n_pairs`` for the sources
    ``rating``, ``request`` and ``both``.
    """
    workspace = Workspace(spark, data)
    return quality.approx_sizes(
        {"rating": workspace.valid_ratings(), "request": workspace.requests()},
        together="both",
    )
