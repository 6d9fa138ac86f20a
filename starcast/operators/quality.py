"""Data quality reports on inputs and features, for validating a run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from starcast.functions.numeric import snap_to_zero, finite_or_null
from starcast.functions.profiles import parse_date
from starcast.operators.cleaning import PAIR_KEY, check_ratings, check_requests
from starcast.runtime import literal_table
from starcast.sources.parsing import OK

# A theta sketch keeps the 2**14 smallest hashes: exact up to that cardinality, with about 0.8% error above it.
SKETCH_LOG_SIZE = 14


def input_checks(
    raw_ratings: DataFrame,
    raw_requests: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
) -> DataFrame:
    """Count dropped, superseded and incomplete raw rows, returning ``(check_name, n_rows, n_failed)``."""
    reports = [
        _count_line_statuses(
            check_ratings(raw_ratings),
            "rating",
            ["header", "missing_id", "bad_stars"],
            "superseded",
        ),
        _count_line_statuses(
            check_requests(raw_requests),
            "request",
            ["header", "missing_id"],
            "repeated",
        ),
        _build_check_report(
            users,
            F.count("*"),
            user_null_field=count_if(_any_null(users.columns)),
            user_bad_date=F.count("member_since") - F.count(parse_date("member_since")),
        ),
        _build_check_report(
            businesses,
            F.count("*"),
            business_null_number=count_if(
                _any_null(["stars", "review_count", "latitude", "longitude"])
            ),
        ),
    ]
    return reduce(DataFrame.union, reports)


def _count_line_statuses(
    checked_df: DataFrame, prefix: str, statuses: Sequence[str], duplicate_suffix: str
) -> DataFrame:
    """Count rows per status and valid rows with a duplicate pair key, in one pass."""
    counts = checked_df.groupBy("status", *PAIR_KEY).count()
    failure_counts = {
        f"{prefix}_{status}": expr(f"sum(count) FILTER (WHERE status = '{status}')")
        for status in statuses
    }
    failure_counts[f"{prefix}_{duplicate_suffix}"] = expr(
        f"sum(count - 1) FILTER (WHERE status = '{OK}')"
    )
    return _build_check_report(counts, F.sum("count"), **failure_counts)


def _build_check_report(
    rows: DataFrame, n_rows: Column, **failure_counts: Column
) -> DataFrame:
    totals = rows.agg(
        n_rows.alias("n_rows"),
        *(count.alias(name) for name, count in failure_counts.items()),
    )
    report = totals.unpivot("n_rows", list(failure_counts), "check_name", "n_failed")
    return report.select("check_name", "n_rows", "n_failed").fillna(0)


def _any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{column} IS NULL" for column in columns))


def _union_by_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias("source"), *PAIR_KEY)
            for name, df in sources.items()
        ),
    )


def profile_coverage(
    sources: Mapping[str, DataFrame], users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Count rows, users and businesses per source, grouped by whether the user and business profiles exist."""
    group_cols = ["source", "has_user_profile", "has_business_profile"]
    counts = (
        _union_by_source(sources)
        .join(
            users.selectExpr("user_id", "true AS has_user_profile"), "user_id", "left"
        )
        .join(
            businesses.selectExpr("business_id", "true AS has_business_profile"),
            "business_id",
            "left",
        )
        .fillna(False)
        .groupBy(group_cols)
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT user_id) AS n_users"),
            expr("count(DISTINCT business_id) AS n_businesses"),
        )
    )
    all_groups = literal_table(
        users.sparkSession,
        list(product(sources, (True, False), (True, False))),
        "source string, has_user_profile boolean, has_business_profile boolean",
    )
    return all_groups.join(counts, group_cols, "left").fillna(0)


def approx_sizes(sources: Mapping[str, DataFrame], together: str) -> DataFrame:
    """Count rows and estimate distinct users, businesses and pairs per source, plus a total named ``together``.

    Only fixed-size sketches are shuffled. They are unaffected by row order or duplicates.
    """
    keys_by_metric = {
        "n_users": ["user_id"],
        "n_businesses": ["business_id"],
        "n_pairs": PAIR_KEY,
    }
    sketches = (
        theta_sketch_agg(xxhash64(*keys), SKETCH_LOG_SIZE).alias(name)
        for name, keys in keys_by_metric.items()
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, SKETCH_LOG_SIZE)).alias(name)
        for name in keys_by_metric
    )
    sizes = (
        _union_by_source(sources)
        .groupBy("source")
        .agg(F.count("*").alias("n_rows"), *sketches)
        .withColumn("source", explode(array("source", lit(together))))
        .groupBy("source")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )
    source_names = literal_table(
        sizes.sparkSession, [(name,) for name in [*sources, together]], "source string"
    )
    return source_names.join(sizes, "source", "left").fillna(0)


def feature_summary(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute each feature's null or non-finite count, summary statistics and correlation with ``label``."""
    values = rows.select(
        posexplode(array([finite_or_null(name) for name in features])).alias(
            "position", "value"
        ),
        col(label).alias("label"),
    ).withColumn("label", expr("if(value IS NULL, NULL, label)"))
    stats = values.groupBy("position").agg(
        expr("count(value) AS n_present"),
        expr("count(*) - count(value) AS n_missing"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
        expr("avg(value) AS mean_value"),
        # Rounding errors from merging partial aggregates can give a constant column a nonzero standard deviation.
        expr("if(min(value) = max(value), 0, stddev_pop(value)) AS std_value"),
        expr("if(min(label) = max(label), 0, stddev_pop(label)) AS std_label"),
        expr("covar_pop(value, label) AS covariance"),
    )
    stats = stats.withColumn(
        "label_corr", expr("try_divide(covariance, std_value * std_label)")
    )
    feature_names = literal_table(
        rows.sparkSession, list(enumerate(features)), "position int, feature string"
    )
    metric_cols = ("min_value", "max_value", "mean_value", "std_value", "label_corr")
    return (
        feature_names.join(stats, "position", "left")
        .select(
            "feature",
            "n_present",
            "n_missing",
            *(snap_to_zero(name).alias(name) for name in metric_cols),
        )
        .fillna({"n_present": 0, "n_missing": 0})
    )
