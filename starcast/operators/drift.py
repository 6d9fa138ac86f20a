"""Measure feature distribution drift between the training and scoring datasets.

Input rows carry the weights ``training`` and ``scoring``, the number of rows they represent in each dataset. Each
profile is therefore processed once, regardless of how many ratings and requests refer to it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
    try_divide,
)

from starcast.functions.numeric import DECIMALS, finite_or_null
from starcast.runtime import literal_table, materialize, materialize_lookup

SIDES = ("training", "scoring")


def with_weights(training: DataFrame, scoring: DataFrame, *columns: str) -> DataFrame:
    """Union ``columns`` from both datasets, giving each row weight 1 for its own dataset and 0 for the other."""
    weighted = training.selectExpr(*columns, "1L AS training", "0L AS scoring")
    return weighted.union(scoring.selectExpr(*columns, "0L", "1L"))


def sum_weights_by(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum the training and scoring weights."""
    return df.groupBy(*keys).agg(*(F.sum(side).alias(side) for side in SIDES))


def unpivot_numeric_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot to ``(feature, value, training, scoring)``, keeping finite values rounded to nine decimal places."""
    doubles = df.select(
        *SIDES, *(finite_or_null(name).alias(name) for name in features)
    )
    unpivoted = doubles.melt(SIDES, None, "feature", "value")
    # Skip rounding for values too large for a double to resolve nine decimal places.
    rounded = expr(
        f"if(abs(value) < {2**53 / 10**DECIMALS}D, rint(value * 1e{DECIMALS}) / 1e{DECIMALS}, value)"
    )
    return unpivoted.dropna(subset="value").withColumn("value", rounded)


def ks_distances(values: DataFrame) -> DataFrame:
    """Return the exact Kolmogorov-Smirnov distance and both datasets' total weights for each feature.

    ``values`` is the output of ``unpivot_numeric_features``. It is range-partitioned, and each partition offsets its
    cumulative sums by the total weight of the preceding partitions.
    """
    ordered = sum_weights_by(values, "feature", "value").orderBy("feature", "value")
    partitioned = materialize(ordered.withColumn("part", spark_partition_id()))
    feature_window = Window.partitionBy("feature")
    offsets = sum_weights_by(partitioned, "feature", "part").select(
        "feature",
        "part",
        *(
            (F.sum(side).over(feature_window.orderBy("part")) - F.col(side)).alias(
                f"{side}_before"
            )
            for side in SIDES
        ),
        *(F.sum(side).over(feature_window).alias(f"n_{side}") for side in SIDES),
    )
    cumulative_window = Window.partitionBy("feature", "part").orderBy("value")
    cumulative = {
        side: F.col(f"{side}_before") + F.sum(side).over(cumulative_window)
        for side in SIDES
    }
    return _max_distances(
        partitioned.join(materialize_lookup(offsets), ["feature", "part"]).withColumns(
            cumulative
        )
    )


def categorical_distances(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Return the L-infinity distance between category proportions and both datasets' total weights for each feature.

    Each feature column must be an array of distinct strings.
    """
    structs = array(
        [
            struct(lit(name).alias("feature"), col.alias("texts"))
            for name, col in features.items()
        ]
    )
    non_empty = materialize(
        df.select(*SIDES, inline(structs)).filter("size(texts) > 0")
    )
    category_counts = sum_weights_by(
        non_empty.withColumn("value", explode("texts")), "feature", "value"
    )
    totals = sum_weights_by(non_empty, "feature").toDF(
        "feature", "n_training", "n_scoring"
    )
    return _max_distances(category_counts.join(materialize_lookup(totals), "feature"))


def build_drift_report(
    distances: DataFrame, features: Sequence[str], n_training: int, n_scoring: int
) -> DataFrame:
    """Return each feature's distance and missing-value counts per dataset, including features with no values."""
    feature_names = literal_table(
        distances.sparkSession, [(name,) for name in features], "feature string"
    )
    return (
        feature_names.join(distances, "feature", "left")
        .fillna(0, ["n_training", "n_scoring"])
        .selectExpr(
            "feature",
            "n_training",
            "n_scoring",
            f"{n_training} - n_training AS training_missing",
            f"{n_scoring} - n_scoring AS scoring_missing",
            "distance",
        )
    )


def _max_distances(df: DataFrame) -> DataFrame:
    abs_diff = F.abs(
        try_divide("training", "n_training") - try_divide("scoring", "n_scoring")
    )
    return df.groupBy("feature", "n_training", "n_scoring").agg(
        F.max(abs_diff).alias("distance")
    )
