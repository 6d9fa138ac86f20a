"""Prediction jobs that use only the ratings: mean baselines, item neighbours, bias terms and latent factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import means
from starcast.operators.cleaning import PAIR_KEY
from starcast.operators.factors import FactorModel, OffsetModel
from starcast.operators.matrix import RatingMatrix
from starcast.operators.voting import CONSERVATIVE_RULE, NEAREST_RULE, VoteRule
from starcast.plans.workspace import DataSource, Workspace
from starcast.runtime import run_in_parallel, materialize
from starcast.sources import csv_export
from starcast.sources.tables import Table


def baseline_predict(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score each request with the business mean, falling back to the user mean and then a constant.

    Returns each request with its ``estimate`` and its ``basis``: ``business``, ``user`` or ``default``.
    """
    workspace = Workspace(spark, data)
    return means.mean_estimates(workspace.unlabelled_requests(), workspace.ratings())


def cf_predict(
    spark: SparkSession,
    data: DataSource,
    work_dir: str | None = None,
    output: str | None = None,
    rule: VoteRule = CONSERVATIVE_RULE,
) -> DataFrame:
    """Write a collaborative filtering prediction for every request.

    The table is written to ``output``, which defaults to ``estimates`` in the work directory. It has one row per
    request, including duplicates: ``(line_no, user_id, business_id, branch, cf_pred)``. ``branch`` records whether
    the weighted vote or a fallback was used.
    """
    workspace = Workspace(spark, data, work_dir)
    return Table(spark, output or workspace.path("estimates")).replace(
        workspace.estimate(workspace.unlabelled_requests(), rule)
    )


def cf_predict_nearest(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Score each request with standard k-NN: the five most similar neighbours, without the high gate threshold.

    Returns the same columns as ``cf_predict``. Negative weights can produce predictions below one star.
    """
    workspace = Workspace(spark, data, work_dir)
    return workspace.estimate(workspace.unlabelled_requests(), NEAREST_RULE)


def cf_predict_leave_one_out(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Write the leave-one-out prediction for every rating, used as a training feature for the regressor.

    Returns ``(user_id, business_id, stars, branch, cf_pred)``.
    """
    workspace = Workspace(spark, data, work_dir)
    return workspace.store(
        "left_out_estimates", workspace.neighbors.estimate_left_out()
    )


def request_neighbors(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Explain each requested pair's prediction by listing the selected neighbours.

    Returns up to five rows per distinct pair, lowest weight first, with ``neighbor_rank``, ``neighbor_id``, the
    user's rating ``neighbor_stars``, the co-rater count ``n_shared`` and ``weight``.
    """
    workspace = Workspace(spark, data, work_dir)
    return workspace.neighbors.voters(workspace.unlabelled_requests())


def neighbor_votes(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Report each requested pair's neighbour count and weighted vote before the gate threshold is applied.

    Returns each distinct pair with ``n_candidates``, ``n_neighbors``, the voters' weighted rating sum ``num``, their
    sum of absolute weights ``den`` and the ratio ``vote``.
    """
    workspace = Workspace(spark, data, work_dir)
    return workspace.neighbors.tallies(workspace.unlabelled_requests())


def write_predictions_csv(
    spark: SparkSession,
    data: DataSource,
    work_dir: str | None = None,
    single_file: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Export the nearest-neighbour predictions to CSV and read the exported rows back.

    ``output`` is a directory or a ``.csv`` file path, and defaults to ``nearest_predictions`` in the work directory.
    Returns ``(row_no, user_id, business_id, stars)``, with ``stars`` clipped to the valid rating range.
    """
    workspace = Workspace(spark, data, work_dir)
    output = output or workspace.path("nearest_predictions")
    csv_export.check_output(spark, output)
    predictions = materialize(
        workspace.estimate(
            workspace.unlabelled_requests(), NEAREST_RULE
        ).withColumnRenamed("cf_pred", "stars")
    )
    csv_export.write_predictions(predictions, output, single_file)
    return csv_export.read_predictions(spark, output)


def bias_baseline_predict(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score each request as the global mean plus the user and business bias terms.

    Returns each request with ``user_offset``, ``business_offset`` and the predicted ``stars``.
    """
    workspace = Workspace(spark, data)
    return OffsetModel.fit(RatingMatrix.of(workspace.ratings_by_user())).predict(
        workspace.unlabelled_requests()
    )


def latent_factor_predict(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Fit and save ten latent factors per user and business, then use them to score the requests.

    IDs without ratings fall back to the mean baseline. Returns each request with the mean prediction ``baseline``,
    the final prediction ``stars`` and its ``basis``: ``factors`` or ``baseline``.
    """
    workspace = Workspace(spark, data, work_dir)
    matrix = RatingMatrix.of(workspace.ratings_by_user())
    model = FactorModel.fit(matrix)
    factor_dfs = run_in_parallel(
        spark,
        lambda: workspace.store("user_factors", model.users),
        lambda: workspace.store("business_factors", model.businesses),
    )
    predictions = FactorModel(*factor_dfs).predict(
        means.mean_estimates(workspace.unlabelled_requests(), matrix.ratings)
    )
    return predictions.selectExpr(
        "line_no",
        *PAIR_KEY,
        "if(stars IS NULL, 'baseline', 'factors') AS basis",
        "estimate AS baseline",
        "coalesce(stars, estimate) AS stars",
    )
