"""Training, scoring and evaluation jobs for the hybrid model."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import count, count_if, desc, expr, lit, row_number, when

from starcast.functions.stars import clamp_stars, has_valid_ids
from starcast.operators import evaluation, features, hybrid, recommend, similarity
from starcast.operators.boosting import BoostedTrees, TrainingSet, TreeSettings
from starcast.operators.cleaning import PAIR_KEY
from starcast.operators.evaluation import error, labelled, rmse
from starcast.operators.external import ExternalTrees
from starcast.operators.features import TENURE_DATE, Encoders
from starcast.operators.hybrid import HybridModel
from starcast.operators.ids import KINDS
from starcast.operators.linear import LinearBlend
from starcast.operators.named_trees import NamedTrees
from starcast.plans.features import prepare
from starcast.plans.workspace import MAIN_INPUTS, DataSource, Workspace
from starcast.runtime import (
    run_in_parallel,
    literal_table,
    materialize,
    materialize_with_cleanup,
    run_with_checkpoint_cleanup,
    sieve,
)
from starcast.sources import csv_export, versions
from starcast.sources.inputs import Inputs

log = logging.getLogger(__name__)


def train_rating_model(
    spark: SparkSession,
    data: DataSource,
    work_dir: str | None = None,
    model_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
    as_of: date = TENURE_DATE,
) -> DataFrame:
    """Train the model on all clean ratings and publish it with its encoders. Invalid input rows are quarantined.

    Returns ``(user_id, business_id, stars, cf_pred, fitted)``. The unclamped score ``fitted`` comes from the reloaded
    model, so it matches what later runs will produce.
    """
    workspace = Workspace(spark, data, work_dir, model_dir)
    training_set, _ = run_in_parallel(
        spark,
        lambda: _train(workspace, settings, as_of),
        lambda: workspace.set_invalid_rows_aside(*MAIN_INPUTS),
    )
    scored = load_or_train_model(workspace).regressor.score_inputs(training_set.rows)
    return scored.selectExpr(*PAIR_KEY, "stars", "cf_pred", "raw_score AS fitted")


def load_or_train_model(workspace: Workspace) -> HybridModel:
    """Load the published model, training one first if there is none."""
    if not versions.is_published(workspace.spark, workspace.model_folder):
        log.info("There is no model in %s yet; training one", workspace.model_folder)
        _publish(workspace, prepare(workspace).fit())
    return HybridModel.load(
        workspace.spark,
        versions.get_current_version(workspace.spark, workspace.model_folder).path,
    )


def _train(workspace: Workspace, settings: TreeSettings, as_of: date) -> TrainingSet:
    prepared = prepare(workspace, as_of)
    training_set = prepared.training_set(settings)
    _publish(
        workspace,
        HybridModel(prepared.encoders, BoostedTrees.fit(training_set, settings)),
    )
    return training_set


def _publish(workspace: Workspace, model: HybridModel) -> None:
    with versions.publish(workspace.spark, workspace.model_folder) as path:
        model.save(workspace.spark, path)


def _score(
    workspace: Workspace, pairs: DataFrame, all_links: bool = False, store: bool = False
) -> DataFrame:
    """Add ``cf_pred``, ``raw_score`` and ``stars`` to user-business pairs, using the saved model.

    Set ``all_links`` if the job already computes similarities for all businesses; it is implied when training is
    needed. Training uses the most disk, so it runs before the pairs are processed. The pairs are read several times;
    ``store`` materializes them to avoid recomputation. Their collaborative filtering (CF) estimates are materialized
    so that the neighbour search's intermediate files are cleaned up before the profile join.
    """
    all_links = all_links or not versions.is_published(
        workspace.spark, workspace.model_folder
    )
    model = load_or_train_model(workspace)
    pairs = materialize(pairs) if store else pairs

    def compute_cf_estimates() -> DataFrame:
        return (
            workspace.neighbors.estimate(pairs)
            if all_links
            else workspace.estimate(pairs)
        ).drop("branch")

    estimates, encoded_profiles = run_in_parallel(
        workspace.spark,
        lambda: materialize_with_cleanup(workspace.spark, compute_cf_estimates),
        lambda: model.encoders.encode_for(
            pairs, workspace.profiles("user"), workspace.profiles("business")
        ),
    )
    return hybrid.predict(estimates, encoded_profiles, model.regressor)


def predict_ratings(
    spark: SparkSession,
    data: DataSource,
    work_dir: str | None = None,
    model_dir: str | None = None,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Run the end-to-end pipeline: predict a rating for every request and export to CSV in request order.

    Quarantines invalid input rows and uses the saved model, training one first if there is none. ``output`` defaults to
    ``predictions`` in the work directory; see ``csv_export.write_predictions`` for ``output`` and ``single_file``.
    Returns ``(line_no, user_id, business_id, cf_pred, stars)``.
    """
    workspace = Workspace(spark, data, work_dir, model_dir)
    output = output or workspace.path("predictions")
    csv_export.check_output(spark, output)
    predictions, _ = run_in_parallel(
        spark,
        lambda: materialize(
            _score(workspace, workspace.unlabelled_requests()).drop("raw_score")
        ),
        lambda: workspace.set_invalid_rows_aside(*MAIN_INPUTS),
    )
    csv_export.write_predictions(predictions, output, single_file)
    return predictions


def evaluate_predictions(
    spark: SparkSession,
    data: DataSource,
    work_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run ``predict_ratings`` and compute an absolute error histogram and overall RMSE from the exported CSV.

    Raises unless the CSV contains exactly one prediction per request. Returns
    ``(bucket, n, n_total, rmse, cf_rmse)`` for five buckets, each one star wide; ``cf_rmse`` is the RMSE of the
    collaborative filtering estimate alone.
    """
    workspace = Workspace(spark, data, work_dir, model_dir)
    output = workspace.path("predictions")
    predictions = run_with_checkpoint_cleanup(
        spark,
        partial(
            predict_ratings,
            spark,
            workspace.inputs,
            work_dir,
            workspace.model_folder,
            output,
        ),
    )
    requests = workspace.requests().join(
        predictions.select("line_no", "cf_pred"), "line_no", "left"
    )
    labelled_predictions = labelled(
        evaluation.match_predictions(
            requests, csv_export.read_predictions(spark, output), without=PAIR_KEY
        )
    )
    errors = error("stars")
    return evaluation.error_histogram(
        labelled_predictions, errors, rmse=rmse(errors), cf_rmse=rmse(error("cf_pred"))
    )


def score_with_saved_model(
    spark: SparkSession,
    data: DataSource,
    work_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Batch-score the distinct user-business pairs in the rating events with the saved model, without refitting.

    Writes and returns ``(user_id, business_id, cf_pred, raw_score, stars)``.
    """
    workspace = Workspace(spark, data, work_dir, model_dir)
    pairs = (
        workspace.inputs.table("rating_events")
        .filter(has_valid_ids())
        .select(PAIR_KEY)
        .distinct()
    )
    return workspace.store("scores", _score(workspace, pairs, store=True))


def load_saved_encoders(workspace: Workspace) -> Encoders:
    """Load the encoders an external model was trained with. Refitting would change the meaning of its features."""
    if not workspace.is_published("encoders"):
        raise FileNotFoundError(
            f"No encoders are saved in {workspace.folder}. Run training_matrix or fit_encoders there."
        )
    return Encoders.load(workspace.spark, workspace.published("encoders"))


def load_external_regressor(
    workspace: Workspace, model_file: str | None = None
) -> ExternalTrees | NamedTrees:
    """Load an XGBoost model if ``model_file`` ends in ``.json``; otherwise delegate to ``load_named_trees``."""
    if str(model_file).endswith(".json"):
        return ExternalTrees.load(workspace.spark, model_file)
    return load_named_trees(workspace, model_file)


def load_named_trees(workspace: Workspace, model_file: str | None = None) -> NamedTrees:
    """Load a tree ensemble from a Parquet table or JSON Lines file, defaulting to the ``model_trees`` input."""
    return NamedTrees.of(
        (
            Inputs(workspace.spark, model_trees=model_file)
            if model_file
            else workspace.inputs
        ).model_trees()
    )


def _build_estimates_and_features(
    workspace: Workspace, encoders: Encoders, pairs: DataFrame
) -> list:
    """Compute collaborative filtering estimates and encoded profile features for the requested pairs.

    An approximate prefilter on the profiles is sufficient because the downstream join is exact.
    """
    profiles = [
        sieve(workspace.profiles(kind), workspace.requests(), [f"{kind}_id"])
        for kind in KINDS
    ]
    return run_in_parallel(
        workspace.spark,
        lambda: workspace.neighbors_for(pairs).predict(pairs),
        lambda: encoders.encode(*profiles),
    )


def score_with_external_model(
    spark: SparkSession,
    data: DataSource,
    work_dir: str,
    model_file: str | None = None,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Score every request with an externally trained regressor loaded from a file, and export the predictions.

    ``work_dir`` must contain the encoders used for training, saved by ``training_matrix`` or ``fit_encoders``;
    nothing is refitted. Returns ``(line_no, user_id, business_id, cf_pred, raw_score, stars)``.
    """
    workspace = Workspace(spark, data, work_dir)
    encoders = load_saved_encoders(workspace)
    output = output or workspace.path("external_predictions")
    csv_export.check_output(spark, output)
    regressor = load_external_regressor(workspace, model_file)
    estimates, encoded_profiles = _build_estimates_and_features(
        workspace, encoders, workspace.unlabelled_requests()
    )
    predictions = materialize(hybrid.predict(estimates, encoded_profiles, regressor))
    csv_export.write_predictions(predictions, output, single_file)
    return predictions


def explain_predictions(
    spark: SparkSession, data: DataSource, work_dir: str, model_file: str | None = None
) -> DataFrame:
    """Decompose each external model score into user, business and collaborative filtering contributions.

    Requires the saved encoders (see ``score_with_external_model``) and a table or JSON Lines file of trees. Returns
    each distinct requested pair with the columns documented in ``NamedTrees.explain``.
    """
    workspace = Workspace(spark, data, work_dir)
    encoders = load_saved_encoders(workspace)
    trees = load_named_trees(workspace, model_file)
    return trees.explain(
        *_build_estimates_and_features(
            workspace, encoders, workspace.requests().select(PAIR_KEY).distinct()
        )
    )


def rerank_recommendations(
    spark: SparkSession,
    data: DataSource,
    work_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rerank each user's recommendations by the hybrid model's predicted rating and write the result.

    Returns ``(user_id, business_id, list_rank, cf_pred, stars, model_rank)``, where ``list_rank`` is the original
    rank and ``model_rank`` is the new rank.
    """
    workspace = Workspace(spark, data, work_dir, model_dir)
    candidates = recommend.recommend(
        workspace.neighbors.matrix, similarity.top_k_similar(workspace.neighbors.links)
    )
    candidates = materialize(candidates.select(*PAIR_KEY, "list_rank"))
    model_rank = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("stars"), "list_rank")
    )
    reranked = (
        _score(workspace, candidates, all_links=True)
        .drop("raw_score")
        .withColumn("model_rank", model_rank)
    )
    return workspace.store("reranked_recommendations", reranked)


def feature_importance(
    spark: SparkSession,
    data: DataSource,
    work_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the saved model's features by split gain and flag the top ten.

    Returns ``(feature_no, feature, importance, importance_rank, top_ten)``; the importances sum to 1.
    """
    regressor = load_or_train_model(
        Workspace(spark, data, work_dir, model_dir)
    ).regressor
    importances = regressor.importances()
    ranked_indices = sorted(
        range(len(importances)), key=lambda idx: (-importances[idx], idx)
    )
    rows = [
        (idx, regressor.inputs.feature_names[idx], importances[idx], rank, rank <= 10)
        for rank, idx in enumerate(ranked_indices, start=1)
    ]
    schema = "feature_no int, feature string, importance double, importance_rank int, top_ten boolean"
    return literal_table(spark, rows, schema)


def tune_rating_model(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Grid-search the depth and number of trees, and publish the best model as ``tuned_model``.

    Labelled requests with an even ``line_no`` form the validation set used for model selection; the rest form the
    test set, used only for reporting. Returns one row per parameter combination with both RMSEs and ``chosen``.
    """
    workspace = Workspace(spark, data, work_dir)
    encoders, training_set, holdout = _prepare_experiment(workspace)
    is_validation = expr("line_no % 2 = 0")

    def run_trial(settings: TreeSettings) -> tuple[BoostedTrees, Row]:
        regressor = BoostedTrees.fit(training_set, settings)
        errors = error(clamp_stars("raw_score"))
        metrics = regressor.score_inputs(holdout).agg(
            count_if(is_validation).alias("n_validation"),
            count_if(~is_validation).alias("n_test"),
            rmse(when(is_validation, errors)).alias("validation_rmse"),
            rmse(when(~is_validation, errors)).alias("test_rmse"),
            rmse(when(~is_validation, error("cf_pred"))).alias("cf_test_rmse"),
        )
        return regressor, metrics.first()

    param_grid = [
        TreeSettings(max_depth, n_trees)
        for max_depth, n_trees in product((3, 5), (10, 30))
    ]
    trials = training_set.run_trials(
        *(partial(run_trial, settings) for settings in param_grid)
    )
    # Ties go to the smaller model: the grid is ordered by model size and ``min`` returns the first minimum.
    best_regressor, _ = min(trials, key=lambda result: result[1].validation_rmse or 0.0)
    workspace.publish("tuned_model", HybridModel(encoders, best_regressor))
    rows = [
        (
            regressor.settings.max_depth,
            regressor.settings.n_trees,
            *metrics,
            regressor is best_regressor,
        )
        for regressor, metrics in trials
    ]
    schema = """max_depth int, n_trees int, n_validation long, n_test long,
                validation_rmse double, test_rmse double, cf_test_rmse double, chosen boolean"""
    return literal_table(spark, rows, schema)


def feature_block_ablation(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Measure each feature block's contribution by retraining without it and comparing holdout RMSE.

    Returns ``(variant, n_features, n, rmse, mean_rmse)``; ``mean_rmse`` is the RMSE of a baseline that always
    predicts the mean rating.
    """
    workspace = Workspace(spark, data, work_dir)
    _, training_set, holdout = _prepare_experiment(workspace)
    mean_label = lit(workspace.neighbors.matrix.mean_stars)
    excluded_features = {
        "full": [],
        "no_cf": ["cf_pred"],
        "no_user": features.USER_FEATURES,
        "no_business": set(training_set.inputs.feature_names)
        - {*features.USER_FEATURES, "cf_pred"},
        "no_components": features.COMPLIMENT_COMPONENTS
        + features.CITY_COMPONENTS
        + features.CATEGORY_COMPONENTS,
    }

    def run_trial(variant: str) -> tuple:
        regressor = BoostedTrees.fit(training_set, without=excluded_features[variant])
        metrics = regressor.score_inputs(holdout).agg(
            count("*"), rmse(error(clamp_stars("raw_score"))), rmse(error(mean_label))
        )
        return variant, len(regressor.used), *metrics.first()

    rows = training_set.run_trials(
        *(partial(run_trial, variant) for variant in excluded_features)
    )
    return literal_table(
        spark,
        rows,
        "variant string, n_features int, n long, rmse double, mean_rmse double",
    )


def _prepare_experiment(
    workspace: Workspace,
) -> tuple[Encoders, TrainingSet, DataFrame]:
    """Build the encoders, training set and model inputs for the labelled requests once, for reuse across trials."""
    prepared = prepare(workspace)
    training_set, estimates = run_in_parallel(
        workspace.spark,
        prepared.training_set,
        lambda: workspace.neighbors.estimate(labelled(workspace.requests())),
    )
    return (
        prepared.encoders,
        training_set,
        materialize(training_set.inputs.add_to(estimates, prepared.features)),
    )


def linear_stack_predict(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Fit, publish and apply a least-squares blend of the collaborative filtering estimate and both profile averages.

    The blend is an interpretable baseline for the tree model. Returns the same columns as ``predict_ratings``.
    """
    workspace = Workspace(spark, data, work_dir)
    users = workspace.profiles("user").select("user_id", "average_stars")
    businesses = workspace.profiles("business").selectExpr(
        "business_id", "stars AS business_stars"
    )
    training_df = workspace.neighbors.matrix.with_profiles(
        workspace.neighbors.estimate_left_out(keyed=True), users, businesses
    )
    blend = LinearBlend.fit(
        training_df, ["cf_pred", "average_stars", "business_stars"], label="stars"
    )
    predicted_stars = clamp_stars(workspace.publish("linear_blend", blend).score())
    estimates = workspace.neighbors.estimate(workspace.unlabelled_requests())
    requests = estimates.join(users, "user_id", "left").join(
        businesses, "business_id", "left"
    )
    return requests.select(
        "line_no", *PAIR_KEY, "cf_pred", predicted_stars.alias("stars")
    )
