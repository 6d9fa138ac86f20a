"""Jobs that fit the encoders and build the feature tables and matrices.

Encoders are fitted only on profiles referenced by a rating or a request.
"""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, try_divide

from starcast.functions.numeric import snap_to_zero
from starcast.functions.profiles import category_set
from starcast.operators import features, quality
from starcast.operators.features import (
    TENURE_DATE,
    BusinessEncoder,
    Encoders,
    ProfileFeatures,
    UserEncoder,
)
from starcast.operators.hybrid import Preparation
from starcast.operators.ids import KINDS
from starcast.operators.vocabulary import Vocabulary
from starcast.plans.workspace import DataSource, Workspace
from starcast.runtime import run_in_parallel, literal_table
from starcast.sources.schemas import COMPLIMENTS


def category_vocabulary(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Fit and save the category vocabulary, with each category's index and business count.

    Returns ``(category, idx, n_businesses)``, indexed in byte order.
    """
    workspace = Workspace(spark, data, work_dir)
    vocabulary = workspace.publish(
        "category_vocabulary",
        _fit_categories(workspace.profiles_in_use("business", "categories")),
    )
    return vocabulary.entries.selectExpr(
        "value AS category", "idx", "n AS n_businesses"
    )


def category_multi_hot(spark: SparkSession, data: DataSource) -> DataFrame:
    """Multi-hot encode each business's categories as a sparse vector: its ``width`` and non-zero ``indices``."""
    profiles = Workspace(spark, data).profiles_in_use("business", "categories")
    vocabulary = _fit_categories(profiles)
    encoded = vocabulary.multi_hot(profiles, "business_id", category_set("categories"))
    return encoded.selectExpr("business_id", f"{vocabulary.size} AS width", "indices")


def _fit_categories(profiles: DataFrame) -> Vocabulary:
    return Vocabulary.fit(profiles, explode(category_set("categories")))


def city_one_hot(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """One-hot encode each business's city as ``idx`` in a vector of size ``width``, and save the vocabulary.

    Cities are indexed in byte order and matched exactly. ``idx`` is null for a business without a city.
    """
    workspace = Workspace(spark, data, work_dir)
    profiles = workspace.profiles_in_use("business", "city")
    vocabulary = workspace.publish("city_vocabulary", Vocabulary.fit(profiles, "city"))
    return vocabulary.one_hot(profiles, "city").selectExpr(
        "business_id", "city", f"{vocabulary.size} AS width", "idx"
    )


def state_dummies(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Dummy-encode each business's state and save the vocabulary.

    The last state is dropped because the other flags imply it. Returns ``(business_id, state, state_flags)``.
    """
    workspace = Workspace(spark, data, work_dir)
    profiles = workspace.profiles_in_use("business", "state")
    vocabulary = workspace.publish(
        "state_vocabulary", Vocabulary.fit(profiles, "state")
    )
    return vocabulary.dummy_code(profiles, "state", "state_flags").select(
        "business_id", "state", "state_flags"
    )


def compliment_pca(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Reduce each user's eleven correlated compliment counts to five principal components, and save the PCA model.

    Returns ``user_id`` and ``compliment_0`` to ``compliment_4``, in descending order of variance.
    """
    workspace = Workspace(spark, data, work_dir)
    profiles = workspace.profiles_in_use("user", *COMPLIMENTS)
    pca = workspace.publish("compliment_pca", features.fit_compliment_pca(profiles))
    return pca.project(profiles, features.COMPLIMENT_COMPONENTS).drop(*COMPLIMENTS)


def city_pca(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Reduce each business's city indicators to ten principal components, and save the PCA model.

    Returns ``business_id``, ``city`` and ``city_0`` to ``city_9``, in descending order of variance.
    """
    workspace = Workspace(spark, data, work_dir)
    profiles = workspace.profiles_in_use("business", "city")
    pca = workspace.publish("city_pca", features.fit_city_pca(profiles))
    projected = pca.project_value(profiles, "city", features.CITY_COMPONENTS)
    return projected.select("business_id", "city", *features.CITY_COMPONENTS)


def category_pca(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Reduce each business's category indicators to ten principal components, and save the PCA model.

    Returns ``business_id`` and ``category_0`` to ``category_9``, in descending order of variance.
    """
    workspace = Workspace(spark, data, work_dir)
    profiles = workspace.profiles_in_use("business", "categories")
    pca = workspace.publish("category_pca", features.fit_category_pca(profiles))
    return features.category_components(profiles, pca).drop("n_unseen")


def pca_explained_variance(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report the explained variance of each retained compliment, city and category component.

    Returns ``(block, component, n_inputs, eigenvalue, share, cumulative_share)``.
    """
    workspace = Workspace(spark, data)
    businesses = workspace.profiles_in_use("business", "city", "categories")
    pca_models = run_in_parallel(
        spark,
        lambda: features.fit_compliment_pca(
            workspace.profiles_in_use("user", *COMPLIMENTS)
        ),
        lambda: features.fit_city_pca(businesses),
        lambda: features.fit_category_pca(businesses),
    )
    rows = []
    for block, pca in zip(("compliment", "city", "category"), pca_models):
        spectrum = pca.spectrum
        for component, variances in enumerate(
            zip(spectrum.eigenvalues, accumulate(spectrum.eigenvalues))
        ):
            rows.append(
                (
                    block,
                    component,
                    spectrum.n_inputs,
                    *variances,
                    spectrum.total_variance,
                )
            )
    schema = "block string, component int, n_inputs int, eigenvalue double, cumulative double, total double"
    return literal_table(spark, rows, schema).select(
        "block",
        "component",
        "n_inputs",
        snap_to_zero("eigenvalue").alias("eigenvalue"),
        snap_to_zero(try_divide("eigenvalue", "total")).alias("share"),
        snap_to_zero(expr("try_divide(least(cumulative, total), total)")).alias(
            "cumulative_share"
        ),
    )


def user_feature_table(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Write the 13 model features for each user, and save the encoder, which must be reused for new profiles.

    Returns ``user_id`` and ``features.USER_FEATURES``.
    """
    workspace = Workspace(spark, data, work_dir)
    workspace.set_invalid_rows_aside("user_profiles")
    profiles = workspace.profiles_in_use("user")
    return workspace.store(
        "user_features",
        workspace.publish("user_encoder", UserEncoder.fit(profiles)).encode(profiles),
    )


def business_feature_table(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Write each business's encoded stars, location, city, state, categories and opening days, and save the encoder.

    Returns ``business_id`` and ``features.BUSINESS_FEATURES``.
    """
    workspace = Workspace(spark, data, work_dir)
    workspace.set_invalid_rows_aside("business_profiles")
    profiles = workspace.profiles_in_use("business")
    encoder = workspace.publish("business_encoder", BusinessEncoder.fit(profiles))
    return workspace.store("business_features", encoder.encode(profiles))


def fit_encoders(
    spark: SparkSession,
    data: DataSource,
    work_dir: str | None = None,
    as_of: date = TENURE_DATE,
) -> DataFrame:
    """Fit and save the encoders on an external model's training inputs, so that the model can be used for scoring.

    Returns the feature vector layout as ``(feature_no, feature)``.
    """
    workspace = Workspace(spark, data, work_dir)
    encoders = workspace.publish(
        "encoders", Encoders.fit(*map(workspace.profiles_in_use, KINDS), as_of)
    )
    return workspace.store(
        "feature_names", _feature_index_table(spark, encoders.feature_names())
    )


def _feature_index_table(spark: SparkSession, names: list[str]) -> DataFrame:
    return literal_table(
        spark, list(enumerate(names)), "feature_no int, feature string"
    )


def prepare(workspace: Workspace, as_of: date = TENURE_DATE) -> Preparation:
    """Fit the neighbour model and the encoders on a run's inputs."""

    def encode_profiles() -> tuple[Encoders, ProfileFeatures]:
        profiles = [workspace.profiles_in_use(kind) for kind in KINDS]
        encoders = Encoders.fit(*profiles, as_of)
        return encoders, encoders.encode(*profiles)

    neighbor_model, encoders_and_features = run_in_parallel(
        workspace.spark, lambda: workspace.neighbors, encode_profiles
    )
    return Preparation(neighbor_model, *encoders_and_features)


def training_matrix(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Write every rating with its feature columns and assembled vector, and save the feature names and encoders.

    These outputs are sufficient for training, including in external tools. Returns both IDs, the label ``stars`` and
    ``features.FEATURE_COLUMNS``.
    """
    workspace = Workspace(spark, data, work_dir)
    preparation = prepare(workspace)
    matrix, *_ = run_in_parallel(
        spark,
        lambda: workspace.store("training_matrix", preparation.training_matrix()),
        lambda: workspace.store(
            "feature_names", _feature_index_table(spark, preparation.features.names)
        ),
        lambda: workspace.publish("encoders", preparation.encoders),
    )
    return matrix.drop("features")


def scoring_matrix(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Write every request with its feature columns and assembled vector, using the training matrix layout.

    Returns ``line_no``, both IDs and ``features.FEATURE_COLUMNS``. Features from a missing profile are null.
    """
    workspace = Workspace(spark, data, work_dir)
    return workspace.store(
        "scoring_matrix",
        prepare(workspace).scoring_matrix(workspace.unlabelled_requests()),
    ).drop("features")


def feature_summary(
    spark: SparkSession, data: DataSource, work_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics for the training features that need no fitting.

    Returns one row per feature, including its missing count, range, standard deviation and label correlation.
    Statistics are computed over the training rows, so each profile is weighted by its number of ratings.
    """
    workspace = Workspace(spark, data, work_dir)
    user_cols = features.PLAIN_USER_FEATURES
    business_cols = features.PLAIN_BUSINESS_FEATURES + features.DAY_FLAGS
    users = features.with_plain_user_features(workspace.profiles("user")).select(
        "user_id", *user_cols
    )
    businesses = features.with_plain_business_features(
        workspace.profiles("business")
    ).select("business_id", *business_cols)
    training_df = workspace.neighbors.matrix.with_profiles(
        workspace.neighbors.estimate_left_out(keyed=True), users, businesses
    )
    return quality.feature_summary(
        training_df, [*user_cols, *business_cols, "cf_pred"], label="stars"
    )
