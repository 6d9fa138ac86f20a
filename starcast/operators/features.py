"""Encode user and business profiles as numeric features for the rating model.

Encoders are fitted once and saved with the model, so the feature vector keeps the layout used in training
regardless of which profiles are encoded later.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, expr, when

from starcast.functions import profiles as fields
from starcast.functions.numeric import snap_to_zero, finite_or_null
from starcast.operators.cleaning import PAIR_KEY
from starcast.operators.ids import distinct_ids, filter_by_keys
from starcast.operators.pca import CounterPca, IndicatorPca
from starcast.operators.vocabulary import Vocabulary
from starcast.runtime import (
    with_lookup_hint,
    run_in_parallel,
    is_broadcastable,
    materialize,
    materialize_counted,
    materialize_lookup,
    task_count,
)
from starcast.sources import files
from starcast.sources.schemas import COMPLIMENTS

# Default reference date for computing user tenure.
TENURE_DATE = date(2024, 1, 1)

COMPLIMENT_COMPONENTS = [f"compliment_{index}" for index in range(5)]
CITY_COMPONENTS = [f"city_{index}" for index in range(10)]
CATEGORY_COMPONENTS = [f"category_{index}" for index in range(10)]
DAY_FLAGS = [f"day_{index}" for index in range(len(fields.WEEKDAYS))]
STATE_FLAGS = "state_flags"

PLAIN_USER_FEATURES = [
    "average_stars",
    "user_review_count",
    "fans_sqr",
    "friends_sqr",
    "tenure_days",
    "useful",
    "funny",
    "cool",
]
PLAIN_BUSINESS_FEATURES = [
    "business_stars",
    "business_review_count",
    "latitude",
    "longitude",
]

USER_FEATURES = [*PLAIN_USER_FEATURES, *COMPLIMENT_COMPONENTS]
BUSINESS_FEATURES = [
    *PLAIN_BUSINESS_FEATURES,
    *CITY_COMPONENTS,
    STATE_FLAGS,
    *CATEGORY_COMPONENTS,
    *DAY_FLAGS,
]

# Feature matrix columns in vector order. ``state_flags`` is an array and spans several positions.
FEATURE_COLUMNS = [*USER_FEATURES, *BUSINESS_FEATURES, "cf_pred"]

# The profiles' average ratings, which have the strongest influence on the predicted score.
STAR_AVERAGES = ("average_stars", "business_stars")

_USER_VALUES_SQL = f"array({', '.join(USER_FEATURES)})"
_BUSINESS_VALUES_SQL = f"""concat(
    array({", ".join(PLAIN_BUSINESS_FEATURES + CITY_COMPONENTS)}),
    {STATE_FLAGS},
    array({", ".join(CATEGORY_COMPONENTS + DAY_FLAGS)}))"""

ROWS_PER_TASK = 25_000
ROWS_PER_PART = 5_000


def with_plain_user_features(
    profiles: DataFrame, as_of: date = TENURE_DATE
) -> DataFrame:
    """Add the user features that need no fitting."""
    return profiles.withColumnRenamed("review_count", "user_review_count").withColumns(
        {
            "fans_sqr": fields.fans_squared("fans"),
            "friends_sqr": fields.friends_squared("friends"),
            "tenure_days": fields.tenure_days("member_since", as_of),
        }
    )


def with_plain_business_features(profiles: DataFrame) -> DataFrame:
    """Add the business features that need no fitting."""
    renamed = profiles.withColumnsRenamed(
        {"stars": "business_stars", "review_count": "business_review_count"}
    )
    return renamed.withColumns(dict(zip(DAY_FLAGS, fields.weekday_flags("hours"))))


def fit_compliment_pca(profiles: DataFrame) -> CounterPca:
    """Fit PCA on the users' compliment counts."""
    return CounterPca.fit(profiles, COMPLIMENTS, len(COMPLIMENT_COMPONENTS))


def fit_city_pca(profiles: DataFrame) -> IndicatorPca:
    """Fit PCA on the businesses' one-hot encoded cities."""
    return IndicatorPca.fit_value(profiles, "city", len(CITY_COMPONENTS))


def fit_category_pca(profiles: DataFrame) -> IndicatorPca:
    """Fit PCA on the businesses' multi-hot encoded categories."""
    return IndicatorPca.fit(
        profiles, fields.category_set("categories"), len(CATEGORY_COMPONENTS)
    )


def category_components(profiles: DataFrame, pca: IndicatorPca) -> DataFrame:
    """Project each profile's categories with ``pca`` and return ``(business_id, components..., n_unseen)``."""
    return pca.project_set(
        profiles, "business_id", fields.category_set("categories"), CATEGORY_COMPONENTS
    )


@dataclass(frozen=True)
class UserEncoder:
    """Encodes user profiles as ``USER_FEATURES``."""

    compliments: CounterPca
    as_of: date

    @classmethod
    def fit(cls, profiles: DataFrame, as_of: date = TENURE_DATE) -> UserEncoder:
        """Fit on one row per user."""
        return cls(fit_compliment_pca(profiles), as_of)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UserEncoder:
        """Load an encoder written by ``save``."""
        as_of = date.fromisoformat(
            files.read_json(spark, f"{path}/tenure.json")["as_of"]
        )
        return cls(CounterPca.load(spark, f"{path}/compliments"), as_of)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the means, principal axes and tenure reference date to a new directory."""
        self.compliments.save(spark, f"{path}/compliments")
        files.write_json(
            spark, f"{path}/tenure.json", {"as_of": self.as_of.isoformat()}
        )

    def encode(self, profiles: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``user_id``, the user features and ``passthrough_cols``."""
        encoded = self.compliments.project(
            with_plain_user_features(profiles, self.as_of), COMPLIMENT_COMPONENTS
        )
        return encoded.select("user_id", *USER_FEATURES, *passthrough_cols)


@dataclass(frozen=True)
class BusinessEncoder:
    """Encodes business profiles as ``BUSINESS_FEATURES``. Values unseen during fitting set no indicator."""

    cities: IndicatorPca
    states: Vocabulary
    categories: IndicatorPca

    @classmethod
    def fit(cls, profiles: DataFrame) -> BusinessEncoder:
        """Fit on one row per business. ``profiles`` is scanned several times, so it should be materialized."""
        fitted = run_in_parallel(
            profiles.sparkSession,
            lambda: fit_city_pca(profiles),
            lambda: Vocabulary.fit(profiles, "state"),
            lambda: fit_category_pca(profiles),
        )
        return cls(*fitted)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BusinessEncoder:
        """Load an encoder written by ``save``."""
        return cls(
            IndicatorPca.load(spark, f"{path}/cities"),
            Vocabulary.load(spark, f"{path}/states"),
            IndicatorPca.load(spark, f"{path}/categories"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the vocabularies, means and principal axes to a new directory."""
        run_in_parallel(
            spark,
            lambda: self.cities.save(spark, f"{path}/cities"),
            lambda: self.states.save(spark, f"{path}/states"),
            lambda: self.categories.save(spark, f"{path}/categories"),
        )

    def encode(self, profiles: DataFrame, report_unseen: bool = False) -> DataFrame:
        """Return ``business_id``, the business features and, optionally, columns that report unseen values."""
        encoded = self.cities.project_value(
            with_plain_business_features(profiles), "city", CITY_COMPONENTS
        )
        encoded = self.states.dummy_code(encoded, "state", STATE_FLAGS)
        encoded = encoded.join(
            category_components(profiles, self.categories), "business_id"
        )
        unseen_cols = (
            ["city_unseen", "state_unseen", "n_unseen AS n_unseen_categories"]
            if report_unseen
            else []
        )
        return encoded.selectExpr("business_id", *BUSINESS_FEATURES, *unseen_cols)


@dataclass(frozen=True)
class Encoders:
    """The user and business encoders, which together define the layout of the feature vector."""

    users: UserEncoder
    businesses: BusinessEncoder

    @classmethod
    def fit(
        cls, users: DataFrame, businesses: DataFrame, as_of: date = TENURE_DATE
    ) -> Encoders:
        """Fit on user and business profiles."""
        spark = users.sparkSession
        return cls(
            *run_in_parallel(
                spark,
                lambda: UserEncoder.fit(users, as_of),
                lambda: BusinessEncoder.fit(businesses),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoders:
        """Load the encoders written by ``save``."""
        return cls(
            UserEncoder.load(spark, f"{path}/users"),
            BusinessEncoder.load(spark, f"{path}/businesses"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save both encoders to a new directory."""
        self.users.save(spark, f"{path}/users")
        self.businesses.save(spark, f"{path}/businesses")

    def feature_names(self) -> list[str]:
        """Return the feature names in vector order. State flags are named ``state_<value>``."""
        state_names = [
            f"state_{state}" for state in self.businesses.states.dummy_values()
        ]
        index = FEATURE_COLUMNS.index(STATE_FLAGS)
        return FEATURE_COLUMNS[:index] + state_names + FEATURE_COLUMNS[index + 1 :]

    def encode(self, users: DataFrame, businesses: DataFrame) -> ProfileFeatures:
        """Encode the user and business profiles and materialize the results."""
        return self._stored(self.users.encode(users), businesses)

    def encode_for(
        self, pairs: DataFrame, users: DataFrame, businesses: DataFrame
    ) -> ProfileFeatures:
        """Return features for only the profiles referenced by ``pairs``, without shuffling friend lists."""
        # Use an inner join because Spark would push a semi join down below the encoding.
        encoded = self.users.encode(users).join(
            distinct_ids("user_id", pairs), "user_id"
        )
        return self._stored(encoded, filter_by_keys(businesses, "business_id", pairs))

    def _stored(
        self, encoded_users: DataFrame, businesses: DataFrame
    ) -> ProfileFeatures:
        (users, n_users), (businesses, n_businesses), names = run_in_parallel(
            encoded_users.sparkSession,
            lambda: materialize_counted(encoded_users),
            lambda: materialize_counted(self.businesses.encode(businesses)),
            self.feature_names,
        )
        return ProfileFeatures(users, businesses, names, n_users, n_businesses)


@dataclass(frozen=True)
class ProfileFeatures:
    """Encoded user and business profiles, with their feature names and row counts."""

    users: DataFrame
    businesses: DataFrame
    names: list[str]
    n_users: int
    n_businesses: int

    def narrowed_to(self, pairs: DataFrame, n_pairs: int) -> ProfileFeatures:
        """Prefilter large feature tables to the keys in ``pairs``, if those are broadcastable, to avoid a shuffle."""

        def prefilter(df: DataFrame, key: str, n_rows: int) -> tuple[DataFrame, int]:
            if is_broadcastable(df, n_rows) or not is_broadcastable(
                pairs.select(key), n_pairs
            ):
                return df, n_rows
            return df.join(broadcast(pairs.select(key)), key, "left_semi"), min(
                n_rows, n_pairs
            )

        users, n_users = prefilter(self.users, "user_id", self.n_users)
        businesses, n_businesses = prefilter(
            self.businesses, "business_id", self.n_businesses
        )
        return ProfileFeatures(users, businesses, self.names, n_users, n_businesses)

    def require_names(self, expected: Sequence[str]) -> None:
        """Raise ``ValueError`` if the feature names or their order differ from what the model expects."""
        if list(expected) != self.names:
            mismatch = sorted(set(expected) ^ set(self.names)) or "their order"
            raise ValueError(
                f"The model's features differ from the input's: {mismatch}."
            )

    def matrix(
        self,
        estimates: DataFrame,
        fill_values: Sequence[float] | None = None,
        n_rows: int = 0,
        by_business: bool = False,
    ) -> DataFrame:
        """Add ``FEATURE_COLUMNS`` and the assembled ``features`` vector to pairs that have a neighbour estimate.

        Rows with a missing profile are kept, with nulls in that profile's columns. Missing values are NaN in the
        vector, unless ``fill_values`` provides one value per profile feature, which then replaces any non-finite value.

        Passing ``n_rows``, the number of pairs, prepares the output for writing: partitions are balanced regardless of
        key skew, and row order depends only on the ids. ``by_business`` is a weaker guarantee: rows that are shuffled
        by business stay contiguous, so the repeated business features compress well on disk.
        """
        (df,) = self.matrix_slices(estimates, fill_values, n_rows, by_business)
        return df

    def matrix_slices(
        self,
        estimates: DataFrame,
        fill_values: Sequence[float] | None = None,
        n_rows: int = 0,
        by_business: bool = False,
        n_slices: int = 1,
    ) -> list[DataFrame]:
        """Split the partitions of ``matrix``, in order, into at most ``n_slices`` independently shuffled DataFrames."""
        defaults = (
            [math.nan] * (len(self.names) - 1) if fill_values is None else fill_values
        )
        user_defaults = _double_array_sql(defaults[: len(USER_FEATURES)])
        business_defaults = _double_array_sql(defaults[len(USER_FEATURES) :])
        is_valid = (
            "value IS NOT NULL"
            if fill_values is None
            else "abs(value) < double('Infinity')"
        )

        def with_subvector(
            profiles: DataFrame, values_sql: str, defaults_sql: str, output_col: str
        ) -> DataFrame:
            """Build the subvector once per profile, so each pair only needs a concatenation."""
            subvector_sql = f"zip_with({values_sql}, {defaults_sql}, (value, stand_in) -> if({is_valid}, value, stand_in))"
            return profiles.withColumn(output_col, expr(subvector_sql))

        # Scale the size estimate by row width, since many state flags make a row several times larger.
        width_factor = math.ceil(len(self.names) / len(FEATURE_COLUMNS))
        users = with_lookup_hint(
            with_subvector(self.users, _USER_VALUES_SQL, user_defaults, "_user"),
            self.n_users,
        )
        businesses = with_subvector(
            self.businesses, _BUSINESS_VALUES_SQL, business_defaults, "_business"
        )
        size_estimate = self.n_businesses * width_factor
        n_partitions = task_count(estimates.sparkSession, n_rows, ROWS_PER_TASK)
        if n_rows and not is_broadcastable(businesses, size_estimate):
            slices = _join_profiles_by_business(
                estimates, users, businesses, n_partitions, n_slices
            )
        else:
            use_merge_join = by_business and not is_broadcastable(
                businesses, size_estimate
            )
            businesses = (
                businesses.hint("merge")
                if use_merge_join
                else with_lookup_hint(businesses, size_estimate)
            )
            df = estimates.join(users, "user_id", "left").join(
                businesses, "business_id", "left"
            )
            slices = [
                (
                    df.repartition(n_partitions, *PAIR_KEY).sortWithinPartitions(
                        PAIR_KEY
                    )
                    if n_rows
                    else df
                )
            ]
        vector_sql = f"concat(coalesce(_user, {user_defaults}), coalesce(_business, {business_defaults}), array(cf_pred))"
        passthrough_cols = [
            column
            for column in estimates.columns
            if column not in ("branch", "cf_pred")
        ]
        return [
            df.select(
                *passthrough_cols, *FEATURE_COLUMNS, expr(vector_sql).alias("features")
            )
            for df in slices
        ]

    def stand_ins(self) -> list[float]:
        """Compute the fill value used to impute each profile feature.

        Each is a sentinel below the feature's range, so a single tree split separates missing profiles from the rest.
        ``STAR_AVERAGES`` use their mean instead, so that an unknown business is not treated as poorly rated.
        """
        values = self.users.selectExpr(
            f"posexplode({_USER_VALUES_SQL})", "0 AS start"
        ).union(
            self.businesses.selectExpr(
                f"posexplode({_BUSINESS_VALUES_SQL})", str(len(USER_FEATURES))
            )
        )
        minimum = F.min(finite_or_null("col"))
        index = expr("start + pos")
        is_average = index.isin([self.names.index(name) for name in STAR_AVERAGES])
        fill_value = when(
            is_average, snap_to_zero(avg(finite_or_null("col")))
        ).otherwise(minimum - F.abs(minimum) - 1)
        # Cast to float to drop the low-order bits of the mean, which depend on task completion order.
        summary = (
            values.groupBy(index)
            .agg(finite_or_null(fill_value.cast("float")))
            .toDF("place", "stand_in")
        )
        fill_values = dict(summary.dropna().collect())
        return [fill_values.get(index, -1.0) for index in range(len(self.names) - 1)]


def _join_profiles_by_business(
    pairs: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    n_partitions: int,
    n_slices: int,
) -> list[DataFrame]:
    """Join user and business profiles to ``pairs`` without shuffling the wide business features with every pair.

    Each business's rows stay contiguous, so its repeated features compress well on disk. Popular businesses are
    salted, with the profile replicated for each salt. The rows are materialized between the joins so that both shuffles
    are never on disk at once; the sort-merge join leaves them sorted by user, so that table compresses well too.
    ``n_partitions`` is rounded up to a multiple of ``n_slices``.
    """
    pairs = materialize(pairs.hint("merge").join(users, "user_id", "left"))
    salted_key = ["business_id", "_part"]
    salt_counts = pairs.groupBy("business_id").agg(
        expr(f"int(ceil(count(*) / {ROWS_PER_PART})) AS _parts")
    )
    skewed_keys = materialize_lookup(salt_counts.filter("_parts > 1"))
    n_salts_sql = "coalesce(_parts, 1)"
    salt_sql = f"int(pmod(xxhash64(user_id), {n_salts_sql}))"
    all_salts_sql = f"explode(sequence(0, {n_salts_sql} - 1))"
    salted = pairs.join(skewed_keys, "business_id", "left").withColumn(
        "_part", expr(salt_sql)
    )
    replicated = businesses.join(skewed_keys, "business_id", "left").withColumn(
        "_part", expr(all_salts_sql)
    )
    partitions_per_slice = math.ceil(n_partitions / n_slices)
    slice_id = expr(
        f"pmod(hash({', '.join(salted_key)}), {partitions_per_slice * n_slices}) div {partitions_per_slice}"
    )
    # Spark raises two shuffles directly under a join to the session's shuffle partition count. Renaming a join key
    # preserves the slice's lower partition count.
    salt_col = "_slice_part" if n_slices > 1 else "_part"

    def join_slice(index: int) -> DataFrame:
        sides = (
            side.filter(slice_id == index)
            .drop("_parts")
            .repartition(partitions_per_slice, *salted_key)
            for side in (salted, replicated)
        )
        df, profiles = (side.withColumnRenamed("_part", salt_col) for side in sides)
        df = df.join(profiles.hint("shuffle_hash"), ["business_id", salt_col], "left")
        return df.sortWithinPartitions("business_id", "user_id")

    return [join_slice(index) for index in range(n_slices)]


def _double_array_sql(values: Sequence[float]) -> str:
    """Build SQL for an array of doubles, run-length encoded to stay short even with thousands of state flags."""
    runs = (
        f"array_repeat(double('{value}'), {len(list(run))})"
        for value, run in groupby(map(str, values))
    )
    return f"concat({', '.join(runs)})"
