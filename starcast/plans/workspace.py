"""Input access and output storage for a job run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial
from os import PathLike
from typing import Protocol, TypeVar

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import cleaning
from starcast.operators.ids import distinct_ids
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import NeighborModel
from starcast.operators.similarity import MIN_COMMON_RATERS
from starcast.operators.voting import CONSERVATIVE_RULE, VoteRule
from starcast.runtime import (
    run_in_parallel,
    materialize,
    once,
    scratch_folder,
    materialize_lookup,
)
from starcast.sources import parsing, versions
from starcast.sources.inputs import Inputs
from starcast.sources.tables import Table

# A job's inputs: a data directory, or an ``Inputs`` instance for custom file names or locations.
DataSource = str | PathLike | Inputs

MAIN_INPUTS = ("ratings", "score_requests", "user_profiles", "business_profiles")


class Saveable(Protocol):
    """A fitted encoder or model."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder or model to a new directory."""


Fitted = TypeVar("Fitted", bound=Saveable)


class Workspace:
    """The inputs and working directory of a single run.

    Runs with the same ``work_dir`` share tables, models and streaming offsets. A run without a
    ``work_dir`` gets a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: DataSource,
        work_dir: str | None = None,
        model_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.inputs = data if isinstance(data, Inputs) else Inputs(spark, str(data))
        self.folder = str(work_dir or scratch_folder(spark)).rstrip("/")
        self._lasting = bool(work_dir)
        self._model_dir = model_dir or (work_dir and self.path("model"))
        self._neighbors = once(self._load_or_fit_neighbors)
        self._ids_in_use = {
            key: once(partial(self._find_ids_in_use, key)) for key in cleaning.PAIR_KEY
        }

    @cached_property
    def model_folder(self) -> str:
        """The directory the rating model is published to: ``model_dir`` if set, otherwise ``<work_dir>/model``.

        If neither is set, jobs in the same Spark application share the model trained on the same
        unchanged inputs, so they all predict the same rating for a given pair.
        """
        if self._model_dir:
            return str(self._model_dir).rstrip("/")
        return scratch_folder(
            self.spark, f"model-{self.inputs.fingerprint(*MAIN_INPUTS)}"
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str, keys: Sequence[str] = ()) -> Table:
        """Return the named table in the working directory."""
        return Table(self.spark, self.path(name), keys)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table and return the written rows."""
        return self.table(name).replace(df)

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for an input's rejected rows."""
        return self.table(f"quarantine/{name}")

    def set_aside(self, name: str, checked_df: DataFrame) -> None:
        """Overwrite the input's quarantine table with the rows whose ``status`` marks them as rejected."""
        self.quarantine(name).replace(parsing.rejected(checked_df))

    def set_invalid_rows_aside(self, *names: str) -> None:
        """Quarantine the invalid rows of the named inputs."""
        run_in_parallel(
            self.spark,
            *(lambda name=name: self._set_input_aside(name) for name in names),
        )

    def _set_input_aside(self, name: str) -> None:
        if name == "ratings":
            self.set_aside(name, cleaning.check_ratings(self.inputs.csv_rows(name)))
        elif name == "score_requests":
            self.set_aside(name, cleaning.check_requests(self.inputs.csv_rows(name)))
        elif name == "rating_events":
            self.set_aside(name, cleaning.check_events(self.inputs.table(name)))
        elif not self.inputs.is_table(name):
            self.set_aside(name, self.inputs.parsed_profiles(name))

    def publish(self, name: str, artifact: Fitted, **metadata: str) -> Fitted:
        """Save a fitted encoder or model as the next version under ``name`` and return it."""
        with versions.publish(self.spark, self.path(name), **metadata) as path:
            artifact.save(self.spark, path)
        return artifact

    def is_published(self, name: str, **metadata: str) -> bool:
        """Return whether ``name`` has been published and its latest version matches ``metadata``."""
        return versions.is_published(self.spark, self.path(name), **metadata)

    def published(self, name: str) -> str:
        """Return the path of the latest version published under ``name``."""
        return versions.get_current_version(self.spark, self.path(name)).path

    def valid_ratings(self) -> DataFrame:
        """Return valid ratings without deduplicating them, which avoids a shuffle when only the IDs are needed."""
        return cleaning.valid_ratings(self.inputs.csv_rows("ratings"))

    def ratings(self) -> DataFrame:
        """Return the cleaned ratings, deduplicated by user and business."""
        return cleaning.clean_ratings(self.inputs.csv_rows("ratings"))

    def ratings_by_user(self) -> DataFrame:
        """Return the IDs and stars of the cleaned ratings, partitioned for building a ``RatingMatrix``."""
        return cleaning.clean_ratings_by_user(self.inputs.csv_rows("ratings"))

    @property
    def neighbors(self) -> NeighborModel:
        """The neighbor model for the cleaned ratings, fitted lazily on first use.

        Fitting is the most expensive step of most jobs, so the model is cached in ``work_dir`` until ratings change.
        """
        return self._neighbors()

    def estimate(
        self, pairs: DataFrame, rule: VoteRule = CONSERVATIVE_RULE
    ) -> DataFrame:
        """Return neighbor estimates for a batch, fitting only its businesses unless a full model can be reused."""
        return self.neighbors_for(pairs, rule).estimate(pairs, rule)

    def neighbors_for(
        self, pairs: DataFrame, rule: VoteRule = CONSERVATIVE_RULE
    ) -> NeighborModel:
        """Return a neighbor model that can score ``pairs`` under ``rule``."""
        if rule.min_common >= MIN_COMMON_RATERS and self._has_current_neighbors():
            return self.neighbors
        return NeighborModel.fit(self.ratings_by_user(), rule.min_common, around=pairs)

    def _load_or_fit_neighbors(self) -> NeighborModel:
        if not self._lasting:
            return NeighborModel.of(
                RatingMatrix.of(self.ratings_by_user(), keep_copy=False)
            )
        if not self._has_current_neighbors():
            self.publish(
                "neighbors",
                NeighborModel.fit(self.ratings_by_user()),
                ratings=self._ratings_state,
            )
        return NeighborModel.load(self.spark, self.published("neighbors"))

    def _has_current_neighbors(self) -> bool:
        return self._lasting and self.is_published(
            "neighbors", ratings=self._ratings_state
        )

    @cached_property
    def _ratings_state(self) -> str:
        return self.inputs.fingerprint("ratings")

    def requests(self) -> DataFrame:
        """Return the pairs to score, with ``line_no`` and, where available, ``true_stars``."""
        return cleaning.clean_requests(self.inputs.csv_rows("score_requests"))

    def unlabelled_requests(self) -> DataFrame:
        """Return all pairs to score, dropping ``true_stars`` to prevent label leakage."""
        return self.requests().drop("true_stars")

    def events(self) -> DataFrame:
        """Return the valid rating events, including redelivered duplicates."""
        return cleaning.valid_events(self.inputs.table("rating_events"))

    def profiles(self, kind: str) -> DataFrame:
        """Return all ``user`` or ``business`` profiles."""
        return self.inputs.profiles(f"{kind}_profiles")

    def profiles_in_use(self, kind: str, *columns: str) -> DataFrame:
        """Return the profiles referenced by a rating or request. Encoders are fitted on these.

        If ``columns`` is given, only those and the ID are selected. Businesses are materialized because their encoder
        reads them repeatedly. Users, with their long friend lists, are fitted in one pass and stored only once encoded.
        """
        key, profiles = f"{kind}_id", self.profiles(kind)
        selected_df = profiles.select(key, *columns) if columns else profiles
        referenced_df = selected_df.join(self._ids_in_use[key](), key, "left_semi")
        return materialize(referenced_df) if kind == "business" else referenced_df

    def _find_ids_in_use(self, key: str) -> DataFrame:
        return materialize_lookup(
            distinct_ids(key, self.valid_ratings(), self.requests())
        )
