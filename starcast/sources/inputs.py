"""Readers for job inputs stored as CSV, JSON Lines or Parquet."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starcast.runtime import once
from starcast.sources import files, parsing, schemas
from starcast.sources.text import read_lines

TABLE_SUFFIX = ".parquet"

# The table schema and text file extension of each input.
SCHEMAS = {
    "ratings": schemas.RATING_ROWS,
    "score_requests": schemas.RATING_ROWS,
    "user_profiles": schemas.USER_PROFILES,
    "business_profiles": schemas.BUSINESS_PROFILES,
    "rating_events": schemas.RATING_EVENTS,
    "rating_lines": schemas.UPLOADED_LINES,
    "user_lines": schemas.EXPORTED_LINES,
    "business_lines": schemas.EXPORTED_LINES,
    "model_trees": schemas.MODEL_TREES,
}
TEXT_SUFFIXES = {
    "ratings": ".csv",
    "score_requests": ".csv",
    "user_profiles": ".json",
    "business_profiles": ".json",
    "rating_lines": ".csv",
    "user_lines": ".json",
    "business_lines": ".json",
    "model_trees": ".jsonl",
}
CSV_ROWS = ("ratings", "score_requests")


class Inputs:
    """Locates and reads the inputs in a data directory.

    Each input is read from ``<name>.parquet`` if it exists and from text otherwise; either may be a file or a
    directory. ``paths`` overrides individual input locations, for example ``score_requests="today.csv"``.
    ``json_keys`` maps profile field names to their JSON keys in the exports, where the two differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        json_keys: Mapping[str, str] | None = None,
        **paths: str | PathLike,
    ) -> None:
        unknown_inputs = sorted(set(paths) - set(SCHEMAS))
        if unknown_inputs:
            raise ValueError(
                f"Unknown inputs {unknown_inputs}; expected some of {sorted(SCHEMAS)}."
            )
        self.spark = spark
        self._folder = folder
        self._paths = {name: str(path).rstrip("/") for name, path in paths.items()}
        self._json_keys = dict(json_keys or {})
        self._text = {
            name: once(partial(self._read_text, name)) for name in TEXT_SUFFIXES
        }

    def path(self, name: str) -> str:
        """Resolve the path of the named input."""
        if name not in self._paths:
            suffixes = (TABLE_SUFFIX, TEXT_SUFFIXES.get(name, TABLE_SUFFIX))
            candidates = (
                f"{self._folder}/{name}{suffix}" for suffix in suffixes if self._folder
            )
            resolved_path = next(
                (path for path in candidates if files.exists(self.spark, path)), None
            )
            if resolved_path is None:
                raise FileNotFoundError(
                    f"There is no input {name} in the data folder {self._folder}."
                )
            self._paths[name] = resolved_path
        return self._paths[name]

    def is_table(self, name: str) -> bool:
        """Return whether the input is stored as Parquet rather than text."""
        return self.path(name).endswith(TABLE_SUFFIX)

    def table(self, name: str) -> DataFrame:
        """Read a Parquet input with its explicit schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def lines(self, name: str) -> DataFrame:
        """Read an upload or export as raw lines with line numbers."""
        return (
            self.table(name)
            if self.is_table(name)
            else self._text[name]().select(SCHEMAS[name].names)
        )

    def csv_rows(self, name: str) -> DataFrame:
        """Ratings or requests as ``(line_no, user_id, business_id, stars)``, the fields still text."""
        return (
            self.table(name)
            if self.is_table(name)
            else self._text[name]().select(SCHEMAS[name].names)
        )

    def profiles(self, name: str) -> DataFrame:
        """Read user or business profiles, one per ID. JSON Lines input is deduplicated to each ID's last valid line."""
        if self.is_table(name):
            return self.table(name)
        return parsing.get_latest_profiles(
            self.parsed_profiles(name), SCHEMAS[name]
        ).drop("line_no")

    def parsed_profiles(self, name: str) -> DataFrame:
        """Return every line of a JSON Lines profile file with its status. Only rejected lines keep ``raw_line``."""
        return self._text[name]().drop("file_name")

    def parse_as(self, name: str, lines: DataFrame) -> DataFrame:
        """Parse JSON lines, such as those from a later export, using the named profile input's schema."""
        return parsing.parse_profile_lines(lines, SCHEMAS[name], self._json_keys)

    def model_trees(self) -> DataFrame:
        """Read an external model, one tree per row. Fail on malformed lines, since a partial model is unusable."""
        if self.is_table("model_trees"):
            return self.table("model_trees")
        return self.spark.read.json(
            self.path("model_trees"), SCHEMAS["model_trees"], mode="FAILFAST"
        )

    def fingerprint(self, *names: str) -> str:
        """Return a hash of the named inputs' file metadata for change detection."""
        return files.fingerprint(self.spark, *map(self.path, names))

    def check_schema(self, name: str) -> None:
        """Raise ``ValueError`` if a Parquet input has a missing column or a type mismatch."""
        if self.is_table(name):
            mismatches = schemas.find_schema_mismatches(
                self.spark.read.parquet(self.path(name)).schema, SCHEMAS[name]
            )
            if mismatches:
                raise ValueError(f"{self.path(name)}: {'; '.join(mismatches)}.")

    def _read_text(self, name: str) -> DataFrame:
        """Read a text input, parsing it if it holds ratings, requests or profiles. Called once per input per run."""

        def parse_profiles(lines: DataFrame) -> DataFrame:
            rejected_raw_line = when(col("status") != parsing.OK, col("raw_line"))
            return self.parse_as(name, lines).withColumn("raw_line", rejected_raw_line)

        parser = parse_profiles if name.endswith("_profiles") else None
        return read_lines(
            self.spark,
            self.path(name),
            convert=parsing.csv_fields if name in CSV_ROWS else parser,
        )
