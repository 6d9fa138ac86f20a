"""Versioned Parquet tables with atomic overwrite, append and upsert."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from starcast.runtime import literal_table
from starcast.sources import versions
from starcast.sources.versions import Version

# Compaction threshold. Upserts write only deltas until a read would have to merge this many versions. Appends use
# tiered compaction, merging this many layers of one tier into one, so a million appends leave under 80 layers.
MAX_LAYERS = 16


@dataclass(frozen=True)
class Table:
    """A merge-on-read table: a full snapshot plus later deltas, each stored as a version in the same directory.

    With ``keys``, which only writers need to set, a newer row replaces the older row with the same key. A
    ``batch_id`` makes a write idempotent: if a stream replays its last micro-batch, it is not written twice.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return versions.is_published(self.spark, self.path)

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the latest version was written by this micro-batch."""
        return batch_id is not None and versions.is_published(
            self.spark, self.path, batch_id=batch_id
        )

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes don't affect the returned DataFrame."""
        layers = self._layers()
        if not layers:
            raise FileNotFoundError(f"There is no table in {self.path}.")
        keys = layers[-1].manifest["keys"]
        return (
            _merge_changes(keys, *map(self._scan, layers))
            if keys
            else self._scan(*layers)
        )

    def rows_for(self, keyed: DataFrame) -> DataFrame:
        """Return the rows whose keys appear in ``keyed``. For a small key set, the table is scanned, not shuffled."""
        return self.read().join(keyed, list(self.keys), "left_semi")

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return (
            self.read()
            if self.has_batch(batch_id)
            else self._write(rows, whole=True, batch_id=batch_id)
        )

    def read_or_create(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first creating it from ``build`` if it doesn't exist."""
        return self.read() if self.exists() else self.replace(build())

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist."""
        return self.read() if self.exists() else literal_table(self.spark, [], schema)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``rows`` to a table without keys and return the written rows."""
        if self.has_batch(batch_id):
            return self._scan(versions.get_current_version(self.spark, self.path))
        self._merge_appends()
        return self._write(rows, whole=False, batch_id=batch_id)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``rows``, which must have unique keys. Only the delta is written unless compaction is due."""
        if self.has_batch(batch_id):
            return
        if len(self._layers()) < MAX_LAYERS:
            self._write(rows, whole=False, batch_id=batch_id)
        else:
            self._write(
                _merge_changes(self.keys, self.read(), rows),
                whole=True,
                batch_id=batch_id,
            )

    def _merge_appends(self) -> None:
        while True:
            layers = list(islice(self._newest_layers(), MAX_LAYERS))
            tiers = {layer.manifest.get("tier", 0) for layer in layers}
            if (
                len(layers) < MAX_LAYERS
                or len(tiers) > 1
                or layers[-1].manifest["whole"]
            ):
                return
            compaction_info = {
                "tier": tiers.pop() + 1,
                "since": _oldest_version_number(layers[-1]),
            }
            self._write(
                self._scan(*layers),
                whole=False,
                batch_id=layers[0].manifest["batch_id"],
                **compaction_info,
            )

    def _write(
        self,
        rows: DataFrame,
        whole: bool,
        batch_id: int | None = None,
        **compaction_info: int,
    ) -> DataFrame:
        manifest = {
            "whole": whole,
            "keys": list(self.keys),
            "batch_id": batch_id,
            "schema": rows.schema.jsonValue(),
        }
        manifest |= compaction_info
        with versions.publish(self.spark, self.path, **manifest) as path:
            rows.write.parquet(path)
        return self._scan(Version(path, manifest))

    def _layers(self) -> list[Version]:
        """Return the latest full snapshot and its subsequent deltas, oldest first."""
        return list(self._newest_layers())[::-1]

    def _newest_layers(self) -> Iterator[Version]:
        """Yield layers newest first. Versions superseded by a compacted layer are skipped without being read."""
        before_version = None
        while layer := next(
            versions.iter_versions_desc(self.spark, self.path, before_version), None
        ):
            yield layer
            before_version = (
                0 if layer.manifest["whole"] else _oldest_version_number(layer)
            )

    def _scan(self, *layers: Version) -> DataFrame:
        schema = StructType.fromJson(layers[0].manifest["schema"])
        return self.spark.read.schema(schema).parquet(*(layer.path for layer in layers))


def _oldest_version_number(layer: Version) -> int:
    """Return the oldest version number covered by a layer."""
    return layer.manifest.get("since", layer.number)


def _merge_changes(
    keys: Sequence[str], base: DataFrame, *deltas: DataFrame
) -> DataFrame:
    """Upsert ``deltas``, given oldest first, into ``base``. Small deltas don't require shuffling the base."""
    if not deltas:
        return base
    latest_df = deltas[0]
    if len(deltas) > 1:
        indexed_deltas = [
            delta.withColumn("_layer", lit(index)) for index, delta in enumerate(deltas)
        ]
        recency_rank = row_number().over(
            Window.partitionBy(*keys).orderBy(desc("_layer"))
        )
        latest_df = (
            reduce(DataFrame.unionByName, indexed_deltas)
            .withColumn("_age", recency_rank)
            .filter("_age = 1")
        )
    unchanged_df = base.join(latest_df, list(keys), "left_anti")
    return unchanged_df.select(base.columns).union(latest_df.select(base.columns))
