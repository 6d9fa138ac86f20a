"""Versioned outputs with atomic commits.

Tables, models and exports are stored as folders of numbered versions. A version is committed by its manifest,
which is written last. An interrupted job therefore leaves the previous version current, readers never see
partial output, and nothing has to be deleted. Each folder must have only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from starcast.sources import files

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"
VERSION_NAME_PATTERN = re.compile(r"v[0-9]{8}")

_last_version_cache: dict[str, int] = {}


@dataclass(frozen=True)
class Version:
    """The path and manifest metadata of a committed version."""

    path: str
    manifest: dict[str, Any]

    @property
    def number(self) -> int:
        """The version number, starting at 1."""
        return int(self.path.rpartition("/v")[2])


def _version_path(folder: str, number: int) -> str:
    return f"{folder}/v{number:08d}"


def _last_version_number(spark: SparkSession, folder: str) -> int:
    """Return the highest existing version number, or 0. A folder is listed once; later calls probe the next numbers."""
    number = _last_version_cache.get(folder, 0)
    if not number or not files.exists(spark, _version_path(folder, number)):
        names = filter(VERSION_NAME_PATTERN.fullmatch, files.list_names(spark, folder))
        number = max((int(name[1:]) for name in names), default=0)
    while files.exists(spark, _version_path(folder, number + 1)):
        number += 1
    _last_version_cache[folder] = number
    return number


def iter_versions_desc(
    spark: SparkSession, folder: str, before: int | None = None
) -> Iterator[Version]:
    """Yield versions newest first, optionally only those numbered below ``before``. Uncommitted ones are skipped."""
    for number in range(
        _last_version_number(spark, folder) if before is None else before - 1, 0, -1
    ):
        manifest_path = f"{_version_path(folder, number)}/{MANIFEST}"
        if files.exists(spark, manifest_path):
            yield Version(
                _version_path(folder, number), files.read_json(spark, manifest_path)
            )


def is_published(spark: SparkSession, folder: str, **metadata: Any) -> bool:
    """Return whether the folder has a current version whose manifest matches ``metadata``."""
    version = next(iter_versions_desc(spark, folder), None)
    return version is not None and all(
        version.manifest.get(key) == value for key, value in metadata.items()
    )


def get_current_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest committed version."""
    version = next(iter_versions_desc(spark, folder), None)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}.")
    return version


@contextmanager
def publish(spark: SparkSession, folder: str, **manifest: Any) -> Iterator[str]:
    """Yield the output path for the next version, and commit it if the block exits without an error."""
    path = _version_path(folder, _last_version_number(spark, folder) + 1)
    yield path
    files.write_json(spark, f"{path}/{MANIFEST}", manifest)
    log.info("Published %s", path)
