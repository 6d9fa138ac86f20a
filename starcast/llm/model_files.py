"""Model persistence, so that later batches of a corpus are scored by the same fitted model.

A model folder contains numbered versions, and the latest complete one is loaded. Arrays are stored in NumPy format
and all other fields as JSON. Nothing is pickled, so loading a model cannot execute arbitrary code.
"""

from __future__ import annotations

import io
from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from starcast.sources import files, versions

ARRAYS_FILE = "arrays.npz"


def save_fields(
    spark: SparkSession, folder: str, kind: str, model: Any, **extra_fields: Any
) -> None:
    """Publish the fields of the dataclass ``model``, plus ``extra_fields``, as a new version in ``folder``."""
    fields = asdict(model) | extra_fields
    arrays = {
        name: value for name, value in fields.items() if isinstance(value, np.ndarray)
    }
    json_fields = {name: value for name, value in fields.items() if name not in arrays}
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    with versions.publish(
        spark, folder, kind=kind, fields=json_fields, n_bytes=len(buffer.getvalue())
    ) as path:
        files.write_bytes(spark, f"{path}/{ARRAYS_FILE}", buffer.getvalue())


def load_fields(spark: SparkSession, folder: str, kind: str) -> dict[str, Any]:
    """Load the fields of the latest version. Tuples are returned as lists and nested dataclasses as dictionaries.

    Raises ``FileNotFoundError`` if the folder has no complete version, and ``ValueError`` if ``kind`` does not match.
    """
    version = versions.get_current_version(spark, folder)
    if version.manifest.get("kind") != kind:
        raise ValueError(f"{version.path} is not a {kind}.")
    content = files.read_bytes(
        spark, f"{version.path}/{ARRAYS_FILE}", max_bytes=version.manifest["n_bytes"]
    )
    with np.load(io.BytesIO(content), allow_pickle=False) as arrays:
        return version.manifest["fields"] | dict(arrays)
