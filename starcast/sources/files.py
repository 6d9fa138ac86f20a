"""Utilities for Hadoop-compatible file systems. Only ``replace`` overwrites an existing file."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Default size limit for files that are read fully into memory, such as settings and models.
MAX_READ_BYTES = 256 << 20


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so it resolves to the same location on every node."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM; fetching each name over Py4J takes about a second per thousand entries.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the paths, sizes and modification times of all files under ``paths`` without reading their contents."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return listing.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, dst_path = locate(spark, target)
    if fs.exists(dst_path):
        raise FileExistsError(target)
    if not fs.rename(locate(spark, source)[1], dst_path):
        raise OSError(f"Could not move {source} to {target}.")


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Atomically replace ``target`` with ``source``, so readers see either the old or the new contents."""
    fs, dst_path = locate(spark, target)
    src_path = fs.makeQualified(locate(spark, source)[1])
    dst_path = fs.makeQualified(dst_path)
    if fs.getUri().getScheme() == "file":
        # Hadoop's overwriting rename is not atomic on the local file system.
        os.replace(src_path.toUri().getPath(), dst_path.toUri().getPath())
        return
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context_cls.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    ).rename(src_path, dst_path, options)


@contextmanager
def staging_folder(spark: SparkSession, beside: str) -> Iterator[str]:
    """Create a staging directory as a sibling of ``beside`` to keep renames cheap, and delete it on exit."""
    path = f"{beside}.{uuid.uuid4().hex}.staging"
    fs, hadoop_path = locate(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Nothing can be written beside {beside}.")
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def read_bytes(
    spark: SparkSession, path: str, max_bytes: int = MAX_READ_BYTES
) -> bytes:
    """Read a small file, such as settings or a model, into memory."""
    fs, hadoop_path = locate(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes.")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether a file of any size starts with ``prefix``."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(len(prefix))) == prefix
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str, max_bytes: int = MAX_READ_BYTES) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path, max_bytes))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.draft"
    fs, hadoop_path = locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write ``value`` to a new JSON file atomically."""
    write_bytes(spark, path, json.dumps(value, indent=1).encode())
