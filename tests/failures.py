"""Fault injection helpers for testing job recovery."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath
from unittest.mock import patch

from starcast.sources import files


class Interrupted(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_after_writing(table: str) -> Iterator[None]:
    """Raise ``Interrupted`` as soon as a new version of the named table is committed."""
    write_json = files.write_json

    def write_and_interrupt(spark, path, value):
        write_json(spark, path, value)
        if PurePosixPath(path).parents[1].name == table:
            raise Interrupted

    with patch.object(files, "write_json", write_and_interrupt):
        yield
