"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starcast.session import local_session
from tests import folders


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(cores=4, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark: SparkSession) -> Iterator[SparkSession]:
    """Configure the session to simulate large inputs: no auto-broadcast, no partition coalescing, small file splits."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "4096",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield spark
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def small() -> str:
    """Dataset with 2,000 ratings."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium() -> str:
    """Dataset with 20,000 ratings and enough labelled requests to measure accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy(small: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The small dataset with ``folders.EDGE_CASE_ROWS`` appended."""
    return folders.write_tables(
        tmp_path_factory.mktemp("messy"), base=small, **folders.EDGE_CASE_ROWS
    )


@pytest.fixture(scope="session")
def unrated(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Dataset with two score requests and all other tables empty."""
    requests = [(1, "ann", "cafe", "4.0"), (2, "bob", "cafe", None)]
    return folders.write_tables(
        tmp_path_factory.mktemp("unrated"), score_requests=requests
    )
