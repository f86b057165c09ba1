"""Fixtures for the shared Spark session and the test input and output folders."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from doseledger import Warehouse
from doseledger.session import session_builder
from tests import records

# Each Hypothesis example runs a Spark job, so use a few examples with many values each.
settings.register_profile(
    "spark", max_examples=6, deadline=None, database=None, derandomize=True
)
settings.load_profile("spark")

# Tests run many small jobs, for which the JVM's optimising compiler costs more than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield the shared Spark session. Its time zone is deliberately not UTC, since no result may depend on it."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.leafNodeDefaultParallelism", "2")
        .config("spark.sql.session.timeZone", "Australia/Sydney")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return records.write_tables(
        tmp_path_factory.mktemp("awkward"),
        *records.generate_edge_case_rows(),
        records.edge_case_lines()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return records.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path) -> Path:
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder
