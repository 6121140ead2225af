"""Shared test fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from clickloom.operators.skew import MIN_HEAVY_ROWS
from clickloom.session import start_session
from tests import builders
from tests.recording import Recorder
from tests.support import settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Start a local session in a time zone with a fractional-hour UTC offset. Results must not depend on it."""
    resource_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "3g"}
    session = start_session(
        "local[*]", resource_conf | {"spark.sql.session.timeZone": "America/St_Johns"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of standard tables at a scale factor suitable for most tests."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    """Return the directory of standard tables large enough to evaluate frequencies and model quality."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    """Write small tables with nulls, duplicates, ties, edge-case text and a hot key covering a third of the rows."""
    return builders.write_tables(
        tmp_path_factory.mktemp("odd"), **builders.make_edge_case_tables()
    )


@pytest.fixture
def split_heavy_groups(spark: SparkSession) -> Iterator[None]:
    """Lower the row threshold so that even small groups count as skewed if they hold a large share of their table."""
    with settings(spark, {MIN_HEAVY_ROWS: "2"}):
        yield


@pytest.fixture
def recorder(tmp_path_factory: pytest.TempPathFactory) -> Recorder:
    """Return a recorder that captures the requests sent to a test's collector."""
    return Recorder(tmp_path_factory.mktemp("requests"))
