"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from macroloom import build_session
from tests.odd import write_edge_case_tables

# Disable partition coalescing and auto broadcast joins so small inputs exercise large-data paths.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    """A session in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        # Simulate a cluster without the package: workers cannot import from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables with a few hundred series."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables in which most rows have data quality issues."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Apply ``CLUSTER_SETTINGS`` to the shared session for one test."""
    for name, value in CLUSTER_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in CLUSTER_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def cluster_like_spark(spark: SparkSession) -> SparkSession:
    """A separate session with ``CLUSTER_SETTINGS`` always applied."""
    session = spark.newSession()
    for name, value in {
        **CLUSTER_SETTINGS,
        "spark.sql.shuffle.partitions": "3",
    }.items():
        session.conf.set(name, value)
    return session
