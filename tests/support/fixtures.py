"""Fixtures for Spark sessions and source data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from blotter.operators.sizing import ROWS_PER_TASK_SETTING
from blotter.session import build_session
from tests.support.odd_rows import make_edge_case_tables
from tests.support.tables import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # On tables this small, the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
        ),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """Return a session that forces large-table code paths on small data and uses a different time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_TASK_SETTING, "25")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def town() -> str:
    """Return the sf0.01 sample directory: about 14,000 incidents across 240 block groups."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def city() -> str:
    """Return the sf0.1 sample directory: ten times the size of `town`."""
    return sample_dir("sf0.1")


@pytest.fixture
def source_dir(request) -> str:
    """Resolve the source directory fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_sources(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("odd"), files=3, **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_sources(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))
