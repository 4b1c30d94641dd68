"""Shared pytest fixtures for the Spark session and input table directories."""

import os

import pytest

from tests.support.awkward import write_edge_case_tables
from tests.support.planted import write_synthetic_signal_tables
from tests.support.tables import write_tables
from wardlake.session import build_session
from wardlake.sources.store import ObjectStore
from wardlake.sources.tables import Output


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Retry failed tasks to match cluster behavior.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            # Limit JIT optimization, which costs more time than it saves on tables this small.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    return write_synthetic_signal_tables(tmp_path_factory.mktemp("planted"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def tables_dir(request):
    """Parametrize a test over the sample tables and the small edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(tmp_path):
    (tmp_path / "store").mkdir()
    return ObjectStore.at(str(tmp_path / "store"))


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))
