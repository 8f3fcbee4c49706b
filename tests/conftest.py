"""Shared Spark session and dataset fixtures."""

import os
import uuid
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_dataset
from tests.helpers import LARGE_SCALE_CONF, settings, write_tables
from tierline.session import session_builder
from tierline.sources.warehouse import Warehouse

# The tests run many short queries, for which the JVM's C1 JIT compiler works best.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with daylight saving, which must not affect any result."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_book():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_book():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=f"test_{uuid.uuid4().hex}_"
    )


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["as_is", "as_if_huge"])
def either_size(request):
    """Run a test with both the small-table and the large-table query plans."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
