"""Shared Spark session and data folder fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from courtlake.operators.skew import MIN_BLOCK_ROWS_SETTING
from courtlake.session import build_session
from courtlake.sources.store import TableStore
from courtlake.sources.tables import DataFolder
from tests.messy_season import generate_messy_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session that retries failed tasks, as a cluster would."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from UTC to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def larger_folder() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def folder_of(spark, tmp_path_factory):
    """Return a factory that builds a data folder from a table-to-rows mapping."""

    def make_folder(tables: dict) -> DataFolder:
        return DataFolder(
            spark, write_data_folder(tmp_path_factory.mktemp("data"), tables)
        )

    return make_folder


@pytest.fixture(scope="session")
def answer(spark, folder_of):
    """Return a helper that runs a query on a table-to-rows mapping and collects sorted tuples."""

    def run_query(query, tables: dict, where: str = "true") -> list[tuple]:
        rows = query(spark, folder_of(tables).path).filter(where).collect()
        return sorted(map(tuple, rows))

    return run_query


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_blocks(configure):
    """Lower the skew threshold so a key with a few hundred rows is too large for one task."""
    configure(MIN_BLOCK_ROWS_SETTING, "1")
