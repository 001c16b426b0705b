from collections.abc import Iterator

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from feedlens.session import SESSION_SETTINGS
from tests import odd_rows
from tests.support import get_sample_dir, write_tables

# The tests run many small queries, too short to amortize the cost of the JVM's optimizing compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

settings.register_profile("repeatable", derandomize=True, deadline=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("feedlens-tests")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        # The UTC+05:45 offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample tables with edge-case rows added and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), odd_rows.TABLES, get_sample_dir("sf0.001")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write tables that are empty except for the one center a stored clustering requires."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), {"geo_centers": [(7, 1.0, 2.0)]}
    )
