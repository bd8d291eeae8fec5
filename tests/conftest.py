import os
from pathlib import Path

import pytest

from tests.support import CLUSTER_PLAN_SETTINGS, write_tables
from tests.tables import EDGE_CASE_TABLES, write_skewed_tables
from tillworks.session import build_session, session_settings
from tillworks.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def spark(tmp_path_factory):
    """Return the active Spark session, or create one if an earlier module stopped it."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On tables this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.getbasetemp() / "warehouse"),
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
    }
    # Setting maxFailures to 2 in the master URL enables task retries, as on a cluster.
    session = build_session("tillworks tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_plans(spark):
    with session_settings(spark, CLUSTER_PLAN_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture(scope="session")
def skewed_dir(sample_dir, tmp_path_factory) -> str:
    return write_skewed_tables(sample_dir, tmp_path_factory.mktemp("skewed"))


@pytest.fixture
def tables(spark, tmp_path):
    """Return a factory that writes the given rows as input tables and returns their directory."""
    return lambda **rows_by_table: write_tables(tmp_path / "tables", rows_by_table)
