import os

import pytest
from pyspark.sql import DataFrameWriter

from reelbook.session import build_session
from tests.comparison import CROSS_JOINS, PYTHON_NODES, get_physical_plan
from tests.tables import generate_edge_case_rows, write_tables

# The tests run many plans on small data, so compilation and memory allocation dominate run time.
TEST_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn512m -XX:MetaspaceSize=512m "
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.ui.showConsoleProgress": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--awkward-seed", type=int, default=1, help="draws other awkward tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch"))
    }
    session = build_session("local[*]", TEST_CONFIG | checkpoint_config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def slow_nodes() -> tuple[str, ...]:
    return CROSS_JOINS + PYTHON_NODES


@pytest.fixture(autouse=True)
def written_plans(monkeypatch, slow_nodes) -> list[str]:
    """Record the physical plan of each written or staged DataFrame, failing on any slow node."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df) -> None:
        plans.append(plan := get_physical_plan(df))
        assert not [node for node in slow_nodes if node in plan], plan
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan)
    return plans


@pytest.fixture
def configure(spark):
    """Override session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(request) -> dict[str, list[dict]]:
    return generate_edge_case_rows(request.config.getoption("--awkward-seed"))


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)
