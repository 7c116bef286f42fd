"""Shared fixtures: the Spark session and the datasets that jobs are tested against."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from rentmill.session import build_session
from tests.support import awkward
from tests.support.tables import DataFolder, session_settings

# Thresholds low enough that a few hundred rows exercise every hot-key and large-group code path.
TINY_LIMITS = {
    "spark.rentmill.broadcast_bytes": "0",
    "spark.rentmill.group_rows": "40",
    "spark.rentmill.chunk_width": "7",
    "spark.rentmill.cell_points": "1",
}

# In this time zone, daylight saving time starts partway through the test data.
NON_UTC_CONF = {"spark.sql.session.timeZone": "America/Los_Angeles"}


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="check jobs on this folder of TEST_DATA_DIR, or on the made-up set 'awkward'",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data", None) or [
            "sf0.01",
            "awkward",
        ]
        metafunc.parametrize("data", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.log.level": "OFF",
    }
    # Thousands of tiny queries run faster without the JVM's optimizing JIT compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
    os.environ.setdefault("SPARK_SUBMIT_OPTS", jvm_options)
    with build_session("rentmill tests", "local[8]", conf) as session:
        yield session


@pytest.fixture(scope="session")
def given():
    """Return a function that opens a shared test dataset by name."""
    root = os.environ.get("TEST_DATA_DIR")
    folders = {}
    if not root:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return lambda name: folders.setdefault(name, DataFolder(f"{root}/{name}"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return DataFolder.create(
        tmp_path_factory.mktemp("awkward"), **awkward.make_tables()
    )


@pytest.fixture
def tiny_limits(spark):
    with session_settings(spark, TINY_LIMITS):
        yield


@pytest.fixture
def data(request, spark, given, awkward_data):
    """Yield a shared dataset with default settings, or the edge-case dataset.

    The edge-case dataset runs with low thresholds and a non-UTC time zone.
    """
    if request.param == "awkward":
        with session_settings(spark, TINY_LIMITS | NON_UTC_CONF):
            yield awkward_data
    else:
        yield given(request.param)


@pytest.fixture(scope="session")
def side_by_side():
    """Run a test's selected ``name`` cases concurrently, since a single case leaves cores idle."""
    futures = {}

    def get_result(request, run_case, *args):
        key = request.function, args
        if key not in futures:
            test_items = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            names = {item.callspec.params["name"] for item in test_items}
            with ThreadPoolExecutor(6) as pool:
                futures[key] = {
                    name: pool.submit(run_case, name, *args) for name in names
                }
        return futures[key][request.node.callspec.params["name"]].result()

    return get_result


@pytest.fixture
def make(tmp_path_factory):
    """Return a factory that writes lists of rows to a new data folder."""
    return lambda **tables: DataFolder.create(
        tmp_path_factory.mktemp("input"), **tables
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
