"""Shared fixtures: a local SparkSession and the test data directories."""

import os
import threading

import pytest

from tallymill.session import build_session, session_settings
from tallymill.sources.schemas import TABLES
from tallymill.storage.catalog import Namespace
from tests.awkward_tables import write_edge_case_tables
from tests.support import NO_BROADCAST_CONF, write_table

FAILURE_INTERVAL_SECONDS = 0.7


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tallymill tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def namespace(spark):
    scratch = Namespace.scratch(spark, "test")
    yield scratch
    scratch.drop()


@pytest.fixture
def nothing_broadcast(spark):
    """Disable automatic broadcast joins to exercise the plans a cluster would run on large tables."""
    with session_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def vanishing_shuffles(spark, nothing_broadcast):
    """Simulate executor loss by periodically dropping all shuffle outputs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        interval = FAILURE_INTERVAL_SECONDS
        while not stop_event.wait(interval):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval *= 1.05

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    more_tasks_than_cores = {
        "spark.sql.shuffle.partitions": str(3 * spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, more_tasks_than_cores):
        fault_injector.start()
        yield
        stop_event.set()
        fault_injector.join()
