import os
from contextlib import contextmanager

import pytest

from staymart.plans.loads import initial_load
from staymart.session import build_session
from tests.support.odd_source import generate_edge_case_tables
from tests.support.source import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with daylight saving, which must not affect any result.

    Failed tasks are retried, as they would be on a cluster.
    """
    conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def uncompiled(settings):
    """Disable codegen, which dominates the runtime of tests that run many small queries."""
    with settings(
        {
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        }
    ):
        yield


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample extracts sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_dir):
    return os.path.join(data_dir, "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_warehouse(spark, odd_dir, tmp_path_factory):
    """Load a shared warehouse from the edge-case source. Tests must not modify it."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    initial_load(spark, odd_dir, warehouse_dir)
    return warehouse_dir


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")
