import os
from pathlib import Path

import pytest

from rxshelf.session import build_session
from rxshelf.sources.dataset import Dataset
from rxshelf.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import LOW_THRESHOLD_CONF, settings, write_tables

# Reduce per-job overhead, since the suite runs thousands of tiny Spark jobs.
FAST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "50",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            **FAST_SPARK_CONF,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def strained(spark):
    """Run the test with LOW_THRESHOLD_CONF applied."""
    with settings(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["plain", "strained"])
def either_way(request, spark):
    """Run the test both with and without LOW_THRESHOLD_CONF."""
    with settings(spark, LOW_THRESHOLD_CONF if request.param == "strained" else {}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def given(spark, tmp_path_factory):
    """Return a factory that builds a Dataset from rows per table. Omitted tables are empty."""
    return lambda **tables: Dataset(
        spark, write_tables(tmp_path_factory.mktemp("given"), **tables)
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))
