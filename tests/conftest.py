import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.awkward_tables import write_edge_case_tables
from tests.support.tables import write_tables
from turnout.queries.inputs import RUN_DATE_SETTING
from turnout.queries.registry import JOBS
from turnout.session import local_session

# The date the sample tables were generated.
SAMPLE_DATE = "2025-12-15"


@pytest.fixture(scope="session")
def spark():
    """Create a small local Spark session that rejects implicit cross joins."""
    conf = {"spark.sql.shuffle.partitions": "3", "spark.sql.crossJoin.enabled": "false"}
    session = local_session(8, conf)
    session.conf.set(RUN_DATE_SETTING, SAMPLE_DATE)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Map dataset names to input directories: two samples, edge-case tables and empty tables."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return {
        "small": f"{data_dir}/sf0.001",
        "sample": f"{data_dir}/sf0.01",
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def started_jobs(request, spark, folders):
    """Run the jobs for a module's selected tests concurrently, since each mostly waits on Spark."""

    def run_job(job, tables):
        return JOBS[job](spark, folders[tables]).toArrow()

    job_keys = dict.fromkeys(
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {key: pool.submit(run_job, *key) for key in job_keys}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_jobs, job, tables):
    """Return the Arrow result of the registered ``job`` on the dataset named by ``tables``."""
    return started_jobs[job, tables].result()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
