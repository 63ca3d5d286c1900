import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from mostrador.plans.warehouse import Warehouse
from mostrador.session import build_session
from tests import made_up
from tests.settings import LOCAL_SETTINGS


@pytest.fixture(scope="session")
def spark():
    # Thousands of small jobs produce a lot of generated code and short-lived objects.
    jvm_options = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn700m"
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": jvm_options,
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[*,2]", LOCAL_SETTINGS | settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """Return a session with auto-broadcast joins and partition coalescing disabled, to mimic large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    """Return dataset paths by name: two provided datasets, one of edge cases, and an empty one."""
    return {
        "given": str(data_root / "sf0.01"),
        "large": str(data_root / "sf0.1"),
        "awkward": made_up.write_folder(
            tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
        ),
        "empty": made_up.write_folder(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def job_results(request, spark, spread_spark, folders):
    """Run the jobs for the module's selected tests concurrently, since they mostly wait on small data."""

    def run_job(job, folder):
        session = spread_spark if folder == "awkward" else spark
        return job(session, folders[folder]).toArrow()

    selected_cases = [
        (item.callspec.params["job"], item.callspec.params["folder"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=8)
    yield {key: pool.submit(run_job, *key) for key in dict.fromkeys(selected_cases)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_results, job, folder):
    """Return the output of the test's ``job`` on its ``folder`` as an Arrow table."""
    return job_results[job, folder].result()
