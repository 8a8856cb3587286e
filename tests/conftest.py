"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from gatherlake.operators.key_filter import MIN_BYTES_CONF
from gatherlake.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import add_rows

# Tuned for thousands of tiny jobs that are too short to benefit from the optimising JIT compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
            # Use a time zone with DST to expose jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Exercise the code paths used for large tables.
            MIN_BYTES_CONF: "0",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic tables with about 15,000 membership rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables with many nulls, ties, duplicates and extreme values."""
    return add_rows(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return add_rows(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def checks(request, spark):
    """Submit the module's ``check`` for each selected ``(name, tables)`` and yield the futures.

    The checks run concurrently because a single one would leave most cores idle.
    """
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "checks" in item.fixturenames and item.module is request.module
    ]
    check = request.module.check
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(check, spark, case[0], get_fixture(case[1]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)
