"""Shared pytest fixtures for the Spark session and test data."""

import pytest

from flowloom.runtime.session import changed_settings, get_session
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_DATA_CONF


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="compare every job with its SQL on all inputs and plans",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a time zone that observes DST. Results must not depend on either."""
    session = get_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["roomy", "crowded"])
def either_plan(request, spark):
    """Run a test once with the query plans for small data and once with those for large, skewed data."""
    with changed_settings(spark, LARGE_DATA_CONF if request.param == "crowded" else {}):
        yield


@pytest.fixture
def crowded(spark):
    with changed_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)
