"""Shared local SparkSession, test datasets, and fixtures that force the large-data code paths."""

import os

import pytest

from tests.made_up import write_market
from tests.support import simulate_large_data
from tickerloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Tests run many small plans, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a time zone with daylight saving to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Return a directory of small synthetic source tables with a hot symbol and dirty records."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_market(data_dir)
    return str(data_dir)


@pytest.fixture
def at_scale(spark):
    with simulate_large_data(spark):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_scale(request):
    """Run a test once with the default settings and once with simulated large data."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
