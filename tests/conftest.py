"""Shared fixtures for the Spark session and test data directories."""

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import odd_tables
from tests.support import TINY_LIMITS, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Dderby.stream.error.file={derby_log}"
    # Use four cores and allow one retry per task to mimic a cluster.
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", java_options)
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the session time zone. This one has a DST gap on 2025-03-30.
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_limits(spark):
    """Lower the size thresholds so that small inputs exercise the large-data code paths."""
    for key, value in TINY_LIMITS.items():
        spark.conf.set(key, value)
    yield
    for key in TINY_LIMITS:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("tiny_limits")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("odd"), **odd_tables())


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    """Create a data directory with saved models and name lookup tables, but no listings or messages."""
    table_names = ("saved_models", "model_labels", "city_csv", "street_csv")
    return write_data_dir(
        tmp_path_factory.mktemp("empty"),
        **{name: odd_tables()[name] for name in table_names},
    )
