import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests import odd_rows


@pytest.fixture(scope="session")
def spark():
    # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .appName("linksieve-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return odd_rows.write_tables(
        tmp_path_factory.mktemp("odd"), odd_rows.build_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    tables = {
        name: table.slice(0, 0) for name, table in odd_rows.build_tables().items()
    }
    return odd_rows.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def termless_data(tmp_path_factory):
    """A dataset with both classes but too few rows for any term to enter the vocabulary."""
    tables = odd_rows.build_tables()
    tables["labeled_urls"] = odd_rows.labeled_urls(
        [("a.example", 1), ("b.test", 0), (None, 1)]
    )
    return odd_rows.write_tables(tmp_path_factory.mktemp("termless"), tables)


@pytest.fixture(scope="session")
def run_queries(spark):
    """Run queries concurrently to save minutes. Each query's future holds its result or error."""

    def run(queries, data_path):
        with ThreadPoolExecutor(6) as pool:
            return {
                query: pool.submit(
                    lambda query_fn: query_fn(spark, data_path).toArrow(), query
                )
                for query in queries
            }

    return run


@pytest.fixture
def data_dir(request):
    """Resolve the data fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that patches a function to fail after a given number of calls.

    The enclosed block must raise the injected error.
    """

    @contextmanager
    def inject_failure(owner, name, after=0):
        original = getattr(owner, name)
        remaining_calls = iter(range(after))

        def failing_wrapper(*args, **kwargs):
            if next(remaining_calls, None) is None:
                raise RuntimeError("simulated crash")
            return original(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(owner, name, failing_wrapper)
            yield

    return inject_failure
