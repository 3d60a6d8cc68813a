import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallylake.operators.hot_keys import MAX_GROUP_ROWS_CONF
from tallylake.operators.key_filter import MAX_BROADCAST_ROWS_CONF
from tallylake.queries.index import get_named_queries
from tallylake.session import build_session
from tallylake.sources.dataset import Dataset
from tests.odd_tables import EdgeCaseTables
from tests.support import write_tables

CONCURRENT_QUERIES = 5


@pytest.fixture(scope="session")
def spark():
    # Results must not depend on the session time zone, so test with an unusual UTC offset.
    settings = {"spark.sql.session.timeZone": "America/St_Johns"}
    settings |= dict.fromkeys(
        ["spark.default.parallelism", "spark.sql.shuffle.partitions"], "3"
    )
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EdgeCaseTables(1).tables())


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="session")
def all_results(request, spark):
    """Run the selected tests' queries concurrently, since small queries are latency-bound."""

    def run_query(name, folder):
        df = get_named_queries()[name](spark, folder)
        schema_ddl = ", ".join(" ".join(column) for column in df.dtypes)
        return (
            df.drop("meta_scan_time")
            .toArrow()
            .replace_schema_metadata({"columns": schema_ddl})
        )

    tests = [test for test in request.session.items if "result" in test.fixturenames]
    required_queries = {
        (params["name"], request.getfixturevalue(f"{params['folder']}_folder"))
        for params in (test.callspec.params for test in tests)
    }
    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        return {key: pool.submit(run_query, *key) for key in sorted(required_queries)}


@pytest.fixture
def result(all_results, name, folder):
    """Return the result of query ``name`` on ``folder`` as an Arrow table without the scan time.

    The ``columns`` metadata entry lists the names and Spark types of all columns.
    """
    return all_results[name, folder].result()


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset(spark, str(tmp_path / "dataset"))


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(configure):
    """Plan every join as if its tables were too large to broadcast."""
    configure(
        {MAX_BROADCAST_ROWS_CONF: "16", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture
def tiny_groups(configure):
    """Treat keys with more than two rows as hot keys and force them to be split into ranges."""
    configure(
        {
            MAX_GROUP_ROWS_CONF: "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "8"})
