import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests import odd_tables
from tests.brute_force import InputTables
from tests.support import QueryResult, Example, create_isolated_session
from turnwise.operators.sizing import GROUP_LIMIT_SETTING
from turnwise.session import build_session

MAX_CONCURRENT_QUERIES = 5

# Most code runs once on a few rows in these tests, so full JIT optimization would cost more than it saves.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:MetaspaceSize=1g"


def pytest_collection_modifyitems(items):
    """Run tests that use the `answer` fixture last, so other tests run while the queries execute in the background."""
    items.sort(key=lambda item: "answer" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with an unusual time zone, since results must not depend on the session time zone."""
    session = build_session(
        "local[8]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """Return a cached table loader accepting 'sample', 'odd' (small, malformed data), 'empty' or an `Example`."""

    @cache
    def load_tables(dataset):
        if isinstance(dataset, Example):
            return InputTables(
                odd_tables.write(tmp_path_factory.mktemp("example"), dataset.records)
            )
        if dataset == "sample":
            return InputTables(
                os.path.join(
                    os.environ["TEST_DATA_DIR"],
                    os.environ.get("TEST_TABLES", "sf0.001"),
                )
            )
        return InputTables(
            odd_tables.write(
                tmp_path_factory.mktemp(dataset),
                odd_tables.build_tables() if dataset == "odd" else {},
            )
        )

    return load_tables


@pytest.fixture(scope="session", autouse=True)
def started_runs(request, spark, tables):
    """Start each `QueryRun` the selected tests need, concurrently because small queries leave most cores idle."""

    def execute_query(run, inputs):
        session = (
            spark
            if run.group_limit is None
            else create_isolated_session(spark, {GROUP_LIMIT_SETTING: run.group_limit})
        )
        return QueryResult(run.query(session, inputs.folder).toArrow(), inputs)

    query_tests = [
        item for item in request.session.items if "answer" in item.fixturenames
    ]
    runs = dict.fromkeys(item.callspec.params["answer"] for item in query_tests)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {run: pool.submit(execute_query, run, tables(run.tables)) for run in runs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def answer(request, started_runs):
    return started_runs[request.param].result()
