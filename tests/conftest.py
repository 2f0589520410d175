import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from farelens.operators.ordering import GROUP_LIMIT_SETTING
from farelens.session import build_session
from farelens.sources.store import Store
from tests.awkward import write_edge_case_tables

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    # A large UTC offset exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    # On tiny tables, compilation overhead far outweighs the speedup.
    "spark.sql.codegen.wholeStage": "false",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: item.get_closest_marker("background") is not None)


@pytest.fixture(scope="session", autouse=True)
def results(request):
    """Futures for the `background` tests' queries, run concurrently because planning dominates on small tables."""

    def submit_query(query, split):
        session, tables = map(
            request.getfixturevalue, ["splitting_spark" if split else "spark", "tables"]
        )
        return pool.submit(lambda: query(session, tables).toArrow())

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.get_closest_marker("background")
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {(case["query"], case["split"]): submit_query(**case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory):
    """Path to the smallest sample tables, with edge-case rows appended."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_root / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """A session that treats nearly every group as too large for one task, with partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request):
    """Run a test with both the small-group and the large-group query plans."""
    return request.getfixturevalue(request.param)
