import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support.builders import write_data
from tests.support.compare import collect_rows
from tests.support.odd_data import EdgeCaseDataGenerator
from transitloom.plans.index import queries
from transitloom.session import build_session

# The tests run many tiny plans, so the JVM's optimizing JIT compiler only adds overhead.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            # Neither UTC nor the network's time zone, to expose any dependence on this setting.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return EdgeCaseDataGenerator(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


class QueryResults:
    """Collect a query's rows for a data directory, prefetched via `announce` or run on demand."""

    def __init__(self, spark, pool: ThreadPoolExecutor):
        self._spark, self._pool = spark, pool
        self._announced: dict[tuple[str, str], Future] = {}

    def announce(self, query: str, data_dir: str) -> None:
        self._announced[query, data_dir] = self._pool.submit(self._run, query, data_dir)

    def __call__(self, query: str, data_dir: str) -> list[dict]:
        future = self._announced.pop((query, data_dir), None)
        return (
            self._run(query, data_dir)
            if future is None or future.cancel()
            else future.result()
        )

    def _run(self, query: str, data_dir: str) -> list[dict]:
        return collect_rows(queries()[query](self._spark, data_dir))


@pytest.fixture(scope="session", autouse=True)
def results(spark, request):
    """Prefetch results for tests with `query` and `data_dir`; small queries are latency-bound."""
    pool = ThreadPoolExecutor(4)
    results = QueryResults(spark, pool)
    for test in request.session.items:
        params = test.callspec.params if hasattr(test, "callspec") else {}
        has_data = (
            params.get("data_dir") != "sample_dir" or "TEST_DATA_DIR" in os.environ
        )
        if {"query", "data_dir"} <= params.keys() and has_data:
            results.announce(
                params["query"], request.getfixturevalue(params["data_dir"])
            )
    yield results
    pool.shutdown(cancel_futures=True)
