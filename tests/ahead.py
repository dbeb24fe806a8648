"""Prefetch query results for tests. Queries on small inputs mostly wait, so several can run concurrently."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from coinstrata import queries

_NUM_THREADS = 4


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, spark: SparkSession, folder: str
) -> Iterator[dict[str, Future]]:
    """Submit the query for each ``name`` parameter of the module's selected tests and yield the futures by name."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_query(name: str) -> pa.Table:
        return queries.get_queries()[name](spark, folder).toArrow()

    executor = ThreadPoolExecutor(_NUM_THREADS)
    try:
        yield {name: executor.submit(run_query, name) for name in query_names}
    finally:
        executor.shutdown(cancel_futures=True)
