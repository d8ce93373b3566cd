"""Run the cases of a parametrized test concurrently.

On tiny tables, planning and scheduling dominate query time, so running cases sequentially leaves cores idle.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

CONCURRENT_CASES = 6


def prefetch(
    request: pytest.FixtureRequest, spark: SparkSession, check: Callable
) -> Iterator[dict[object, Future]]:
    """Submit ``check(session, case)`` for each selected test that uses the calling fixture, and yield futures by case."""
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(CONCURRENT_CASES)
    try:
        yield {case: pool.submit(check, spark.newSession(), case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
