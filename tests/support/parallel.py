"""Run jobs concurrently. On small inputs, a single job mostly does query planning and leaves the cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 4


@contextmanager
def started_for_each_job(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    scenario: Callable[[SparkSession, Callable], object],
) -> Iterator[dict[Callable, Future]]:
    """Submit `scenario` in a separate session for the `job` of each selected test that uses the fixture."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    jobs = [test.callspec.params["job"] for test in tests]
    # Start the Py4J callback server up front: PySpark initializes it lazily, which is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    try:
        yield {job: pool.submit(scenario, spark.newSession(), job) for job in jobs}
    finally:
        pool.shutdown(cancel_futures=True)
