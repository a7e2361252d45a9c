"""Background maintenance for streaming queries: lease renewal and dimension table refresh."""

from __future__ import annotations

import datetime as dt
import logging
import threading
import time
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack, suppress

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import MINUTE
from clickmill.storage import Location

# A lease expires if it is not renewed within this period, and its owner is presumed dead.
LEASE_DURATION = MINUTE

_LEASE_PREFIX = "lease-"
_log = logging.getLogger(__name__)
_maintenance_threads: dict[threading.Thread, StreamingQuery] = {}


class Lease:
    """An exclusive cross-process lock on `folder`, held by keeping the highest-numbered lease file's mtime current."""

    def __init__(self, folder: Location) -> None:
        epoch = max(folder.numbers(_LEASE_PREFIX), default=0)
        if (
            epoch
            and time.time() - (folder / f"{_LEASE_PREFIX}{epoch}").modified()
            < LEASE_DURATION.total_seconds()
        ):
            raise RuntimeError(
                f"a job that holds {folder.path} is already active, or died within {LEASE_DURATION}"
            )
        self._file = folder / f"{_LEASE_PREFIX}{epoch + 1}"
        self._successor = folder / f"{_LEASE_PREFIX}{epoch + 2}"
        self._file.create_text("")

    def renew(self) -> bool:
        """Renew the lease and return whether it is still held."""
        self._file.set_modified(time.time())
        return not self._successor.exists()

    def release(self) -> None:
        self._file.set_modified(0)


def start_with_leases(
    start_query: Callable[[], StreamingQuery], folders: Sequence[Location]
) -> StreamingQuery:
    """Start a query that holds a lease on each of `folders` until it terminates. Stop it if any lease is lost."""
    await_cleanup()
    with ExitStack() as stack:
        leases = []
        for folder in folders:
            leases.append(Lease(folder))
            stack.callback(leases[-1].release)
        query = start_query()

        def renew_leases() -> None:
            if not all(lease.renew() for lease in leases):
                query.stop()

        _start_maintenance_thread(
            query, LEASE_DURATION / 6, renew_leases, stack.pop_all().close
        )
        return query


def start_periodic_refresh(
    dimension_df: DataFrame, query: StreamingQuery, interval: dt.timedelta
) -> None:
    """Periodically refresh the file listing of a dimension joined by `query`. Otherwise Spark never sees new files."""
    catalog = dimension_df.sparkSession.catalog
    view = f"reloaded_{uuid.uuid4().hex}"
    dimension_df.createTempView(view)
    _start_maintenance_thread(
        query,
        interval,
        lambda: catalog.refreshTable(view),
        lambda: catalog.dropTempView(view),
    )


def await_cleanup() -> None:
    """Block until all terminated queries have released their resources."""
    for thread, query in list(_maintenance_threads.items()):
        if not query.isActive:
            thread.join()
            _maintenance_threads.pop(thread, None)


def _start_maintenance_thread(
    query: StreamingQuery,
    interval: dt.timedelta,
    action: Callable[[], object],
    cleanup: Callable[[], object],
) -> None:
    def run_maintenance_loop() -> None:
        # Query failures and lost Spark connections are reported to the caller awaiting the query.
        with suppress(
            StreamingQueryException, Py4JError, ConnectionError
        ), ExitStack() as stack:
            stack.callback(cleanup)
            while not query.awaitTermination(interval.total_seconds()):
                try:
                    action()
                except (Py4JJavaError, PySparkException):
                    _log.exception(
                        "upkeep of stream %s failed and will be tried again", query.id
                    )

    thread = threading.Thread(target=run_maintenance_loop, daemon=True)
    thread.start()
    _maintenance_threads[thread] = query
