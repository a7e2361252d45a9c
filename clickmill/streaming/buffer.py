"""Buffered counts that are flushed to their store in bulk."""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators.aggregates import Metrics
from clickmill.sinks.append import AppendTable
from clickmill.sinks.keyed import KeyedTable
from clickmill.sinks.reclaim import FolderTracker
from clickmill.storage import Location
from clickmill.streaming.run import Run


class CountBuffer:
    """Pre-aggregates each micro-batch to one row of counts per key, and flushes several batches to `store` at once.

    Buffered counts are stored in the checkpoint directory, so they survive a restart. Each flush is written
    under the ID of its last batch, which serves as the high-water mark for flushed batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        metrics: Metrics,
        store: KeyedTable,
        run: Run,
        max_rows: int,
    ) -> None:
        self._spark = spark
        self._counts = metrics
        self._store = store
        self._run = run
        self._max_rows = max_rows
        self._held = AppendTable(f"{store.schema}, input_rows BIGINT").at(
            f"{run.checkpoint}/held"
        )
        self._passing_on = threading.Lock()
        self._folders = FolderTracker(run.reader_grace)

    def consume(self, stream_df: DataFrame, max_delay: dt.timedelta) -> None:
        """Run until the stream terminates, flushing after `max_rows` or `max_delay`, and once more at the end."""
        query = self._run.each_batch(stream_df, self.hold)
        try:
            terminated = False
            while not terminated:
                terminated = query.awaitTermination(max_delay.total_seconds())
                self.pass_on()
        finally:
            query.stop()

    def hold(self, df: DataFrame, batch_id: int) -> None:
        """Aggregate and buffer one micro-batch, then flush if `max_rows` has been reached."""
        counts_df = df.groupBy(*self._counts.keys).agg(
            *self._counts.total_columns(), F.count("*").alias("input_rows")
        )
        folder = self._held_folder(batch_id)
        with self._passing_on:
            if not folder.exists():
                self._held.write(counts_df, batch_id)
                self._folders.published(folder)
        self.pass_on(self._max_rows)

    def pass_on(self, min_rows: int = 0) -> None:
        """Flush the buffered counts to the store if they cover at least `min_rows` input rows."""
        with self._passing_on, self._folders.writing():
            last_flushed_id = self._store.last_batch(self._spark)
            pending = [
                i
                for i in self._held.batch_ids(self._spark)
                if last_flushed_id is None or i > last_flushed_id
            ]
            if not pending:
                return
            buffered_df = self._held.read_batches(self._spark, pending)
            if (
                min_rows
                and (buffered_df.agg(F.sum("input_rows")).first()[0] or 0) < min_rows
            ):
                return
            sum_cols = list(self._counts.totals)
            totals_df = buffered_df.groupBy(*self._counts.keys).agg(
                *(F.sum(name).alias(name) for name in sum_cols)
            )
            self._store.add(totals_df, pending[-1], sum_cols)
            self._folders.replaced(map(self._held_folder, pending))

    def _held_folder(self, batch_id: int) -> Location:
        return Location(self._spark, self._held.batch_folder(batch_id))
