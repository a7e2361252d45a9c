"""Run configuration for streaming jobs: checkpoint location, trigger interval and stop condition."""

from __future__ import annotations

import datetime as dt
import enum
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickmill.functions.times import (
    CALENDAR_END_SECONDS,
    HOUR,
    MINUTE,
    SECOND,
    format_interval,
)
from clickmill.session import (
    TUNING_SETTINGS,
    exclusive_settings,
    is_local,
    filter_unset_settings,
    settings,
    get_shuffle_partitions,
)
from clickmill.sinks.append import AppendTable
from clickmill.sinks.declared import BatchWriter
from clickmill.sinks.reclaim import FolderTracker
from clickmill.sources.source import Source
from clickmill.storage import Location
from clickmill.streaming.upkeep import await_cleanup, start_with_leases
from clickmill.workspace import Workspace

# Default tolerance for out-of-order event times, and default retention for idle state.
ALLOWED_DISORDER = 3 * MINUTE
STATE_RETENTION = 30 * HOUR

_STREAMING = "org.apache.spark.sql.execution.streaming"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Keep state off-heap and checkpoint only the changes, unless the cluster configures its own state store.
_STATE_SETTINGS = {
    _STATE_STORE: f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On local disk, Spark's default checkpoint file manager spawns several processes per file, and the
# file system already maintains its own checksums.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class Until(enum.StrEnum):
    """When a run terminates."""

    STOPPED = "stopped"
    """Run until explicitly stopped, committing one batch per trigger interval."""
    CAUGHT_UP = "caught-up"
    """Stop after processing the input available at startup. The next run resumes from there."""
    DRAINED = "drained"
    """Like CAUGHT_UP, but treat the input as complete: open windows close and pending timers fire."""


class Clock(enum.StrEnum):
    """The time source used to fire timers."""

    ARRIVAL = "arrival"
    """The latest arrival time of any message, so a replay fires the same timers as the live run."""
    WALL = "wall"
    """Wall-clock time, so timers fire even when the stream is idle."""


@dataclass(frozen=True)
class Run:
    """The checkpoint, name and trigger settings of a streaming job.

    The checkpoint outlives the run, so restarting from it resumes without losing or duplicating rows.
    A run is rejected if an active run in any process has the same checkpoint, or has the same name and
    shares `spark.checkpoint.dir`. Files that the run has written and later compacted are deleted after
    `reader_grace`.
    """

    checkpoint: str
    name: str | None = None
    interval: dt.timedelta = 30 * SECOND
    until: Until = Until.STOPPED
    reader_grace: dt.timedelta = 15 * MINUTE

    @classmethod
    def once(cls, workspace: Workspace, until: Until = Until.DRAINED) -> Run:
        """Create a run over all available input, with a new checkpoint in `workspace`."""
        return cls(workspace.path("checkpoint"), workspace.name, until=until)

    def part(self, name: str) -> Run:
        """Derive a run with its own checkpoint for one query of a multi-query job."""
        return replace(
            self,
            checkpoint=f"{self.checkpoint}/{name}",
            name=self.name and f"{self.name}_{name}",
        )

    def pin(self, spark: SparkSession, name: str, value: object) -> None:
        """Record a setting that determines the checkpoint's state layout, and fail if it changes on restart."""
        file = Location(spark, self.checkpoint) / f"pinned/{name}"
        if not file.exists():
            file.create_text(str(value))
        elif (pinned := file.read_text()) != str(value):
            raise ValueError(
                f"{self.checkpoint} was started with {name} {pinned}, not {value}; take a new one"
            )

    def check_clock(self, clock: Clock) -> None:
        if clock is Clock.WALL and self.until is not Until.STOPPED:
            raise ValueError(
                "the wall clock never ends, so the job must run until it is stopped"
            )

    def stream_on_clock(
        self,
        spark: SparkSession,
        source: Source,
        transform: Callable[[DataFrame], DataFrame],
        delay: dt.timedelta,
    ) -> DataFrame:
        """Stream `source` through `transform` and add a watermark on `event_time` with the given `delay`.

        A draining run ends with an end-of-input marker later than any valid timestamp. The marker advances the
        watermark past every window but its own, so it is never emitted. A rate-limited source is fully consumed
        first, at its configured rate; any other source is read in a single batch with the marker.
        """
        marker = self._end_marker(spark)
        if self.until is not Until.DRAINED and marker.exists():
            raise ValueError(
                f"{self.checkpoint} was drained, so every further row would be late; take a new one"
            )
        if self.until is Until.DRAINED and source == source.unthrottled():
            self._mark_end(spark)
        end_df = spark.readStream.text(f"{marker.path}*").selectExpr(
            "timestamp_seconds(bigint(value)) AS event_time"
        )
        df = transform(source.stream(spark)).unionByName(
            end_df, allowMissingColumns=True
        )
        return df.withWatermark("event_time", format_interval(delay))

    def append(
        self, stream: DataFrame, table: AppendTable, *, emits_on_clock: bool = False
    ) -> StreamingQuery:
        """Start appending `stream` to `table`, its only sink."""
        return self.launch(
            stream.sparkSession,
            table.stream_writer(stream),
            emits_on_clock=emits_on_clock,
        )

    def each_batch(
        self, stream: DataFrame, write: BatchWriter, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start passing each batch of `stream` to `write`, which must be idempotent as batches can be retried."""
        spark = stream.sparkSession
        aqe_settings = {
            "spark.sql.adaptive.enabled": spark.conf.get("spark.sql.adaptive.enabled")
        }
        folder_tracker = FolderTracker(self.reader_grace)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables adaptive query execution for stateful streams, but the writer's batch queries can use it.
            with settings(
                batch_df.sparkSession, aqe_settings
            ), folder_tracker.writing():
                write(batch_df, batch_id)

        return self.launch(
            spark, stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        )

    def launch(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        *,
        emits_on_clock: bool = False,
    ) -> StreamingQuery:
        """Start `writer` with this run's checkpoint, query name and trigger.

        With `emits_on_clock`, no-data micro-batches run when the watermark advances. Other jobs have
        nothing to emit at that point, and evict expired state in their next batch.
        """
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.name:
            writer = writer.queryName(self.name)
        if self.until is Until.STOPPED:
            writer = writer.trigger(processingTime=format_interval(self.interval))
        else:
            writer = writer.trigger(availableNow=True)
        if (
            emits_on_clock
            and self.until is Until.DRAINED
            and not self._end_marker(spark).exists()
        ):
            await_queries(self._start(spark, writer, emits_on_clock))
            self._mark_end(spark)
        return self._start(spark, writer, emits_on_clock)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, emits_on_clock: bool
    ) -> StreamingQuery:
        lease_paths = [f"{self.checkpoint}/leases"]
        if self.name and (shared_dir := spark.conf.get("spark.checkpoint.dir", None)):
            lease_paths.append(f"{shared_dir}/job-names/{self.name}")

        def start_query() -> StreamingQuery:
            with exclusive_settings(spark, self._settings(spark, emits_on_clock)):
                return writer.start()

        return start_with_leases(
            start_query, [Location(spark, path) for path in lease_paths]
        )

    def _end_marker(self, spark: SparkSession) -> Location:
        return Location(spark, self.checkpoint) / "end-of-input"

    def _mark_end(self, spark: SparkSession) -> None:
        if not self._end_marker(spark).exists():
            self._end_marker(spark).create_text(str(2 * CALENDAR_END_SECONDS))

    def _settings(self, spark: SparkSession, emits_on_clock: bool) -> dict[str, str]:
        defaults = dict(TUNING_SETTINGS)
        if spark.conf.get(_STATE_STORE, None) is None:
            defaults |= _STATE_SETTINGS
        if is_local(spark) and Location(spark, self.checkpoint).is_on_local_disk:
            defaults |= _LOCAL_DISK_SETTINGS
        return {
            **filter_unset_settings(spark, defaults),
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
            "spark.sql.streaming.stopActiveRunOnRestart": "false",
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                emits_on_clock
            ).lower(),
        }


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active = list(queries)
        while active:
            active = [query for query in active if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
        await_cleanup()
