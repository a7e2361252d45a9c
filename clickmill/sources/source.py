"""Base source definition. Each source is defined once, and jobs copy it with their own start position and options."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.times import utc_day
from clickmill.storage import Location

# Partition column of an archived feed: the UTC date of `arrived_at`.
ARRIVAL_FOLDER = "day"

_RATE_LIMITS = {"maxfilespertrigger", "maxbytespertrigger", "maxoffsetspertrigger"}
# Spark's minimum file split is 4 MB, but parsing justifies a separate task for much less compressed text.
_SMALLEST_SPLIT_BYTES = 4 << 20
_PARSED_BYTES_PER_TASK = 128 << 10


@dataclass(frozen=True)
class Source:
    """A file source with an explicit schema. A directory that keeps receiving files acts as a topic.

    Without `start`, reading begins at the earliest message. Time bounds apply to `arrived_at` and are
    pushed down to the scan, which prunes an archive's day partitions. `rebalance_by` is the column used to
    repartition a single file that is too small to be split across the cores. Sources do not track
    progress; it is stored in each run's checkpoint.
    """

    location: str
    schema: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    start: dt.datetime | None = None
    rebalance_by: str | None = None

    def with_options(self, **options: object) -> Self:
        """Return a copy with the given reader options added or overridden."""
        return replace(
            self,
            options={
                **self.options,
                **{key: str(value) for key, value in options.items()},
            },
        )

    def starting_at(self, start: dt.datetime | None) -> Self:
        """Return a copy that skips messages that arrived before `start`."""
        return replace(self, start=start)

    def unthrottled(self) -> Self:
        """Return a copy without per-trigger rate limits."""
        return replace(
            self,
            options={
                k: v for k, v in self.options.items() if k.lower() not in _RATE_LIMITS
            },
        )

    def unparsed(self) -> Self:
        """Return a copy without rebalancing, which only benefits jobs that parse the text."""
        return replace(self, rebalance_by=None)

    def address(self, spark: SparkSession) -> dict[str, str]:
        """Return the reader option that specifies `location`."""
        return {"path": Location(spark, self.location).qualified}

    def read(self, spark: SparkSession, end: dt.datetime | None = None) -> DataFrame:
        """Batch-read the available messages up to `end` (exclusive), without affecting any job's progress."""
        reader = (
            spark.read.format(self.format).schema(self.schema).options(**self.options)
        )
        return self._rebalanced(self._within(reader.load(self.location), end))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and future messages as a stream."""
        reader = (
            spark.readStream.format(self.format)
            .schema(self.schema)
            .options(**self.options)
        )
        return self._rebalanced(
            self._within(reader.load(self._stream_path(spark)), None)
        )

    def latest_arrival_day(self, spark: SparkSession) -> dt.date:
        """Return the UTC arrival date of the latest message, or today's date if the source is empty."""
        latest_day_df = (
            self.unparsed().read(spark).agg(utc_day("unix_millis(max(arrived_at))"))
        )
        return latest_day_df.first()[0] or dt.datetime.now(dt.UTC).date()

    def _within(self, df: DataFrame, end: dt.datetime | None) -> DataFrame:
        if self.start is not None:
            df = df.filter(F.col("arrived_at") >= self.start)
        if end is not None:
            df = df.filter(F.col("arrived_at") < end)
        if ARRIVAL_FOLDER in df.columns and (self.start or end):
            first_day = (
                self.start.astimezone(dt.UTC).date() if self.start else dt.date.min
            )
            last_day = (
                (end.astimezone(dt.UTC) - dt.timedelta.resolution).date()
                if end
                else dt.date.max
            )
            df = df.filter(
                f"{ARRIVAL_FOLDER} >= DATE'{first_day}' AND {ARRIVAL_FOLDER} <= DATE'{last_day}'"
            )
        return df

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        file_size = (
            Location(spark, self.location).file_size() if self.rebalance_by else None
        )
        if file_size is None:
            return df
        num_partitions = min(
            file_size // _PARSED_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
        )
        num_splits = file_size // _SMALLEST_SPLIT_BYTES + 1
        return (
            df.repartition(num_partitions, self.rebalance_by)
            if num_partitions > 2 * num_splits
            else df
        )

    def _stream_path(self, spark: SparkSession) -> str:
        """Convert a single-file path to an exact-match glob, since file streams require a directory or a glob."""
        if Location(spark, self.location).file_size() is None:
            return self.location
        parent_dir, sep, file_name = self.location.rpartition("/")
        escaped_name = re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", file_name)
        return f"{parent_dir}{sep}{{{escaped_name}}}"
