"""An append-only, file-based table with exactly-once writes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickmill.sinks.declared import (
    select_schema_columns,
    create_empty_df,
    pass_over,
    staged,
)
from clickmill.sources.source import Source
from clickmill.storage import Location

_BATCH_PREFIX = "batch="
_SAFE_FOLDER_PATTERN = r"\A[A-Za-z0-9_.-]{1,100}\z"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table stored under `path` and partitioned by the `partition_by` columns.

    Define it once without a path, then bind it to one with `at`. A stream with this as its only sink uses
    Spark's file sink. Other jobs write `batch=<id>` folders, which appear atomically, even to non-Spark
    readers. For a partitioned table, atomicity is per partition: a batch's partitions are published one at
    a time, and a retry publishes any that are missing. A table is tied to one checkpoint, because batch IDs
    restart with a new checkpoint.
    """

    schema: str
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    path: str = ""

    def at(self, path: str, **options: object) -> Self:
        """Return a copy bound to `path`, with additional Spark reader and writer options."""
        extra_options = {name: str(value) for name, value in options.items()}
        return replace(
            self, path=path.rstrip("/"), options={**self.options, **extra_options}
        )

    def stream_writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer that uses Spark's built-in file sink for this table."""
        writer = select_schema_columns(stream, self.schema).writeStream.format(
            self.format
        )
        return writer.options(path=self.path, **self.options).partitionBy(
            *self.partition_by
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` as the given batch, unless that batch is already committed."""
        root = Location(df.sparkSession, self.path)
        batches_dir = self._batches(root)
        batch_name = f"{_BATCH_PREFIX}{batch_id}"
        batch_dir = batches_dir / batch_name
        if batch_dir.exists():
            pass_over(df)
        else:
            writer = (
                select_schema_columns(df, self.schema)
                .write.format(self.format)
                .options(**self.options)
            )
            with staged(batches_dir, batch_name) as staging_dir:
                writer.partitionBy(*self.partition_by).save(staging_dir.path)
        # A partitioned batch is fully written before any partition is moved, so a retry can move the rest.
        for partition in _list_partitions(batch_dir, self.partition_by):
            (batch_dir / partition).publish_as(
                root / f"{partition}/{_BATCH_PREFIX}{batch_id}"
            )

    def append(self, df: DataFrame) -> None:
        """Write `df` with the next batch ID. For batch jobs, which have no checkpoint to assign IDs."""
        self.write(df, max(self.batch_ids(df.sparkSession), default=-1) + 1)

    def batch_ids(self, spark: SparkSession) -> list[int]:
        """List the committed batch IDs in ascending order."""
        return self._batches(Location(spark, self.path)).numbers(_BATCH_PREFIX)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed batches."""
        if not Location(spark, self.path).exists():
            return create_empty_df(spark, self.schema)
        return select_schema_columns(self.as_source(spark).read(spark), self.schema)

    def batch_folder(self, batch_id: int) -> str:
        """Return the path of a batch in an unpartitioned table."""
        return f"{self.path}/{_BATCH_PREFIX}{batch_id}"

    def read_batches(self, spark: SparkSession, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches of an unpartitioned table."""
        folders = [self.batch_folder(batch_id) for batch_id in batch_ids]
        return (
            spark.read.format(self.format)
            .schema(self.schema)
            .options(**self.options)
            .load(folders)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and future batches as a stream."""
        return self.as_source(spark).stream(spark)

    def as_source(self, spark: SparkSession) -> Source:
        """Return the table as a source for a downstream job, which may start before the first batch is written."""
        Location(spark, self.path).ensure_folder()
        options = (
            dict(self.options)
            if self.partition_by
            else {**self.options, "recursiveFileLookup": "true"}
        )
        return Source(self.path, self.schema, self.format, options)

    def _batches(self, root: Location) -> Location:
        return root / "_batches" if self.partition_by else root


def sanitize_folder_name(name: Column) -> Column:
    """Return `name` if it is a safe folder name, otherwise its SHA-1 hash prefixed with `~`."""
    return F.when(name.rlike(_SAFE_FOLDER_PATTERN), name).otherwise(
        F.concat(F.lit("~"), F.sha1(name))
    )


def _list_partitions(folder: Location, columns: tuple[str, ...]) -> Iterator[str]:
    """Yield the relative path of each partition in `folder`, which is partitioned by `columns`."""
    for name in folder.names(f"{columns[0]}=") if columns else ():
        if len(columns) == 1:
            yield name
        else:
            yield from (
                f"{name}/{subpath}"
                for subpath in _list_partitions(folder / name, columns[1:])
            )
