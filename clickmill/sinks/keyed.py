"""A primary-key table stored as plain Parquet directories of changed rows (merge-on-read).

Each batch writes only the rows it changes, and reads return the latest row per key. This is a Spark-only
substitute for an upsert topic or a key-value store. Old batches are compacted into files that are
range-partitioned by key, and a stream deletes the superseded directories that it wrote itself.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.formats.json_records import encode_json
from clickmill.functions.times import MICROSECOND_TIMESTAMP_OPTIONS, to_micros
from clickmill.operators.dedup import keep_last
from clickmill.operators.lookup import filter_by_keys
from clickmill.sinks.declared import (
    STAGING,
    select_schema_columns,
    create_empty_df,
    pass_over,
    staged,
)
from clickmill.sinks.reclaim import FolderTracker
from clickmill.sinks.topic import is_message_stream
from clickmill.storage import Location
from clickmill.workspace import saved

DELETED = "_deleted"
_BATCH_COLUMN = "_batch"
_PREFIX = "batches-"
_MERGE_FACTOR = 16


class RetentionPolicy(NamedTuple):
    """A row may be dropped once its timestamp `column` is more than `after` older than the latest row's."""

    column: str
    after: dt.timedelta


class _BatchRange(NamedTuple):
    """Batches `first` to `last` (inclusive), stored in one directory with at most one row per key."""

    first: int
    last: int

    @property
    def folder(self) -> str:
        return f"{_PREFIX}{self.first:010d}-{self.last:010d}"


@dataclass(frozen=True)
class KeyedTable:
    """A table that supports upserts and deletes by `key`. Null is a valid key.

    The row with the highest `version` wins, with ties going to the latest write. Deletes leave tombstones, so a
    stale row cannot restore a deleted key. Files are clustered by `clustered_by` and then the key, so filters
    on those columns skip most files. Define the table once without a path, then set the path with `at`.
    """

    schema: str
    key: tuple[str, ...]
    version: tuple[str, ...] = ()
    expiry: RetentionPolicy | None = None
    clustered_by: tuple[str, ...] = ()
    path: str = ""

    def at(self, path: str) -> Self:
        """Return a copy of this table definition located at `path`."""
        return replace(self, path=path.rstrip("/"))

    def check_location(self, spark: SparkSession) -> None:
        """Raise ValueError if the path is a topic or an append-only table, as neither supports updates."""
        if is_message_stream(self.path) or not all(
            name.startswith((STAGING, _PREFIX, "."))
            for name in Location(spark, self.path).names()
        ):
            raise ValueError(
                f"{self.path} is append-only, but this output revises rows and needs a keyed table"
            )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, which must have at most one row per key. Batches that are already stored are skipped.

        A row whose optional `_deleted` column is true deletes its key.
        """
        spark = df.sparkSession
        root = Location(spark, self.path)
        ranges = self._spans(root)
        if not ranges:
            self.check_location(spark)
        if any(
            batch_range.first <= batch_id <= batch_range.last for batch_range in ranges
        ):
            pass_over(df)
            return
        if self.expiry is None:
            self._merge_older(spark, root, ranges, batch_id)
        elif len(ranges) > 1:
            self._drop_expired(spark, root, ranges)
        is_deleted = (
            F.coalesce(DELETED, F.lit(False)) if DELETED in df.columns else F.lit(False)
        )
        batch_df = df.withColumns({DELETED: is_deleted, _BATCH_COLUMN: F.lit(batch_id)})
        self._publish(
            select_schema_columns(batch_df, self._stored_schema),
            root,
            _BatchRange(batch_id, batch_id),
        )

    def add(
        self,
        df: DataFrame,
        batch_id: int,
        sum_cols: Sequence[str],
        *,
        empty_when: str = "false",
    ) -> None:
        """Like `write`, but add `sum_cols` to the stored values. Rows that then match `empty_when` are deleted."""
        spark = df.sparkSession
        if not sum_cols or self.last_batch(spark, before=batch_id) is None:
            self.write(df.withColumn(DELETED, F.expr(empty_when)), batch_id)
            return
        value_cols = [name for name in df.columns if name not in self.key]
        with saved(df) as delta_df:
            stored_df = self.read(
                spark, before=batch_id, keys=delta_df.select(*self.key)
            ).select(*self.key, *sum_cols)
            totals_df = (
                delta_df.unionByName(stored_df, allowMissingColumns=True)
                .groupBy(*self.key)
                .agg(
                    *(
                        (F.sum if name in sum_cols else F.max)(name).alias(name)
                        for name in value_cols
                    )
                )
            )
            self.write(totals_df.withColumn(DELETED, F.expr(empty_when)), batch_id)

    def read(
        self,
        spark: SparkSession,
        *,
        before: int | None = None,
        keys: DataFrame | None = None,
        with_deleted: bool = False,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot `before` a batch, which makes batch retries deterministic.

        `keys` limits the read to matching rows. Its columns must be immutable for a given primary key.
        """
        ranges = self._spans(Location(spark, self.path), before)
        df = self._newest(spark, ranges, keys).drop(_BATCH_COLUMN)
        return df if with_deleted else df.filter(~F.col(DELETED)).drop(DELETED)

    def written_in(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the rows that one batch upserted."""
        batch_df = self._newest(spark, [_BatchRange(batch_id, batch_id)])
        return batch_df.filter(~F.col(DELETED)).drop(DELETED, _BATCH_COLUMN)

    def changes(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return one batch's changelog: before images of its keys with `sign` -1, and after images with +1."""
        batch_df = self._newest(spark, [_BatchRange(batch_id, batch_id)])
        prior_ranges = self._spans(Location(spark, self.path), batch_id)
        before_df = self._newest(spark, prior_ranges, batch_df.select(*self.key))
        after_df = (
            self._winners(before_df.unionByName(batch_df)) if prior_ranges else batch_df
        )
        changes_df = after_df.withColumn("sign", F.lit(1)).unionByName(
            before_df.withColumn("sign", F.lit(-1))
        )
        return changes_df.filter(~F.col(DELETED)).drop(DELETED, _BATCH_COLUMN)

    def upsert_records(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Serialize one batch as JSON `key` and `value` records for a compacted topic. Deletes have a null value."""
        changes_df = self.changes(spark, batch_id)
        value = F.when(F.col("sign") > 0, encode_json(self.schema))
        key = F.to_json(F.struct(*self.key), MICROSECOND_TIMESTAMP_OPTIONS)
        return changes_df.groupBy(key.alias("key")).agg(F.max(value).alias("value"))

    def last_batch(self, spark: SparkSession, before: int | None = None) -> int | None:
        """Return the ID of the last batch written, optionally considering only those `before` a given batch."""
        return max(
            (
                batch_range.last
                for batch_range in self._spans(Location(spark, self.path), before)
            ),
            default=None,
        )

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """List directories left over after compaction, e.g. from earlier runs. Retention tooling may delete them."""
        root = Location(spark, self.path)
        active_folders = {batch_range.folder for batch_range in self._spans(root)}
        return [
            f"{self.path}/{name}"
            for name in root.names(_PREFIX)
            if name not in active_folders
        ]

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, {DELETED} BOOLEAN, {_BATCH_COLUMN} BIGINT"

    def _spans(self, root: Location, before: int | None = None) -> list[_BatchRange]:
        """Select the fewest stored batch ranges that cover every batch exactly once."""
        ranges = (
            _BatchRange(*map(int, name.removeprefix(_PREFIX).split("-")))
            for name in root.names(_PREFIX)
        )
        selected: list[_BatchRange] = []
        for candidate in sorted(
            ranges, key=lambda batch_range: (batch_range.first, -batch_range.last)
        ):
            if (before is None or candidate.last < before) and (
                not selected or candidate.first > selected[-1].last
            ):
                selected.append(candidate)
        return selected

    def _newest(
        self,
        spark: SparkSession,
        ranges: Sequence[_BatchRange],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        if not ranges:
            return create_empty_df(spark, self._stored_schema)
        df = self._stored(spark, ranges)
        if keys is not None:
            df = filter_by_keys(df, keys)
        return df if len(ranges) == 1 else self._winners(df)

    def _stored(self, spark: SparkSession, ranges: Sequence[_BatchRange]) -> DataFrame:
        return spark.read.schema(self._stored_schema).parquet(
            *(f"{self.path}/{r.folder}" for r in ranges)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return keep_last(df, self.key, [*self.version, _BATCH_COLUMN])

    def _merge_older(
        self,
        spark: SparkSession,
        root: Location,
        ranges: Sequence[_BatchRange],
        batch_id: int,
    ) -> None:
        """Compact completed blocks of 16, 256, ... batches to limit both read and write amplification."""
        blocks: dict[int, list[_BatchRange]] = defaultdict(list)
        for batch_range in ranges:
            block_size = 1
            while (
                batch_range.first // (block_size * _MERGE_FACTOR) + 1
            ) * block_size * _MERGE_FACTOR <= batch_id:
                block_size *= _MERGE_FACTOR
            blocks[batch_range.first // block_size * block_size].append(batch_range)
        for block_ranges in blocks.values():
            if len(block_ranges) > 1:
                self._replace(block_ranges, self._newest(spark, block_ranges), root)

    def _drop_expired(
        self, spark: SparkSession, root: Location, ranges: Sequence[_BatchRange]
    ) -> None:
        """Compact and drop expired rows once a row exceeds the TTL by over 25% or there are too many directories."""
        ts = F.unix_micros(self.expiry.column)
        ttl = to_micros(self.expiry.after)
        min_ts, max_ts = (
            bound or 0
            for bound in self._stored(spark, ranges).agg(F.min(ts), F.max(ts)).first()
        )
        if max_ts - min_ts > ttl + ttl // 4 or len(ranges) >= _MERGE_FACTOR:
            self._replace(
                ranges, self._newest(spark, ranges).filter(ts >= max_ts - ttl), root
            )

    def _replace(
        self, ranges: Sequence[_BatchRange], df: DataFrame, root: Location
    ) -> None:
        """Replace `ranges` with `df`. The new range ends at a batch actually written, as `last_batch` requires."""
        partitioned_df = df.repartitionByRange(*self.clustered_by, *self.key)
        self._publish(
            partitioned_df, root, _BatchRange(ranges[0].first, ranges[-1].last)
        )
        FolderTracker.current().replaced(
            root / batch_range.folder for batch_range in ranges
        )

    def _publish(self, df: DataFrame, root: Location, batch_range: _BatchRange) -> None:
        with staged(root, batch_range.folder) as staging_dir:
            df.sortWithinPartitions(*self.clustered_by, *self.key).write.parquet(
                staging_dir.path
            )
        FolderTracker.current().published(root / batch_range.folder)
