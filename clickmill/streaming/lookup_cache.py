"""A read-through TTL cache for a dimension table that is too large to read in every batch."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.operators.dedup import keep_last
from clickmill.operators.lookup import lookup_join
from clickmill.plans.reuse import cached
from clickmill.sinks.declared import select_schema_columns
from clickmill.sinks.keyed import RetentionPolicy, KeyedTable


class LookupCache:
    """Caches the results of `fetch` for a stream's keys at `path`, including keys that were not found.

    `fetch` takes distinct keys and returns at most one row per key. The cache is stored as a table, so it is
    not limited by any machine's memory and stays warm across restarts.
    """

    def __init__(
        self,
        key: str,
        value_schema: str,
        fetch: Callable[[DataFrame], DataFrame],
        expiry: dt.timedelta,
        path: str,
    ) -> None:
        self._row = f"{key}, {value_schema}"
        self._key = StructType.fromDDL(key).names
        self._fetch = fetch
        self._expiry = expiry
        schema = f"{self._row}, found BOOLEAN, fetched_at TIMESTAMP"
        self._entries = KeyedTable(
            schema, tuple(self._key), expiry=RetentionPolicy("fetched_at", expiry)
        ).at(path)

    def widen(self, facts_df: DataFrame, batch_id: int) -> DataFrame:
        """Enrich one batch with `found` and the lookup values, fetching keys that are uncached or expired."""
        spark = facts_df.sparkSession
        now = dt.datetime.now(dt.UTC)
        keys = facts_df.select(*self._key)
        hits_df = self._entries.read(spark, before=batch_id, keys=keys).filter(
            F.col("fetched_at") > now - self._expiry
        )
        with cached(hits_df), cached(
            keys.distinct().join(hits_df, self._key, "left_anti")
        ) as misses_df:
            fetched_df = select_schema_columns(
                self._fetch(misses_df), self._row
            ).withColumn("found", F.lit(True))
            results_df = fetched_df.unionByName(
                misses_df.withColumn("found", F.lit(False)), allowMissingColumns=True
            )
            new_entries_df = keep_last(results_df, self._key, ["found"]).withColumn(
                "fetched_at", F.lit(now)
            )
            # Write the hits too, so all of the batch's entries are in one directory and the cache is scanned only once.
            self._entries.write(new_entries_df.unionByName(hits_df), batch_id)
        return lookup_join(
            facts_df,
            self._entries.written_in(spark, batch_id).drop("fetched_at"),
            self._key,
        )
