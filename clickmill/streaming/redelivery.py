"""Deduplicate messages that the broker redelivers within a retention period.

Spark's state store tracks the digest of every recent payload, pre-aggregated before the shuffle, and emits the few
that occur more than once. Only those need further checks. Spark's `dropDuplicatesWithinWatermark` is not used because
it keeps an arbitrary duplicate within a batch and does not evict state at an exact time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import format_interval
from clickmill.operators.dedup import keep_spaced
from clickmill.operators.lookup import lookup_join
from clickmill.sinks.declared import BatchWriter
from clickmill.sinks.keyed import RetentionPolicy, KeyedTable
from clickmill.streaming.live import IS_NEW, with_batch_time
from clickmill.streaming.run import ALLOWED_DISORDER, Run
from clickmill.streaming.side_by_side import foreach_paired_batch
from clickmill.workspace import scratch


def foreach_deduplicated_batch(
    run: Run, messages: DataFrame, retention: dt.timedelta, write: BatchWriter
) -> StreamingQuery:
    """Start passing batches to `write`, dropping messages whose payload was kept less than `retention` earlier."""
    # Tracks when each duplicated payload was last kept. A dropped duplicate can stay in state two windows beyond that.
    expiry = RetentionPolicy("arrived_at", 3 * retention)
    last_kept = KeyedTable(
        "digest BINARY, arrived_at TIMESTAMP", ("digest",), expiry=expiry
    )
    last_kept = last_kept.at(f"{run.checkpoint}/repeated-payloads")

    def write_deduplicated(
        batch_df: DataFrame, duplicates_df: DataFrame, batch_id: int
    ) -> None:
        spark = batch_df.sparkSession
        arrivals = lookup_join(
            batch_df.drop("payload"),
            duplicates_df.select("digest"),
            ["digest"],
            "left_semi",
        )
        # Every batch writes to `last_kept`, so if it has no prior batch there are no earlier arrivals to check.
        if last_kept.last_batch(spark, before=batch_id) is not None:
            prior_df = duplicates_df.filter("NOT is_new").drop("is_new")
            last_kept_df = last_kept.read(
                spark, before=batch_id, keys=prior_df.select("digest")
            )
            arrivals = arrivals.unionByName(
                _arrivals_since_last_kept(last_kept_df, prior_df),
                allowMissingColumns=True,
            )
        with scratch(spark, "redeliveries") as workspace:
            kept_df = keep_spaced(
                arrivals,
                "digest",
                "arrived_at",
                "msg_id",
                retention,
                workspace,
                by_key=True,
            )
            last_kept.write(
                kept_df.selectExpr(
                    "digest", "array_max(kept.arrived_at) AS arrived_at"
                ),
                batch_id,
            )
            # `kept_ids` holds at most one ID per `retention` interval spanned by the batch.
            joined_df = lookup_join(
                batch_df,
                kept_df.selectExpr("digest", "kept.msg_id AS kept_ids"),
                ["digest"],
            )
            deduplicated_df = joined_df.filter(
                "kept_ids IS NULL OR array_contains(kept_ids, msg_id)"
            )
            write(deduplicated_df.select(*messages.columns), batch_id)

    hashed_df = messages.withColumn(
        "digest", F.expr("coalesce(unhex(sha2(payload, 256)), X'')")
    )
    return foreach_paired_batch(
        run,
        hashed_df,
        _find_duplicate_digests(hashed_df, retention),
        write_deduplicated,
        "update",
    )


def _arrivals_since_last_kept(
    last_kept_df: DataFrame, prior_df: DataFrame
) -> DataFrame:
    """Return each digest's last kept arrival and its later arrivals in `prior_df`, or all of them if it has none."""
    arrivals = last_kept_df.withColumn("is_kept", F.lit(True)).unionByName(
        prior_df.withColumn("is_kept", F.lit(False))
    )
    df = arrivals.selectExpr(
        "*", "max(IF(is_kept, arrived_at, NULL)) OVER (PARTITION BY digest) AS kept_at"
    )
    return df.filter("is_kept OR kept_at IS NULL OR arrived_at > kept_at").select(
        "digest", "arrived_at"
    )


def _find_duplicate_digests(messages: DataFrame, retention: dt.timedelta) -> DataFrame:
    """Return digests duplicated within a window, with their first arrival in it and whether that arrival `is_new`.

    Windows overlap by half, so any two messages less than `retention` apart share a window.
    """
    stream = with_batch_time(messages).withWatermark(
        "arrived_at", format_interval(ALLOWED_DISORDER)
    )
    grouped = stream.groupBy(
        "digest",
        F.window(
            "arrived_at", format_interval(2 * retention), format_interval(retention)
        ),
    )
    stats = grouped.agg(
        F.count("*").alias("copies"),
        F.min(F.unix_micros("arrived_at")).alias("first"),
        F.expr(IS_NEW),
    )
    return stats.filter("copies > 1").selectExpr(
        "digest", "timestamp_micros(first) AS arrived_at", "is_new"
    )
