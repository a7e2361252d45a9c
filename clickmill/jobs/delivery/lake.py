"""Data lake ingestion: archive all raw messages and dual-write conversions to the live store and the lake."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import MICROSECOND_TIMESTAMP_OPTIONS, arrival_day
from clickmill.operators.aggregates import Metrics
from clickmill.sinks.append import AppendTable
from clickmill.sinks.fan_out import fan_out
from clickmill.sources.shop import SCHEMAS, create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.replay import create_backlog_source
from clickmill.streaming.run import Run, await_queries
from clickmill.workspace import Workspace

_PAYLOAD_COLUMN_BY_FEED = {
    "access_log": "log_line",
    "event_feed": "payload",
    "binlog_feed": "payload",
}

CONVERSION_STORE = AppendTable(SCHEMAS["ad_conversions"])
CONVERSION_LAKE = AppendTable(
    SCHEMAS["ad_conversions"], format="json", options=MICROSECOND_TIMESTAMP_OPTIONS
)


def define_archive_table(archive: str, feed: str) -> AppendTable:
    """Define a feed's archive table, which is also the source for next-day batch jobs."""
    return AppendTable(f"{SCHEMAS[feed]}, day DATE", partition_by=("day",)).at(
        f"{archive}/{feed}"
    )


def archive_raw_feeds(
    spark: SparkSession,
    access_log: Source,
    event_feed: Source,
    binlog_feed: Source,
    archive: str,
    run: Run,
) -> list[StreamingQuery]:
    """Archive all raw messages byte for byte, including malformed ones, partitioned by feed and arrival day."""
    sources = {
        "access_log": access_log,
        "event_feed": event_feed,
        "binlog_feed": binlog_feed,
    }
    return [
        run.part(feed).append(
            source.unparsed().stream(spark).select("*", arrival_day()),
            define_archive_table(archive, feed),
        )
        for feed, source in sources.items()
    ]


def list_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Return the archive's message counts, payload sizes and ID ranges by feed and day."""
    feed_dfs = (
        define_archive_table(archive, feed)
        .read(spark)
        .selectExpr(f"'{feed}' AS feed", "day", "msg_id", f"{payload_column} AS text")
        for feed, payload_column in _PAYLOAD_COLUMN_BY_FEED.items()
    )
    aggregates = {
        "messages": "count(*)",
        "null_messages": "count_if(text IS NULL)",
        "text_bytes": "coalesce(sum(octet_length(text)), 0)",
        "first_msg_id": "min(msg_id)",
        "last_msg_id": "max(msg_id)",
    }
    return Metrics(("feed", "day"), aggregates).of(
        reduce(DataFrame.unionByName, feed_dfs)
    )


def raw_lake_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored feeds and return the archive's manifest."""
    workspace = Workspace(spark, "archive_raw_feeds")
    sources = (
        create_parquet_source(data_dir, feed) for feed in _PAYLOAD_COLUMN_BY_FEED
    )
    await_queries(
        *archive_raw_feeds(
            spark, *sources, workspace.path("archive"), Run.once(workspace)
        )
    )
    return list_archive(spark, workspace.path("archive"))


def copy_conversions(
    spark: SparkSession, ad_conversions: Source, store: str, lake: str, run: Run
) -> StreamingQuery:
    """Write every conversion to both the live store and the lake, reading the source only once."""
    write_to_sinks = fan_out(
        CONVERSION_STORE.at(store).write, CONVERSION_LAKE.at(lake).write
    )
    return run.each_batch(ad_conversions.stream(spark), write_to_sinks)


def compare_copies(spark: SparkSession, store: str, lake: str) -> DataFrame:
    """Aggregate daily conversions in the store and in the lake for reconciliation."""
    sink_dfs = (
        table.read(spark).select("*", F.lit(sink).alias("sink"), arrival_day())
        for sink, table in (
            ("store", CONVERSION_STORE.at(store)),
            ("lake", CONVERSION_LAKE.at(lake)),
        )
    )
    aggregates = {"row_count": "count(*)", "min_ts": "min(ts)", "max_ts": "max(ts)"}
    metrics = Metrics(
        ("sink", "day"), aggregates, {"conversions": "conversion_id", "tids": "tid"}
    )
    summary_df = metrics.of(reduce(DataFrame.unionByName, sink_dfs))
    return summary_df.select(
        "sink", "day", "row_count", "conversions", "tids", "min_ts", "max_ts"
    )


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored conversions to both sinks and return the reconciliation report."""
    workspace = Workspace(spark, "copy_conversions")
    output_paths = workspace.path("store"), workspace.path("lake")
    await_queries(
        copy_conversions(
            spark,
            create_backlog_source(workspace, data_dir, "ad_conversions"),
            *output_paths,
            Run.once(workspace),
        )
    )
    return compare_copies(spark, *output_paths)
