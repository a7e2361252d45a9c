"""Relay semi-structured events between topics using declared columns and a catch-all column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.formats.event_json import MEMBERS, EventFormat
from clickmill.functions.json_values import object_sql
from clickmill.sinks.fan_out import quarantining
from clickmill.sinks.topic import DEFAULT_WRITERS, Topic
from clickmill.sources.source import Source
from clickmill.streaming.replay import create_backlog_source
from clickmill.streaming.run import Run, await_queries
from clickmill.workspace import Workspace


def relay_events(
    spark: SparkSession,
    event_feed: Source,
    output: str,
    quarantine: str,
    run: Run,
    declared: tuple[str, ...] = EventFormat.declared,
    others: str = EventFormat.others,
    writers: int = DEFAULT_WRITERS,
) -> StreamingQuery:
    """Republish each event as a normalized JSON object, with `declared` fields as strings and the rest unchanged.

    Downstream consumers can rely on the declared fields and on field names being unique.
    """
    event_format = EventFormat(declared, others)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with quarantining(batch_df, quarantine, batch_id) as valid_df:
            Topic(output, writers).write(
                event_format.join(valid_df, members=others), batch_id
            )

    return run.each_batch(
        event_format.split(event_feed.stream(spark)).withColumnRenamed(MEMBERS, others),
        write_batch,
    )


def event_json_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the stored events and return the decoded output."""
    workspace = Workspace(spark, "relay_events")
    source = create_backlog_source(workspace, data_dir, "event_feed")
    await_queries(
        relay_events(
            spark,
            source,
            workspace.path("events"),
            workspace.path("quarantine"),
            Run.once(workspace),
        )
    )
    relayed_df = EventFormat().split(Topic(workspace.path("events")).read(spark))
    return relayed_df.select(
        "msg_id",
        F.col("key").alias("event_key"),
        "uid",
        F.expr(object_sql(MEMBERS)).alias("others"),
        F.sort_array(F.map_keys(MEMBERS)).alias("other_names"),
    )
