"""Route events from the multi-type topic to per-topic tables using externally published rules.

Rules are reloaded for every micro-batch. For each event key and topic, the most recently published rule
applies, with ties broken by the highest rule ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.formats.json_records import decode_json
from clickmill.operators.dedup import keep_last
from clickmill.operators.lookup import lookup_join
from clickmill.sinks.append import AppendTable, sanitize_folder_name
from clickmill.sinks.fan_out import quarantining
from clickmill.sources.shop import JSON_FEED_SCHEMA, create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.replay import create_backlog_source
from clickmill.streaming.run import Run, await_queries
from clickmill.workspace import Workspace

UNROUTED = "__unrouted"
INVALID = "__invalid"

TOPIC_TABLES = AppendTable(
    f"{JSON_FEED_SCHEMA}, topic STRING, event_key STRING, rule_id BIGINT, topic_table STRING",
    partition_by=("topic_table",),
)


def route_events(
    spark: SparkSession, event_feed: Source, route_rules: Source, output: str, run: Run
) -> StreamingQuery:
    """Append each message to every topic table that its key maps to under the latest rules.

    No messages are dropped: unmatched messages go to `__unrouted` and malformed ones to `__invalid`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_rules_df = keep_last(
            route_rules.read(batch_df.sparkSession),
            ["event_key", "topic"],
            ["published_at", "rule_id"],
        )
        routed_df = lookup_join(
            batch_df,
            latest_rules_df.filter("enabled").select("event_key", "topic", "rule_id"),
            ["event_key"],
        )
        _append_routed_events(
            routed_df.withColumn("topic", F.expr(f"IF(parsed, topic, '{INVALID}')")),
            batch_id,
            output,
        )

    return run.each_batch(_with_event_key(event_feed.stream(spark)), write_batch)


def event_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the stored events using the latest rules and return the contents of the topic tables."""
    workspace = Workspace(spark, "route_events")
    sources = create_backlog_source(
        workspace, data_dir, "event_feed"
    ), create_parquet_source(data_dir, "route_rules")
    await_queries(
        route_events(spark, *sources, workspace.path("topics"), Run.once(workspace))
    )
    return (
        TOPIC_TABLES.at(workspace.path("topics"))
        .read(spark)
        .select("msg_id", "topic", "event_key", "payload")
    )


def route_events_on_arrival(
    spark: SparkSession,
    event_feed: Source,
    route_rules: Source,
    output: str,
    quarantine: str,
    run: Run,
) -> StreamingQuery:
    """Route each event using the rules in effect at its arrival time, so that a replay matches the live run."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rules_df = _get_validity_periods(route_rules.read(batch_df.sparkSession))
        as_of_condition = "published_at <= arrived_at AND (replaced_at IS NULL OR arrived_at < replaced_at)"
        with quarantining(batch_df, quarantine, batch_id, keep_text=True) as valid_df:
            _append_routed_events(
                lookup_join(valid_df, rules_df, ["event_key"], "left", as_of_condition),
                batch_id,
                output,
            )

    return run.each_batch(_with_event_key(event_feed.stream(spark)), write_batch)


def event_routing_live_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the stored events using point-in-time rules and return each with its matching rule ID."""
    workspace = Workspace(spark, "route_events_on_arrival")
    sources = create_backlog_source(
        workspace, data_dir, "event_feed"
    ), create_parquet_source(data_dir, "route_rules")
    await_queries(
        route_events_on_arrival(
            spark,
            *sources,
            workspace.path("topics"),
            workspace.path("quarantine"),
            Run.once(workspace),
        )
    )
    return (
        TOPIC_TABLES.at(workspace.path("topics"))
        .read(spark)
        .select("msg_id", "topic", "event_key", "rule_id")
    )


def _with_event_key(messages_df: DataFrame) -> DataFrame:
    return decode_json(messages_df, "key STRING", rename={"key": "event_key"})


def _get_validity_periods(rules_df: DataFrame) -> DataFrame:
    version_window = Window.partitionBy("event_key", "topic").orderBy(
        "published_at", "rule_id"
    )
    return rules_df.withColumn(
        "replaced_at", F.lead("published_at").over(version_window)
    ).filter("enabled")


def _append_routed_events(routed_df: DataFrame, batch_id: int, output: str) -> None:
    topic = F.coalesce("topic", F.lit(UNROUTED))
    TOPIC_TABLES.at(output).write(
        routed_df.withColumns(
            {"topic": topic, "topic_table": sanitize_folder_name(topic)}
        ),
        batch_id,
    )
