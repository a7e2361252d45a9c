"""Reuse source and table definitions: multiple consumers of one source, and `CREATE TABLE LIKE`-style tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.catalog import (
    ensure_database,
    ensure_table,
    ensure_table_like,
    overwrite_by_name,
)
from clickmill.functions.times import utc_midnight
from clickmill.jobs.widening.clicks import decode_clicks
from clickmill.operators.aggregates import Metrics
from clickmill.sinks.keyed import KeyedTable
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.live import start_metrics_upsert
from clickmill.streaming.run import Run, await_queries
from clickmill.workspace import Workspace

EVENT_TYPE_COUNTS = KeyedTable(
    "event_type STRING, messages BIGINT, first_msg_id BIGINT", ("event_type",)
)

_EVENT_TYPE_METRICS = Metrics(
    EVENT_TYPE_COUNTS.key, {"messages": "count(*)", "first_msg_id": "min(msg_id)"}
)


def count_event_types(
    spark: SparkSession, action_feed: Source, consumer: str, store: str, run: Run
) -> StreamingQuery:
    """Count clicks per event type for one `consumer`, reading from its source's starting position.

    Each consumer has its own checkpoint and subdirectory of `store`, so consumers are isolated from each other.
    """
    clicks = decode_clicks(action_feed.stream(spark), "eventType STRING").filter(
        "parsed"
    )
    return start_metrics_upsert(
        _EVENT_TYPE_METRICS,
        clicks,
        EVENT_TYPE_COUNTS.at(f"{store}/{consumer}"),
        run.part(consumer),
    )


def source_option_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts from two consumers of the stored clicks: one reads the full history, the other the latest day."""
    workspace = Workspace(spark, "count_event_types")
    feed = create_parquet_source(data_dir, "action_feed")
    consumers = {
        "history": feed,
        "today": feed.starting_at(utc_midnight(feed.latest_arrival_day(spark))),
    }
    await_queries(
        *(
            count_event_types(spark, source, name, workspace.root, Run.once(workspace))
            for name, source in consumers.items()
        )
    )
    history_counts, today_counts = (
        EVENT_TYPE_COUNTS.at(workspace.path(name))
        .read(spark)
        .select(F.lit(name).alias("consumer"), "*")
        for name in consumers
    )
    return history_counts.unionByName(today_counts)


def load_warehouse_table(
    spark: SparkSession,
    app_actions: Source,
    database: str,
    table: str = "site_actions",
    columns: tuple[str, ...] = (
        "site_id",
        "user_id",
        "event_type",
        "ts",
        "arrived_at",
        "msg_id",
    ),
) -> None:
    """Overwrite a catalog table that has the actions schema with the given `columns` of all actions.

    Columns are matched by name rather than position, and unlisted columns are set to null.
    """
    ensure_database(spark, database)
    ensure_table(spark, f"{database}.app_actions", app_actions)
    ensure_table_like(spark, f"{database}.{table}", f"{database}.app_actions")
    overwrite_by_name(app_actions.read(spark).select(*columns), f"{database}.{table}")


def catalog_insert_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored actions into a table in a new database and return that table."""
    workspace = Workspace(spark, "warehouse")
    ensure_database(spark, workspace.name, workspace.path("database"))
    load_warehouse_table(
        spark,
        create_parquet_source(data_dir, "app_actions"),
        workspace.name,
        "site_actions",
    )
    return spark.table(f"{workspace.name}.site_actions")
