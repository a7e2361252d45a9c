"""Publish the changelog as an upsert topic, so consumers only need the latest message per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.formats.changelog import (
    explode_row_changes,
    decode_statements,
    row_columns_sql,
)
from clickmill.functions.sql_text import quoted
from clickmill.operators.ordered import OrderedScan, running_max
from clickmill.sinks.append import AppendTable
from clickmill.sinks.fan_out import quarantining
from clickmill.sinks.keyed import KeyedTable
from clickmill.sinks.sharded import shard_and_sort, read_with_positions
from clickmill.sinks.topic import is_message_stream, send
from clickmill.sources.source import Source
from clickmill.streaming.replay import create_backlog_source
from clickmill.streaming.run import Run, await_queries
from clickmill.workspace import Workspace, saved

KEYED_CHANGES = AppendTable(
    "key STRING, row_values MAP<STRING, STRING>, es BIGINT, msg_id BIGINT, row_index INT, shard INT",
    partition_by=("shard",),
)

_LATEST_EVENT_TIMES = KeyedTable("key STRING, es BIGINT", ("key",), ("es",))
_ARRIVAL_ORDER = ("arrived_at", "msg_id", "row_index")


def publish_keyed_changes(
    spark: SparkSession,
    binlog_feed: Source,
    topic: str,
    quarantine: str,
    run: Run,
    key_columns: tuple[str, ...] = ("id",),
    shards: int = 12,
) -> StreamingQuery:
    """Publish changes keyed by table and integer `key_columns`, dropping any older than the latest seen for the key.

    Keys are JSON objects and deletes are tombstones (null values). Each key maps to one of the `shards` and keeps its
    arrival order. Delivery is exactly-once to a directory, and at-least-once to `kafka://<brokers>/<topic>` with one
    producer per shard.
    """
    run.pin(spark, "layout", (list(key_columns), shards))
    latest_event_times = _LATEST_EVENT_TIMES.at(f"{run.checkpoint}/newest")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with quarantining(batch_df, quarantine, batch_id) as statements, saved(
            _build_keyed_changes(statements, key_columns)
        ) as changes:
            # State rows have a null arrival time, so they sort before the incoming changes for their key.
            previous_state = latest_event_times.read(
                batch_df.sparkSession, before=batch_id, keys=changes.select("key")
            )
            scan = OrderedScan.of(
                changes.unionByName(previous_state, allowMissingColumns=True),
                ["key"],
                _ARRIVAL_ORDER,
            )
            accepted_changes = scan.add(newest=running_max(F.col("es"))).rows.filter(
                "es = newest AND msg_id IS NOT NULL"
            )
            _publish(
                shard_and_sort(accepted_changes, "key", shards, _ARRIVAL_ORDER),
                batch_id,
                topic,
            )
            latest_event_times.write(
                changes.groupBy("key").agg(F.max("es").alias("es")), batch_id
            )

    return run.each_batch(decode_statements(binlog_feed.stream(spark)), write_batch)


def keyed_change_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored changes by key and return each message with its shard and per-key position."""
    workspace = Workspace(spark, "publish_keyed_changes")
    binlog = create_backlog_source(workspace, data_dir, "binlog_feed", "arrived_at")
    await_queries(
        publish_keyed_changes(
            spark,
            binlog,
            workspace.path("topic"),
            workspace.path("quarantine"),
            Run.once(workspace),
        )
    )
    messages = read_with_positions(
        spark, KEYED_CHANGES.at(workspace.path("topic")), "key"
    )
    return messages.withColumn(
        "key", F.from_json("key", "table STRING, row STRUCT<id: BIGINT>")
    ).selectExpr(
        "msg_id",
        "row_index",
        "key.table AS table_name",
        "key.row.id AS row_id",
        "es",
        "row_values",
        "shard",
        "position AS key_position",
    )


def _build_keyed_changes(
    statements: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    key_exprs = row_columns_sql(
        ", ".join(f"{quoted(name)} BIGINT" for name in key_columns)
    )
    required_columns = [
        "table_name",
        "es",
        *(f"row.{quoted(name)}" for name in key_columns),
    ]
    changes = explode_row_changes(statements).withColumn(
        "row", F.struct(*map(F.expr, key_exprs))
    )
    return changes.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    ).selectExpr(
        "to_json(struct(table_name AS table, row)) AS key",
        "IF(binlog_type = 'DELETE', NULL, row_values) AS row_values",
        "es",
        *_ARRIVAL_ORDER,
    )


def _publish(messages: DataFrame, batch_id: int, topic: str) -> None:
    if is_message_stream(topic):
        sorted_messages = messages.repartition("shard").sortWithinPartitions(
            *_ARRIVAL_ORDER
        )
        send(
            sorted_messages.selectExpr(
                "key", "to_json(row_values) AS value", "shard AS partition"
            ),
            topic,
        )
    else:
        KEYED_CHANGES.at(topic).write(messages, batch_id)
