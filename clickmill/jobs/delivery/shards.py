"""Repartition a topic, either by key to preserve per-key ordering or evenly to remove skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill.sinks.append import AppendTable
from clickmill.sinks.sharded import shard_and_sort, read_with_positions
from clickmill.sinks.topic import DEFAULT_WRITERS, assign_writers
from clickmill.sources.shop import SCHEMAS, create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.run import Run
from clickmill.workspace import Workspace

KEYED_ACTIONS = AppendTable(
    f"{SCHEMAS['app_actions']}, shard INT", partition_by=("shard",)
)
REBALANCED_LOG = AppendTable(
    f"{SCHEMAS['access_log']}, writer INT", partition_by=("writer",)
)

_ARRIVAL_ORDER = ("arrived_at", "msg_id")


def shard_by_key(
    spark: SparkSession,
    app_actions: Source,
    output: str,
    key: str = "site_id",
    shards: int = 12,
) -> None:
    """Append all actions to `shards` partitions. Rows sharing a `key` always go to one shard, in arrival order."""
    KEYED_ACTIONS.at(output).append(
        shard_and_sort(app_actions.read(spark), key, shards, _ARRIVAL_ORDER)
    )


def keep_sharding_by_key(
    spark: SparkSession,
    app_actions: Source,
    output: str,
    run: Run,
    key: str = "site_id",
    shards: int = 12,
) -> StreamingQuery:
    """Stream actions to `shards` partitions by `key`. Shard assignment and per-key order are stable across restarts."""
    run.pin(spark, "layout", (key, shards))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        KEYED_ACTIONS.at(output).write(
            shard_and_sort(batch_df, key, shards, _ARRIVAL_ORDER), batch_id
        )

    return run.each_batch(app_actions.stream(spark), write_batch)


def list_key_positions(
    spark: SparkSession, table_path: str, key: str = "site_id"
) -> DataFrame:
    """Return each sharded action's `position` within its key, in storage order."""
    return read_with_positions(spark, KEYED_ACTIONS.at(table_path), key).select(
        "msg_id", key, "shard", "position"
    )


def site_keyed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the stored actions by site and return each action's shard and position."""
    output = Workspace(spark, "shard_by_key").path("actions")
    shard_by_key(spark, create_parquet_source(data_dir, "app_actions"), output)
    return list_key_positions(spark, output).withColumnRenamed(
        "position", "site_position"
    )


def rebalance_log(
    spark: SparkSession, access_log: Source, output: str, writers: int = DEFAULT_WRITERS
) -> None:
    """Append all log messages evenly across writer partitions, regardless of skew in the source shards.

    Messages are shuffled by ID to balance the load across tasks, and each task writes to every output partition.
    """
    messages_df = access_log.unparsed().read(spark).repartition("msg_id")
    REBALANCED_LOG.at(output).append(assign_writers(messages_df, writers))


def keep_rebalancing_log(
    spark: SparkSession,
    access_log: Source,
    output: str,
    run: Run,
    writers: int = DEFAULT_WRITERS,
) -> StreamingQuery:
    """Stream log messages evenly across writer partitions."""
    messages_df = access_log.unparsed().stream(spark).repartition("msg_id")
    return run.append(assign_writers(messages_df, writers), REBALANCED_LOG.at(output))


def rebalance_skewed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the stored log and return each message with its source shard and assigned writer."""
    output = Workspace(spark, "rebalance_log").path("log")
    rebalance_log(spark, create_parquet_source(data_dir, "access_log"), output)
    messages_df = REBALANCED_LOG.at(output).read(spark)
    return messages_df.selectExpr(
        "msg_id", "shard", "msg_key", "octet_length(log_line) AS line_bytes", "writer"
    )
