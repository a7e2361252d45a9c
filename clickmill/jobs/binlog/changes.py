"""Write the binlog to append-only tables: decoded, partitioned by source table, enriched, or as a retract stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.formats.changelog import (
    explode_row_changes,
    decode_statements,
    to_retract_stream,
    row_columns_sql,
    extract_table_changes,
)
from clickmill.jobs.sites import get_primary_site_rows
from clickmill.operators.lookup import lookup_join
from clickmill.sinks.append import AppendTable, sanitize_folder_name
from clickmill.sinks.fan_out import quarantining
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.redelivery import foreach_deduplicated_batch
from clickmill.streaming.replay import create_backlog_source
from clickmill.streaming.run import STATE_RETENTION, Run, await_queries
from clickmill.workspace import Workspace

_ORDER_VALUES_SCHEMA = "site_id BIGINT, amount BIGINT, status STRING"
_ORDER_SCHEMA = f"id BIGINT, {_ORDER_VALUES_SCHEMA}"

CHANGES = AppendTable(
    "msg_id BIGINT, row_index INT, database_name STRING, table_name STRING, binlog_type STRING, es BIGINT, "
    "captured_ms BIGINT, row_values MAP<STRING, STRING>, old_values MAP<STRING, STRING>"
)
EXTRACTED_CHANGES = AppendTable(
    f"{CHANGES.schema}, source_table STRING", partition_by=("source_table",)
)
ORDER_INSERTS = AppendTable(
    f"msg_id BIGINT, row_index INT, op STRING, binlog_type STRING, order_id BIGINT, {_ORDER_VALUES_SCHEMA}, site_name STRING"
)
ORDER_CHANGELOG = AppendTable(
    f"msg_id BIGINT, row_index INT, op STRING, order_id BIGINT, {_ORDER_VALUES_SCHEMA}"
)


def decode_binlog(
    spark: SparkSession, binlog_feed: Source, output: str, quarantine: str
) -> None:
    """Write one record per changed database row, with the change type as a column to filter on."""
    with quarantining(
        decode_statements(binlog_feed.read(spark)), quarantine
    ) as statements:
        CHANGES.at(output).append(explode_row_changes(statements))


def binlog_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored binlog and return its row-level changes."""
    workspace = Workspace(spark, "decode_binlog")
    decode_binlog(
        spark,
        create_parquet_source(data_dir, "binlog_feed"),
        workspace.path("changes"),
        workspace.path("quarantine"),
    )
    return CHANGES.at(workspace.path("changes")).read(spark)


def extract_binlog(
    spark: SparkSession,
    binlog_feed: Source,
    output: str,
    quarantine: str,
    run: Run,
    retention: dt.timedelta = STATE_RETENTION,
) -> StreamingQuery:
    """Append changes partitioned by source table, deduplicating messages redelivered within `retention`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with quarantining(
            decode_statements(batch_df), quarantine, batch_id
        ) as statements:
            changes = explode_row_changes(statements.filter("table_name IS NOT NULL"))
            EXTRACTED_CHANGES.at(output).write(
                changes.withColumn(
                    "source_table", sanitize_folder_name(F.col("table_name"))
                ),
                batch_id,
            )

    return foreach_deduplicated_batch(
        run, binlog_feed.stream(spark), retention, write_batch
    )


def binlog_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stored binlog by source table and return the changes that were written."""
    workspace = Workspace(spark, "extract_binlog")
    binlog = create_backlog_source(workspace, data_dir, "binlog_feed", "arrived_at")
    await_queries(
        extract_binlog(
            spark,
            binlog,
            workspace.path("tables"),
            workspace.path("quarantine"),
            Run.once(workspace),
        )
    )
    changes = EXTRACTED_CHANGES.at(workspace.path("tables")).read(spark)
    projected = changes.selectExpr(
        "msg_id",
        "row_index",
        "table_name",
        "binlog_type",
        *row_columns_sql("id BIGINT"),
        "es",
    )
    return projected.withColumnRenamed("id", "row_id")


def append_order_changes(
    spark: SparkSession, binlog_feed: Source, site_zones: Source, output: str, run: Run
) -> StreamingQuery:
    """Append order inserts and updates as inserts with the site name, for consumers that can't handle retractions."""
    changes = extract_table_changes(
        binlog_feed.stream(spark), "shop_order", append_only=True
    )
    orders = changes.selectExpr(
        "msg_id", "row_index", "op", "binlog_type", *row_columns_sql(_ORDER_SCHEMA)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sites = get_primary_site_rows(
            site_zones.read(batch_df.sparkSession), "site_name"
        )
        ORDER_INSERTS.at(output).write(
            lookup_join(batch_df, sites, ["site_id"]), batch_id
        )

    return run.each_batch(orders.withColumnRenamed("id", "order_id"), write_batch)


def binlog_append_only_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored order changes as inserts enriched with the site name."""
    workspace = Workspace(spark, "append_order_changes")
    sources = create_parquet_source(data_dir, "binlog_feed"), create_parquet_source(
        data_dir, "site_zones"
    )
    await_queries(
        append_order_changes(
            spark, *sources, workspace.path("orders"), Run.once(workspace)
        )
    )
    return ORDER_INSERTS.at(workspace.path("orders")).read(spark)


def publish_order_changelog(
    spark: SparkSession, binlog_feed: Source, output: str, run: Run
) -> StreamingQuery:
    """Append order changes as a retract stream, for consumers that maintain results incrementally."""
    changelog = to_retract_stream(
        extract_table_changes(binlog_feed.stream(spark), "shop_order"), _ORDER_SCHEMA
    )
    return run.append(
        changelog.withColumnRenamed("id", "order_id"), ORDER_CHANGELOG.at(output)
    )


def binlog_retract_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored order changes as additions and retractions."""
    workspace = Workspace(spark, "publish_order_changelog")
    await_queries(
        publish_order_changelog(
            spark,
            create_parquet_source(data_dir, "binlog_feed"),
            workspace.path("changelog"),
            Run.once(workspace),
        )
    )
    return ORDER_CHANGELOG.at(workspace.path("changelog")).read(spark)
