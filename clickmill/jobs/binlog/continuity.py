"""Detect missing binlog messages before relying on downstream metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.formats.changelog import (
    CHANGE_ORDER,
    previous_value_sql,
    row_columns_sql,
    extract_table_changes,
)
from clickmill.functions.sql_text import literal
from clickmill.operators.dedup import keep_first
from clickmill.operators.ordered import OrderedScan, preceding_max
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.workspace import Workspace

_CONTINUITY_ERROR_SQL = """CASE
    WHEN binlog_type = 'INSERT' THEN IF(previous.binlog_type <> 'DELETE', 'missing_delete', NULL)
    WHEN previous IS NULL OR previous.binlog_type = 'DELETE' THEN 'missing_insert'
    WHEN NOT former_value <=> previous.value THEN 'missing_update'
END"""


def find_lost_changes(
    spark: SparkSession,
    binlog_feed: Source,
    table: str = "shop_order",
    column: str = "status",
) -> DataFrame:
    """Return changes to `table` that are inconsistent with the row's previous change, with the missing operation.

    A row must be inserted before it is updated or deleted, and the before image of `column` in each change
    must match the last value seen. Redelivered changes are deduplicated.
    """
    value_exprs = (
        f"row_values[{literal(column)}] AS value",
        f"{previous_value_sql(literal(column))} AS former_value",
    )
    changes = (
        extract_table_changes(binlog_feed.read(spark), table)
        .selectExpr(
            *row_columns_sql("id BIGINT"), *CHANGE_ORDER, "binlog_type", *value_exprs
        )
        .filter("id IS NOT NULL AND es IS NOT NULL")
    )
    deduped_changes = keep_first(
        changes, ["id", "es", "binlog_type", "value", "former_value"], CHANGE_ORDER
    )
    scan = OrderedScan.of(
        Workspace(spark, "find_lost_changes").save(deduped_changes),
        ["id"],
        CHANGE_ORDER,
    )
    changes_with_previous = scan.add(
        previous=preceding_max(F.struct(*CHANGE_ORDER, "binlog_type", "value"))
    ).rows
    return changes_with_previous.selectExpr(
        "id AS row_id",
        *CHANGE_ORDER,
        f"{_CONTINUITY_ERROR_SQL} AS problem",
        "previous.value AS last_seen_value",
        "former_value",
    ).filter("problem IS NOT NULL")


def binlog_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in the status history of the stored orders."""
    return find_lost_changes(spark, create_parquet_source(data_dir, "binlog_feed"))
