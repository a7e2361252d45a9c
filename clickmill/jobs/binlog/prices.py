"""Build each item's price history as validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.formats.changelog import CHANGE_ORDER, extract_keyed_changes
from clickmill.operators.dedup import keep_last
from clickmill.operators.ordered import OrderedScan, preceding_max
from clickmill.sinks.keyed import DELETED
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.workspace import Workspace


def build_price_history(spark: SparkSession, binlog_feed: Source) -> DataFrame:
    """Return the validity periods of each item's prices. Only a delete or a price change ends a period."""
    changes = extract_keyed_changes(
        binlog_feed.read(spark), "merchandise", "price BIGINT"
    ).selectExpr(
        "id",
        *CHANGE_ORDER,
        f"struct(NOT {DELETED} AS present, IF({DELETED}, NULL, price) AS price) AS state",
    )
    latest_per_timestamp = keep_last(changes, ["id", "es"], CHANGE_ORDER).select(
        "id", "es", "state"
    )
    states = Workspace(spark, "build_price_history").save(latest_per_timestamp)
    # Each period is emitted by the change that ends it; a null-timestamp sentinel row emits an item's last period.
    sentinels = states.select("id").distinct()
    timeline = states.unionByName(sentinels, allowMissingColumns=True).withColumn(
        "is_closing", F.isnull("es")
    )
    state_changed = "NOT state <=> previous.state"
    scan = (
        OrderedScan.of(timeline, ["id"], ["is_closing", "es"])
        .add(previous=preceding_max(F.struct("es", "state")))
        .add(
            period=preceding_max(
                F.expr(f"IF({state_changed}, struct(es, state), NULL)")
            )
        )
    )
    return scan.rows.filter(f"{state_changed} AND period.state.present").selectExpr(
        "id AS merchandise_id",
        "period.es AS valid_from_ms",
        "es AS valid_to_ms",
        "period.state.price",
    )


def merchandise_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history from the stored binlog."""
    return build_price_history(spark, create_parquet_source(data_dir, "binlog_feed"))
