"""Maintain the current state of every order, and aggregates that stay correct under updates and deletes.

Each job upserts a batch of changes into a mirror of the orders table. The resulting deltas (old rows retracted,
new rows added) then update the aggregates incrementally. Duplicate and stale changes have no net effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.formats.changelog import (
    CHANGE_ORDER,
    CHANGE_ORDER_SCHEMA,
    extract_keyed_changes,
)
from clickmill.functions.times import with_event_day
from clickmill.jobs.measures import SIGNED_IN
from clickmill.jobs.sites import get_primary_site_rows
from clickmill.operators.dedup import keep_last
from clickmill.operators.lookup import lookup_join
from clickmill.sinks.keyed import DELETED, KeyedTable
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.run import Run, await_queries
from clickmill.workspace import Workspace

_ORDER_SCHEMA = (
    "user_id BIGINT, site_id BIGINT, merchandise_id BIGINT, quantity BIGINT, amount BIGINT, status STRING, "
    "created_ms BIGINT, coupon_id STRING"
)


def _build_mirror_table(value_schema: str) -> KeyedTable:
    return KeyedTable(
        f"order_id BIGINT, {value_schema}, {CHANGE_ORDER_SCHEMA}",
        ("order_id",),
        CHANGE_ORDER,
    )


ORDER_MIRROR = _build_mirror_table(f"{_ORDER_SCHEMA}, row_values MAP<STRING, STRING>")
STATUS_TOTALS = KeyedTable(
    "site_id BIGINT, status STRING, orders BIGINT, total_amount BIGINT",
    ("site_id", "status"),
)
SALES_DASHBOARD = KeyedTable(
    "day DATE, zone_id BIGINT, orders BIGINT, buyers BIGINT, turnover BIGINT",
    ("day", "zone_id"),
)

_BUYER_ORDERS = KeyedTable(
    "day DATE, zone_id BIGINT, user_id BIGINT, orders BIGINT",
    ("day", "zone_id", "user_id"),
)


def mirror_orders(
    spark: SparkSession, binlog_feed: Source, store: str, run: Run
) -> StreamingQuery:
    """Upsert order changes into a table of current orders. New upstream columns are preserved in `row_values`."""
    changes = extract_keyed_changes(
        binlog_feed.stream(spark), "shop_order", _ORDER_SCHEMA
    )
    return run.each_batch(
        changes,
        lambda batch_df, batch_id: ORDER_MIRROR.at(store).write(
            _get_latest_changes(batch_df), batch_id
        ),
    )


def binlog_order_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored order changes and return a snapshot of the current orders."""
    workspace = Workspace(spark, "mirror_orders")
    await_queries(
        mirror_orders(
            spark,
            create_parquet_source(data_dir, "binlog_feed"),
            workspace.path("orders"),
            Run.once(workspace),
        )
    )
    orders = ORDER_MIRROR.at(workspace.path("orders")).read(spark)
    return orders.withColumnRenamed("es", "changed_ms").drop(
        "row_values", *CHANGE_ORDER
    )


def total_orders_by_status(
    spark: SparkSession, binlog_feed: Source, store: str, run: Run
) -> StreamingQuery:
    """Maintain the order count and total amount per site and status. Groups left without orders are removed."""
    value_schema = "site_id BIGINT, status STRING, amount BIGINT"
    mirror_table = _build_mirror_table(value_schema).at(f"{run.checkpoint}/orders")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        mirror_table.write(_get_latest_changes(batch_df), batch_id)
        grouped_changes = mirror_table.changes(batch_df.sparkSession, batch_id).groupBy(
            "site_id", "status"
        )
        deltas = grouped_changes.agg(
            F.sum("sign").alias("orders"),
            F.expr("sum(sign * coalesce(amount, 0)) AS total_amount"),
        )
        STATUS_TOTALS.at(store).add(
            deltas, batch_id, ["orders", "total_amount"], empty_when="orders = 0"
        )

    return run.each_batch(
        _extract_order_changes(binlog_feed.stream(spark), value_schema), write_batch
    )


def order_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order totals after applying all stored changes."""
    workspace = Workspace(spark, "total_orders_by_status")
    await_queries(
        total_orders_by_status(
            spark,
            create_parquet_source(data_dir, "binlog_feed"),
            workspace.path("totals"),
            Run.once(workspace),
        )
    )
    return STATUS_TOTALS.at(workspace.path("totals")).read(spark)


def feed_sales_board(
    spark: SparkSession, binlog_feed: Source, site_zones: Source, store: str, run: Run
) -> StreamingQuery:
    """Maintain paid orders, buyers and turnover per day and zone. Refunded and deleted orders are retracted.

    The zone is stored with each order, so a retraction applies to the original group even if the site changes zone.
    """
    value_schema = "user_id BIGINT, site_id BIGINT, status STRING, amount BIGINT, created_ms BIGINT"
    mirror_table = _build_mirror_table(f"{value_schema}, zone_id BIGINT").at(
        f"{run.checkpoint}/orders"
    )
    buyers_table = _BUYER_ORDERS.at(f"{run.checkpoint}/buyers")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        zones = get_primary_site_rows(site_zones.read(session), "zone_id")
        mirror_table.write(
            lookup_join(_get_latest_changes(batch_df), zones, ["site_id"]), batch_id
        )
        sales = with_event_day(
            mirror_table.changes(session, batch_id).filter(
                "status IN ('paid', 'shipped')"
            ),
            "created_ms",
        )
        buyer_deltas = (
            sales.filter(SIGNED_IN)
            .groupBy(*buyers_table.key)
            .agg(F.sum("sign").alias("orders"))
        )
        buyers_table.add(buyer_deltas, batch_id, ["orders"], empty_when="orders = 0")
        row_deltas = sales.selectExpr(
            "day", "zone_id", "sign AS orders", "sign * amount AS turnover"
        ).unionByName(
            buyers_table.changes(session, batch_id).selectExpr(
                "day", "zone_id", "sign AS buyers"
            ),
            allowMissingColumns=True,
        )
        metric_cols = ["orders", "buyers", "turnover"]
        deltas = row_deltas.groupBy("day", "zone_id").agg(
            *(F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in metric_cols)
        )
        SALES_DASHBOARD.at(store).add(
            deltas, batch_id, metric_cols, empty_when="orders = 0"
        )

    return run.each_batch(
        _extract_order_changes(binlog_feed.stream(spark), value_schema), write_batch
    )


def zone_sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales dashboard after applying all stored changes."""
    workspace = Workspace(spark, "feed_sales_board")
    sources = create_parquet_source(data_dir, "binlog_feed"), create_parquet_source(
        data_dir, "site_zones"
    )
    await_queries(
        feed_sales_board(spark, *sources, workspace.path("board"), Run.once(workspace))
    )
    return SALES_DASHBOARD.at(workspace.path("board")).read(spark)


def reconcile_payments(
    spark: SparkSession, app_actions: Source, binlog_feed: Source
) -> DataFrame:
    """Reconcile tracked pay actions against database orders to find missing or spurious payment events."""
    payment_counts = (
        app_actions.read(spark)
        .filter("event_type = 'pay' AND order_id > 0")
        .groupBy("order_id")
        .agg(F.count("*").alias("pay_actions"))
    )
    orders = _get_latest_changes(
        _extract_order_changes(binlog_feed.read(spark), "status STRING, amount BIGINT")
    ).filter(f"NOT {DELETED}")
    is_paid = "status IN ('paid', 'shipped', 'refunded')"
    verdict_expr = f"""CASE
        WHEN pay_actions IS NULL THEN 'untracked'
        WHEN es IS NULL THEN 'no_order'
        WHEN {is_paid} THEN 'matched'
        ELSE 'not_paid'
    END"""
    return (
        payment_counts.join(orders, "order_id", "full")
        .filter(f"pay_actions > 0 OR {is_paid}")
        .selectExpr(
            "order_id",
            "coalesce(pay_actions, 0) AS pay_actions",
            "status",
            "amount",
            f"{verdict_expr} AS verdict",
        )
    )


def payment_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored pay actions and orders."""
    return reconcile_payments(
        spark,
        create_parquet_source(data_dir, "app_actions"),
        create_parquet_source(data_dir, "binlog_feed"),
    )


def _extract_order_changes(binlog: DataFrame, value_schema: str) -> DataFrame:
    return extract_keyed_changes(binlog, "shop_order", value_schema).drop(
        "row_values", "arrived_at"
    )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return keep_last(
        changes.withColumnRenamed("id", "order_id"), ["order_id"], CHANGE_ORDER
    )
