"""Running aggregates in keyed tables. Each micro-batch upserts one row per changed key and nothing else."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import MINUTE, SECOND, with_event_day
from clickmill.jobs.measures import ACTIONS, BUYERS, SIGNED_IN, VISITORS
from clickmill.jobs.sites import join_site_zones
from clickmill.operators.aggregates import Metrics
from clickmill.sinks.keyed import KeyedTable
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.buffer import CountBuffer
from clickmill.streaming.live import (
    aggregate_metric_states,
    with_day_watermark,
    start_metrics_upsert,
    upsert_metrics,
)
from clickmill.streaming.run import Run, await_queries
from clickmill.streaming.upkeep import start_periodic_refresh
from clickmill.workspace import Workspace

ZONE_DASHBOARD = KeyedTable(
    "day DATE, zone_id BIGINT, actions BIGINT, visitors BIGINT, buyers BIGINT, paid_orders BIGINT",
    ("day", "zone_id"),
)
SITE_TOTALS = KeyedTable(
    "site_id BIGINT, event_type STRING, actions BIGINT, first_ts BIGINT, last_ts BIGINT",
    ("site_id", "event_type"),
)
ITEM_COUNTS = KeyedTable(
    "merchandise_id BIGINT, actions BIGINT, view_count BIGINT, cart_count BIGINT, order_count BIGINT, pay_count BIGINT",
    ("merchandise_id",),
)
TOP_ITEMS = KeyedTable(
    "day DATE, site_id BIGINT, place INT, merchandise_id BIGINT, viewers BIGINT, view_count BIGINT",
    ("day", "site_id", "place"),
)

_ITEM_VIEWS = KeyedTable(
    "day DATE, site_id BIGINT, merchandise_id BIGINT, viewers BIGINT, view_count BIGINT",
    ("day", "site_id", "merchandise_id"),
)


def feed_zone_board(
    spark: SparkSession,
    app_actions: Source,
    site_zones: Source,
    store: str,
    run: Run,
    retention: dt.timedelta | None = None,
) -> StreamingQuery:
    """Maintain exact daily counts of actions, visitors, buyers and paid orders per zone.

    Late rows always count toward their event day, unless `retention` is set to expire old days and bound the state.
    The dimension is refreshed at the run's interval; actions already counted are not reassigned to other zones.
    """
    paid_orders = {
        "paid_orders": "IF(event_type = 'pay' AND order_id > 0, order_id, NULL)"
    }
    metrics = Metrics(ZONE_DASHBOARD.key, ACTIONS, VISITORS | BUYERS | paid_orders)
    sites = site_zones.read(spark)
    actions = with_day_watermark(with_event_day(app_actions.stream(spark)), retention)
    query = start_metrics_upsert(
        metrics, join_site_zones(actions, sites), ZONE_DASHBOARD.at(store), run
    )
    start_periodic_refresh(sites, query, run.interval)
    return query


def zone_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all stored actions and return the zone dashboard."""
    workspace = Workspace(spark, "feed_zone_board")
    sources = create_parquet_source(data_dir, "app_actions"), create_parquet_source(
        data_dir, "site_zones"
    )
    await_queries(
        feed_zone_board(spark, *sources, workspace.path("board"), Run.once(workspace))
    )
    return ZONE_DASHBOARD.at(workspace.path("board")).read(spark)


def total_sites(
    spark: SparkSession,
    app_actions: Source,
    store: str,
    run: Run,
    publish_every: dt.timedelta = SECOND,
) -> StreamingQuery:
    """Maintain running totals per site and event type, published once per `publish_every` rather than per record."""
    metrics = Metrics(
        SITE_TOTALS.key, ACTIONS | {"first_ts": "min(ts)", "last_ts": "max(ts)"}
    )
    return start_metrics_upsert(
        metrics,
        app_actions.stream(spark),
        SITE_TOTALS.at(store),
        replace(run, interval=publish_every),
    )


def running_site_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all stored actions and return the site totals."""
    workspace = Workspace(spark, "total_sites")
    await_queries(
        total_sites(
            spark,
            create_parquet_source(data_dir, "app_actions"),
            workspace.path("totals"),
            Run.once(workspace),
        )
    )
    return SITE_TOTALS.at(workspace.path("totals")).read(spark)


def count_items(
    spark: SparkSession,
    app_actions: Source,
    store: str,
    run: Run,
    max_rows: int = 1_000_000,
    max_delay: dt.timedelta = 2 * MINUTE,
) -> None:
    """Count views, cart adds, orders and payments per item, flushing the buffer after `max_rows` or `max_delay`."""
    funnel_counts = {
        f"{step}_count": f"count_if(event_type = '{step}')"
        for step in ("view", "cart", "order", "pay")
    }
    buffer = CountBuffer(
        spark,
        Metrics(ITEM_COUNTS.key, ACTIONS | funnel_counts),
        ITEM_COUNTS.at(store),
        run,
        max_rows,
    )
    actions = app_actions.stream(spark).filter("merchandise_id > 0")
    buffer.consume(actions.select("merchandise_id", "event_type"), max_delay)


def buffered_merchandise_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all stored actions and return the item counts."""
    workspace = Workspace(spark, "count_items")
    count_items(
        spark,
        create_parquet_source(data_dir, "app_actions"),
        workspace.path("counts"),
        Run.once(workspace),
    )
    return ITEM_COUNTS.at(workspace.path("counts")).read(spark)


def rank_items(
    spark: SparkSession,
    app_actions: Source,
    store: str,
    run: Run,
    places: int = 10,
    retention: dt.timedelta | None = None,
) -> StreamingQuery:
    """Maintain the daily top-N items per site, ranked by unique viewers and then by view count.

    Counts never decrease, so each batch only ranks the current top items and the items it updated. The table is keyed
    by rank, so an item that drops out is overwritten. Set `retention` to expire old days and bound the state.
    """
    item_views_table = _ITEM_VIEWS.at(f"{run.checkpoint}/item-views")
    metrics = Metrics(
        item_views_table.key, {"view_count": "count(*)"}, {"viewers": "user_id"}
    )
    top_items_table = TOP_ITEMS.at(store)
    rank_window = Window.partitionBy("day", "site_id").orderBy(
        F.desc("viewers"), F.desc("view_count"), "merchandise_id"
    )

    def write_batch(states: DataFrame, batch_id: int) -> None:
        upsert_metrics(metrics, states, batch_id, item_views_table)
        changed = item_views_table.written_in(states.sparkSession, batch_id)
        previous_top = top_items_table.read(
            states.sparkSession, before=batch_id, keys=changed.select("day", "site_id")
        )
        unchanged = previous_top.join(
            changed,
            [
                previous_top[name].eqNullSafe(changed[name])
                for name in item_views_table.key
            ],
            "left_anti",
        )
        candidates = changed.unionByName(
            unchanged.withColumnRenamed("place", "former_place"),
            allowMissingColumns=True,
        )
        ranked = candidates.withColumn(
            "place", F.row_number().over(rank_window)
        ).filter(F.col("place") <= places)
        top_items_table.write(ranked.filter("NOT place <=> former_place"), batch_id)

    view_events = app_actions.stream(spark).filter(
        f"event_type = 'view' AND {SIGNED_IN} AND merchandise_id > 0"
    )
    states = aggregate_metric_states(
        metrics, with_day_watermark(with_event_day(view_events), retention)
    )
    return run.each_batch(states, write_batch, "update")


def top_merchandise_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all stored actions and return the daily top ten items per site by unique viewers."""
    workspace = Workspace(spark, "rank_items")
    await_queries(
        rank_items(
            spark,
            create_parquet_source(data_dir, "app_actions"),
            workspace.path("board"),
            Run.once(workspace),
        )
    )
    return TOP_ITEMS.at(workspace.path("board")).read(spark)
