"""Unique visitor counts, either exact or estimated from bounded-size HyperLogLog sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import with_event_day
from clickmill.jobs.measures import ACTIONS, BUYERS, VISITORS
from clickmill.jobs.sites import join_site_zones
from clickmill.operators.aggregates import Metrics
from clickmill.sinks.daily import DailyTable
from clickmill.sinks.keyed import KeyedTable
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.live import with_day_watermark, start_metrics_upsert
from clickmill.streaming.run import Run, await_queries
from clickmill.workspace import Workspace

VISITOR_ESTIMATES = KeyedTable(
    "day DATE, site_id BIGINT, actions BIGINT, visitors BIGINT", ("day", "site_id")
)
VISITOR_SKETCHES = DailyTable("day DATE, site_id BIGINT, sketch BINARY")

# 2^14 registers take 16 kB at most and give a standard error of 0.8%.
_VISITOR_SKETCH_SQL = f"hll_sketch_agg({VISITORS['visitors']}, 14)"


def count_site_audiences(spark: SparkSession, app_actions: Source) -> DataFrame:
    """Compute exact daily counts of actions, visitors, buyers and viewed items per site, at any cardinality."""
    viewed_items = {
        "viewed_items": "IF(event_type = 'view' AND merchandise_id > 0, merchandise_id, NULL)"
    }
    metrics = Metrics(("day", "site_id"), ACTIONS, VISITORS | BUYERS | viewed_items)
    return metrics.of(with_event_day(app_actions.read(spark)))


def daily_site_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily audience metrics per site from the stored actions."""
    return count_site_audiences(spark, create_parquet_source(data_dir, "app_actions"))


def estimate_site_visitors(
    spark: SparkSession,
    app_actions: Source,
    store: str,
    run: Run,
    retention: dt.timedelta | None = None,
) -> StreamingQuery:
    """Maintain approximate daily visitor counts per site, with state bounded regardless of visitor cardinality.

    Setting `retention` adds a watermark that expires old days, so state also stays bounded over time.
    """
    metrics = Metrics(
        VISITOR_ESTIMATES.key,
        ACTIONS | {"visitors": f"hll_sketch_estimate({_VISITOR_SKETCH_SQL})"},
    )
    actions = with_day_watermark(with_event_day(app_actions.stream(spark)), retention)
    return start_metrics_upsert(metrics, actions, VISITOR_ESTIMATES.at(store), run)


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all stored actions and return the visitor estimates."""
    workspace = Workspace(spark, "estimate_site_visitors")
    await_queries(
        estimate_site_visitors(
            spark,
            create_parquet_source(data_dir, "app_actions"),
            workspace.path("estimates"),
            Run.once(workspace),
        )
    )
    return VISITOR_ESTIMATES.at(workspace.path("estimates")).read(spark)


def sketch_site_visitors(
    spark: SparkSession, app_actions: Source, sketches: str
) -> None:
    """Write one HyperLogLog visitor sketch per site and day, mergeable across any days and sites."""
    actions = with_event_day(app_actions.read(spark))
    VISITOR_SKETCHES.at(sketches).replace_days(
        actions.groupBy("day", "site_id").agg(
            F.expr(_VISITOR_SKETCH_SQL).alias("sketch")
        )
    )


def estimate_zone_visitors(
    spark: SparkSession, sketches: str, site_zones: Source, days: int = 7
) -> DataFrame:
    """Merge stored sketches to estimate visitors per zone over a rolling window of `days` ending on each active day."""
    site_sketches = join_site_zones(
        VISITOR_SKETCHES.at(sketches).read(spark), site_zones.read(spark)
    )
    return (
        site_sketches.groupBy("day", "zone_id")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("day", "age").alias("day"), "zone_id")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(f"visitors_{days}d"),
            F.min("age").alias("age"),
        )
        .filter("age = 0")
        .drop("age")
    )


def approx_rolling_zone_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sketches from the stored actions and return rolling seven-day visitor estimates per zone."""
    sketches_path = Workspace(spark, "sketch_site_visitors").path("sketches")
    sketch_site_visitors(
        spark, create_parquet_source(data_dir, "app_actions"), sketches_path
    )
    return estimate_zone_visitors(
        spark, sketches_path, create_parquet_source(data_dir, "site_zones")
    )
