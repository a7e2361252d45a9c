"""Validate and repair streaming metrics: batch reconciliation, late-data analysis, backfills and hot key detection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    utc_midnight,
    to_millis,
    with_event_day,
)
from clickmill.jobs.measures import ACTIONS, VISITORS
from clickmill.operators.aggregates import Metrics
from clickmill.operators.heavy_hitters import find_heavy_hitters
from clickmill.sinks.daily import DailyTable, DateRange
from clickmill.sinks.keyed import KeyedTable
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.live import start_metrics_upsert
from clickmill.streaming.run import (
    ALLOWED_DISORDER,
    STATE_RETENTION,
    Run,
    await_queries,
)
from clickmill.workspace import Workspace

_SITE_METRICS = Metrics(("day", "site_id"), ACTIONS, VISITORS)
_EVENT_METRICS = Metrics(("day", "event_type"), ACTIONS, VISITORS)
_EVENT_METRICS_SCHEMA = "day DATE, event_type STRING, actions BIGINT, visitors BIGINT"

DAILY_SITE_METRICS = DailyTable(
    "day DATE, site_id BIGINT, actions BIGINT, visitors BIGINT"
)
LIVE_METRICS = KeyedTable(_EVENT_METRICS_SCHEMA, _EVENT_METRICS.keys)
BATCH_METRICS = DailyTable(_EVENT_METRICS_SCHEMA)


def replay_day(
    spark: SparkSession, app_actions: Source, store: str, day: dt.date
) -> None:
    """Recompute one day's site metrics by replaying from its UTC midnight, and overwrite only that day.

    The replay reads by arrival time and is stateless, so it is unaffected by any failure in a streaming job.
    """
    date_range = DateRange(day, day)
    actions = with_event_day(
        app_actions.starting_at(utc_midnight(day)).read(spark)
    ).filter(date_range.include())
    DAILY_SITE_METRICS.at(store).replace_days(_SITE_METRICS.of(actions), date_range)


def midnight_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the latest day of the stored actions and return its metrics."""
    store = Workspace(spark, "replay_day").path("figures")
    actions = create_parquet_source(data_dir, "app_actions")
    latest_day = actions.latest_arrival_day(spark)
    replay_day(spark, actions, store, latest_day)
    return DAILY_SITE_METRICS.at(store).read(spark).filter(F.col("day") == latest_day)


def count_days_live(
    spark: SparkSession,
    app_actions: Source,
    live: str,
    run: Run,
    grace: dt.timedelta = ALLOWED_DISORDER,
) -> StreamingQuery:
    """Maintain daily actions and visitors per event type, dropping rows arriving `grace` or more after end of day."""
    cutoff_sql = f"(unix_date(day) + 1L) * {to_micros(DAY)} + {to_micros(grace)}"
    actions = with_event_day(app_actions.stream(spark)).filter(
        f"unix_micros(arrived_at) < {cutoff_sql}"
    )
    return start_metrics_upsert(_EVENT_METRICS, actions, LIVE_METRICS.at(live), run)


def count_days_in_batch(spark: SparkSession, app_actions: Source, batch: str) -> None:
    """Write the same daily metrics as the streaming job, including all late-arriving rows."""
    BATCH_METRICS.at(batch).replace_days(
        _EVENT_METRICS.of(with_event_day(app_actions.read(spark)))
    )


def compare_live_with_batch(spark: SparkSession, live: str, batch: str) -> DataFrame:
    """Return the stored streaming and batch metrics side by side, with the number of actions the stream missed."""
    tables = {"live": LIVE_METRICS.at(live), "batch": BATCH_METRICS.at(batch)}
    live_df, batch_df = (
        table.read(spark).withColumn("side", F.lit(side))
        for side, table in tables.items()
    )
    action_aggs, visitor_aggs = (
        [
            F.expr(f"sum(IF(side = '{side}', {metric}, 0)) AS {side}_{metric}")
            for side in tables
        ]
        for metric in ("actions", "visitors")
    )
    missed_actions = F.expr(
        "sum(IF(side = 'batch', actions, -actions)) AS missed_actions"
    )
    return (
        live_df.unionByName(batch_df)
        .groupBy(*_EVENT_METRICS.keys)
        .agg(*action_aggs, missed_actions, *visitor_aggs)
    )


def stream_batch_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored actions in both streaming and batch mode and return the comparison."""
    workspace = Workspace(spark, "count_days")
    actions = create_parquet_source(data_dir, "app_actions")
    live_query = count_days_live(
        spark, actions, workspace.path("live"), Run.once(workspace)
    )
    count_days_in_batch(spark, actions, workspace.path("batch"))
    await_queries(live_query)
    return compare_live_with_batch(
        spark, workspace.path("live"), workspace.path("batch")
    )


def weigh_grace_periods(
    spark: SparkSession,
    app_actions: Source,
    graces: tuple[dt.timedelta, ...] = (
        10 * SECOND,
        MINUTE,
        ALLOWED_DISORDER,
        10 * MINUTE,
        HOUR,
        STATE_RETENTION,
    ),
) -> DataFrame:
    """Report the daily count and share of actions delayed beyond each of `graces`, to help choose a grace period."""
    delays = with_event_day(app_actions.read(spark)).selectExpr(
        "day", "unix_millis(arrived_at) - ts AS delay"
    )
    late_counts_sql = ", ".join(
        f"({to_millis(grace)}L, count_if(delay > {to_millis(grace)}))"
        for grace in graces
    )
    return (
        delays.groupBy("day")
        .agg(F.count("*").alias("actions"), F.expr(f"array({late_counts_sql}) AS late"))
        .selectExpr("day", "actions", "inline(late) AS (grace_ms, late_actions)")
        .withColumn("late_share", F.col("late_actions") / F.col("actions"))
    )


def grace_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arrival rates of the stored actions for the default grace periods."""
    return weigh_grace_periods(spark, create_parquet_source(data_dir, "app_actions"))


def find_hot_keys(
    spark: SparkSession,
    app_actions: Source,
    columns: tuple[str, ...] = ("site_id", "user_id", "merchandise_id", "groupon_id"),
    share: float = 0.01,
) -> DataFrame:
    """Find the values in each column that account for at least `share` of all actions and can cause data skew."""
    return find_heavy_hitters(app_actions.read(spark), columns, share)


def hot_key_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys in the stored actions."""
    return find_hot_keys(spark, create_parquet_source(data_dir, "app_actions"))
