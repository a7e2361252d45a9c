"""Windowed metrics: tumbling windows, hopping windows, rollups of per-second counts and cumulative daily windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    format_interval,
    to_micros,
    is_valid_epoch_millis,
)
from clickmill.jobs.measures import ACTIONS, BUYERS, SIGNED_IN, VISITORS
from clickmill.operators.aggregates import Metrics
from clickmill.operators.dedup import keep_last
from clickmill.sinks.append import AppendTable
from clickmill.sinks.keyed import KeyedTable
from clickmill.sources.source import Source
from clickmill.streaming.cumulative import DailyCumulativeMetrics
from clickmill.streaming.hopping import HoppingCounts
from clickmill.streaming.replay import create_backlog_source
from clickmill.streaming.run import (
    ALLOWED_DISORDER,
    STATE_RETENTION,
    Run,
    await_queries,
)
from clickmill.workspace import Workspace

VIEW_WINDOWS = AppendTable(
    "site_id BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, view_count BIGINT"
)
RECENT_ACTIVITY = KeyedTable(
    "event_type STRING, window_start TIMESTAMP, window_end TIMESTAMP, actions BIGINT, visitors BIGINT",
    ("window_start", "window_end", "event_type"),
)
MINUTE_LOAD = AppendTable(
    "site_id BIGINT, minute_start TIMESTAMP, actions BIGINT, active_seconds INT, peak_per_second BIGINT"
)
DAILY_SITE_AUDIENCE = KeyedTable(
    "site_id BIGINT, day DATE, window_end TIMESTAMP, visitors BIGINT, buyers BIGINT",
    ("day", "site_id"),
)


def count_views(
    spark: SparkSession,
    app_actions: Source,
    output: str,
    run: Run,
    size: dt.timedelta = 10 * MINUTE,
    disorder: dt.timedelta = ALLOWED_DISORDER,
) -> StreamingQuery:
    """Append item view counts per site and tumbling event-time window, once, after a watermark delay of `disorder`."""

    def select_view_events(actions: DataFrame) -> DataFrame:
        views = actions.filter("event_type = 'view'").filter(
            is_valid_epoch_millis("ts")
        )
        return views.selectExpr("site_id", "timestamp_millis(ts) AS event_time")

    views = run.stream_on_clock(spark, app_actions, select_view_events, disorder)
    counts = views.groupBy(
        "site_id", F.window("event_time", format_interval(size))
    ).agg(F.count("*").alias("view_count"))
    counts_with_bounds = counts.withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    )
    return run.append(counts_with_bounds, VIEW_WINDOWS.at(output), emits_on_clock=True)


def tumbling_window_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view counts for the stored actions in ten-minute tumbling windows."""
    workspace = Workspace(spark, "count_views")
    actions = create_backlog_source(workspace, data_dir, "app_actions", "ts")
    await_queries(
        count_views(spark, actions, workspace.path("windows"), Run.once(workspace))
    )
    return VIEW_WINDOWS.at(workspace.path("windows")).read(spark)


def track_recent_activity(
    spark: SparkSession,
    app_actions: Source,
    store: str,
    run: Run,
    size: dt.timedelta = HOUR,
    slide: dt.timedelta = 15 * MINUTE,
    retention: dt.timedelta = STATE_RETENTION,
) -> StreamingQuery:
    """Maintain action and exact visitor counts per event type in hopping arrival-time windows, including open ones."""
    counts = HoppingCounts(("event_type",), VISITORS["visitors"], size, slide)

    def write_batch(states: DataFrame, batch_id: int) -> None:
        activity = counts.windows(states).withColumnsRenamed(
            {"rows": "actions", "new_values": "visitors"}
        )
        RECENT_ACTIVITY.at(store).add(activity, batch_id, ["visitors"])

    return run.each_batch(
        counts.states(app_actions.stream(spark), retention), write_batch, "update"
    )


def hopping_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity metrics for the stored actions in one-hour windows that slide every 15 minutes."""
    workspace = Workspace(spark, "track_recent_activity")
    actions = create_backlog_source(workspace, data_dir, "app_actions", "arrived_at")
    await_queries(
        track_recent_activity(
            spark, actions, workspace.path("windows"), Run.once(workspace)
        )
    )
    return RECENT_ACTIVITY.at(workspace.path("windows")).read(spark)


def roll_up_load(
    spark: SparkSession,
    app_actions: Source,
    output: str,
    run: Run,
    disorder: dt.timedelta = ALLOWED_DISORDER,
) -> StreamingQuery:
    """Append each site's per-minute load by arrival time, rolled up from one-second counts.

    Pre-aggregating by second spreads a hot site across all tasks and leaves at most 60 rows per site and minute.
    """
    arrivals = run.stream_on_clock(
        spark,
        app_actions,
        lambda actions: actions.selectExpr("site_id", "arrived_at AS event_time"),
        disorder,
    )
    per_second_counts = arrivals.groupBy(
        "site_id", F.window("event_time", "1 second")
    ).count()
    per_minute_metrics = per_second_counts.groupBy(
        "site_id", F.window("window", "1 minute")
    ).agg(
        F.sum("count").alias("actions"),
        F.count("*").cast("int").alias("active_seconds"),
        F.max("count").alias("peak_per_second"),
    )
    minute_load = per_minute_metrics.withColumn("minute_start", F.col("window.start"))
    return run.append(minute_load, MINUTE_LOAD.at(output), emits_on_clock=True)


def second_preagg_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load per site and minute for the stored actions."""
    workspace = Workspace(spark, "roll_up_load")
    actions = create_backlog_source(workspace, data_dir, "app_actions", "arrived_at")
    await_queries(
        roll_up_load(spark, actions, workspace.path("minutes"), Run.once(workspace))
    )
    return MINUTE_LOAD.at(workspace.path("minutes")).read(spark)


def define_cumulative_daily_metrics(
    path: str, step: dt.timedelta = HOUR
) -> DailyCumulativeMetrics:
    """Define cumulative action and visitor counts per site, from midnight to each `step` of the day."""
    return DailyCumulativeMetrics(
        Metrics(("site_id",), ACTIONS, VISITORS), "site_id BIGINT", step, path
    )


def draw_day_curves(
    spark: SparkSession,
    app_actions: Source,
    output: str,
    run: Run,
    step: dt.timedelta = HOUR,
) -> StreamingQuery:
    """Maintain each site's cumulative daily action and exact visitor counts, from its first action to end of day."""
    actions = app_actions.stream(spark).select("arrived_at", "site_id", "user_id")
    return run.each_batch(actions, define_cumulative_daily_metrics(output, step).write)


def cumulative_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative daily metrics for the stored actions at hourly steps."""
    workspace = Workspace(spark, "draw_day_curves")
    actions = create_backlog_source(workspace, data_dir, "app_actions", "arrived_at")
    await_queries(
        draw_day_curves(spark, actions, workspace.path("curves"), Run.once(workspace))
    )
    windows = define_cumulative_daily_metrics(workspace.path("curves")).windows.read(
        spark
    )
    window_start_sql = (
        f"timestamp_micros(unix_date(day) * {to_micros(DAY)}) AS window_start"
    )
    return windows.selectExpr(
        "site_id", window_start_sql, "window_end", "actions", "visitors"
    )


def define_audience_changes(
    path: str, step: dt.timedelta = 10 * MINUTE
) -> DailyCumulativeMetrics:
    """Define cumulative daily visitor and buyer counts per site, emitted only at steps where either changes."""
    return DailyCumulativeMetrics(
        Metrics(("site_id",), distinct=VISITORS | BUYERS),
        "site_id BIGINT",
        step,
        path,
        changes_only=True,
    )


def send_changed_figures(
    spark: SparkSession,
    app_actions: Source,
    updates: str,
    store: str,
    run: Run,
    step: dt.timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Upsert a site's cumulative daily visitors and buyers only when they change, and log each change to `updates`."""
    audience_changes = define_audience_changes(updates, step)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        audience_changes.write(batch_df, batch_id)
        changed_windows = audience_changes.windows.written_in(
            batch_df.sparkSession, batch_id
        )
        DAILY_SITE_AUDIENCE.at(store).write(
            keep_last(changed_windows, DAILY_SITE_AUDIENCE.key, ["window_end"]),
            batch_id,
        )

    actions = (
        app_actions.stream(spark)
        .filter(SIGNED_IN)
        .select("arrived_at", "site_id", "user_id", "event_type")
    )
    return run.each_batch(actions, write_batch)


def window_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all stored actions and return the updates emitted for the dashboard store."""
    workspace = Workspace(spark, "send_changed_figures")
    actions = create_backlog_source(workspace, data_dir, "app_actions", "arrived_at")
    await_queries(
        send_changed_figures(
            spark,
            actions,
            workspace.path("updates"),
            workspace.path("store"),
            Run.once(workspace),
        )
    )
    updates = define_audience_changes(workspace.path("updates")).windows.read(spark)
    return updates.select("site_id", "day", "window_end", "visitors", "buyers")
