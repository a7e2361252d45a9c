"""Streaming jobs with per-user state. No single task has to process all rows of a hot key, such as a crawler."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import (
    DAY,
    SECOND,
    arrival_day,
    format_interval,
    to_micros,
    to_millis,
)
from clickmill.jobs.measures import SIGNED_IN
from clickmill.operators.dedup import keep_last
from clickmill.operators.ordered import (
    OrderedScan,
    preceding_max,
    running_max,
    running_sum,
)
from clickmill.sinks.append import AppendTable
from clickmill.sinks.declared import select_schema_columns
from clickmill.sinks.keyed import KeyedTable
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.buckets import STATE_BUCKETS, apply_bucketed_state
from clickmill.streaming.live import deduplicate_stream
from clickmill.streaming.replay import create_backlog_source
from clickmill.streaming.run import (
    ALLOWED_DISORDER,
    STATE_RETENTION,
    Clock,
    Run,
    await_queries,
)
from clickmill.streaming.side_by_side import foreach_paired_batch
from clickmill.streaming.stretches import (
    sort_into_sessions,
    last_index_per_key,
    aggregate_time_segments,
)
from clickmill.workspace import Workspace

FIRST_VISITS = AppendTable(
    "day DATE, user_id BIGINT, msg_id BIGINT, ts BIGINT, site_id BIGINT, event_type STRING, from_type STRING"
)
LAST_ACTIONS = KeyedTable(
    "user_id BIGINT, msg_id BIGINT, ts BIGINT, event_type STRING, site_id BIGINT, merchandise_id BIGINT",
    key=("user_id",),
    version=("ts", "msg_id"),
)
NUMBERED_ACTIONS = AppendTable(
    "msg_id BIGINT, user_id BIGINT, running_count BIGINT, counting_since TIMESTAMP, arrived_at TIMESTAMP"
)
TIMER_FIRINGS = AppendTable("user_id BIGINT, fire_at TIMESTAMP, payload INT")


def keep_first_visits(
    spark: SparkSession,
    app_actions: Source,
    output: str,
    run: Run,
    retention: dt.timedelta = STATE_RETENTION,
) -> StreamingQuery:
    """Append each user's first action of each day, by arrival time.

    A day's deduplication state expires `retention` after the day starts, but never before it ends.
    """
    actions = (
        app_actions.stream(spark)
        .filter(SIGNED_IN)
        .select(
            "user_id",
            "msg_id",
            "arrived_at",
            "ts",
            "site_id",
            "event_type",
            "from_type",
        )
        .withWatermark("arrived_at", format_interval(max(retention, DAY) - DAY))
    )
    first_visits = deduplicate_stream(
        actions,
        [F.window("arrived_at", format_interval(DAY)), "user_id"],
        ["arrived_at", "msg_id"],
    )
    return run.each_batch(
        first_visits.select("*", arrival_day()), FIRST_VISITS.at(output).write, "update"
    )


def first_visit_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first stored action of every day."""
    workspace = Workspace(spark, "keep_first_visits")
    actions = create_backlog_source(workspace, data_dir, "app_actions", "arrived_at")
    await_queries(
        keep_first_visits(spark, actions, workspace.path("visits"), Run.once(workspace))
    )
    return FIRST_VISITS.at(workspace.path("visits")).read(spark)


def keep_last_actions(
    spark: SparkSession, app_actions: Source, store: str, run: Run
) -> StreamingQuery:
    """Upsert each user's latest action by event time. Late-arriving older actions are ignored."""
    table = LAST_ACTIONS.at(store)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(keep_last(batch, table.key, table.version), batch_id)

    actions = app_actions.stream(spark).filter(f"{SIGNED_IN} AND ts IS NOT NULL")
    return run.each_batch(select_schema_columns(actions, table.schema), write_batch)


def last_action_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest stored action."""
    workspace = Workspace(spark, "keep_last_actions")
    await_queries(
        keep_last_actions(
            spark,
            create_parquet_source(data_dir, "app_actions"),
            workspace.path("actions"),
            Run.once(workspace),
        )
    )
    return LAST_ACTIONS.at(workspace.path("actions")).read(spark)


def number_actions(
    spark: SparkSession,
    app_actions: Source,
    output: str,
    run: Run,
    idle: dt.timedelta = STATE_RETENTION,
    buckets: int = STATE_BUCKETS,
) -> StreamingQuery:
    """Append each action with its per-user running count, which resets after `idle` of inactivity.

    The state store only supplies each user's count from before the batch and evicts idle users. The counts come
    from an ordered scan that is spread over all tasks, even for a hot key. Users are grouped into `buckets` state rows.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        NUMBERED_ACTIONS.at(output).write(_assign_running_counts(batch, idle), batch_id)

    actions = (
        app_actions.stream(spark)
        .filter(SIGNED_IN)
        .select("msg_id", "user_id", "arrived_at")
    )
    return foreach_paired_batch(
        run,
        actions,
        _emit_previous_counts(run, actions, idle, buckets),
        write_batch,
        marked_by="is_new",
    )


def idle_state_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored actions with their per-user running counts."""
    workspace = Workspace(spark, "number_actions")
    actions = create_backlog_source(workspace, data_dir, "app_actions", "arrived_at")
    await_queries(
        number_actions(spark, actions, workspace.path("actions"), Run.once(workspace))
    )
    return NUMBERED_ACTIONS.at(workspace.path("actions")).read(spark).drop("arrived_at")


def fire_timers(
    spark: SparkSession,
    app_actions: Source,
    output: str,
    run: Run,
    every: dt.timedelta = 10 * SECOND,
    payload: int = 123,
    disorder: dt.timedelta = dt.timedelta(),
    clock: Clock = Clock.ARRIVAL,
) -> StreamingQuery:
    """Fire one timer per user at the next multiple of `every` after any of their actions.

    `clock` selects either processing time or arrival time, the latter delayed by `disorder` to allow for unevenly
    read shards. Rows without a user only advance the watermark. A pending timer is an open tumbling window: it
    fires once when the window closes, and its state is then evicted.
    """
    run.check_clock(clock)

    def with_event_time(actions: DataFrame) -> DataFrame:
        if clock is Clock.ARRIVAL:
            return actions.selectExpr("user_id", "arrived_at AS event_time")
        heartbeats = (
            spark.readStream.format("rate").load().selectExpr("bigint(NULL) AS user_id")
        )
        return (
            actions.select("user_id")
            .union(heartbeats)
            .withColumn("event_time", F.current_timestamp())
        )

    events = run.stream_on_clock(spark, app_actions, with_event_time, disorder)
    firings = (
        events.groupBy("user_id", F.window("event_time", format_interval(every)))
        .agg(F.count("user_id").alias("times_set"))
        .filter("times_set > 0")
        .select(
            "user_id",
            F.col("window.end").alias("fire_at"),
            F.lit(payload).alias("payload"),
        )
    )
    return run.append(firings, TIMER_FIRINGS.at(output), emits_on_clock=True)


def boundary_timer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-second timer firings triggered by the stored actions."""
    workspace = Workspace(spark, "fire_timers")
    actions = create_backlog_source(workspace, data_dir, "app_actions", "arrived_at")
    await_queries(
        fire_timers(spark, actions, workspace.path("firings"), Run.once(workspace))
    )
    return TIMER_FIRINGS.at(workspace.path("firings")).read(spark)


def _emit_previous_counts(
    run: Run, actions: DataFrame, idle: dt.timedelta, buckets: int
) -> DataFrame:
    """For each user in a batch with existing state, emit the running count at their last action before the batch."""
    gap_us = to_micros(idle)
    allowed_disorder_ms = to_millis(ALLOWED_DISORDER)

    def update_counts(
        state: np.ndarray, new_rows: np.ndarray, watermark: int
    ) -> tuple[np.ndarray, np.ndarray]:
        is_in_batch = np.isin(state["key"], new_rows["key"])
        rows, session_starts = sort_into_sessions(state[is_in_batch], new_rows, gap_us)
        sessions = rows[session_starts]
        sessions["rows"] = np.add.reduceat(rows["rows"], session_starts)
        sessions["last"] = np.maximum.reduceat(rows["last"], session_starts)
        # The watermark delay is `idle`, so the watermark passes a user's last action once they are idle that long.
        sessions["wake"] = (
            np.maximum(sessions["last"] // 1000 + allowed_disorder_ms, watermark + 1)
            + 1
        )
        retained_state = state[~is_in_batch & (state["wake"] > watermark)]
        return (
            np.concatenate(
                [retained_state, sessions[np.unique(last_index_per_key(sessions))]]
            ),
            state[is_in_batch],
        )

    segments = aggregate_time_segments(actions, "user_id", idle).withWatermark(
        "event_time", format_interval(idle)
    )
    return apply_bucketed_state(
        run, segments, update_counts, buckets=buckets
    ).selectExpr(
        "key AS user_id",
        "rows AS running_count",
        "timestamp_micros(first) AS counting_since",
        "timestamp_micros(last) AS arrived_at",
    )


def _assign_running_counts(batch: DataFrame, idle: dt.timedelta) -> DataFrame:
    """Assign a running count to each `is_new` action, resuming from the user's state row, which sorts first."""
    session_start_expr = f"""IF(previous IS NULL OR unix_micros(arrived_at) - previous >= {to_micros(idle)},
        struct(place, coalesce(running_count, 1) AS count, coalesce(counting_since, arrived_at) AS since), NULL)"""
    scan = (
        OrderedScan.of(batch, ["user_id"], ["is_new", "arrived_at", "msg_id"])
        .add(
            place=running_sum(F.lit(1)),
            previous=preceding_max(F.unix_micros("arrived_at")),
        )
        .add(start=running_max(F.expr(session_start_expr)))
    )
    return scan.rows.filter("is_new").withColumns(
        {
            "running_count": F.expr("start.count + place - start.place"),
            "counting_since": F.col("start.since"),
        }
    )
