"""Alerts for orders that remain unpaid after a payment timeout."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import MINUTE, to_micros
from clickmill.sinks.append import AppendTable
from clickmill.sources.source import Source
from clickmill.streaming.buckets import STATE_BUCKETS, apply_bucketed_state
from clickmill.streaming.replay import create_backlog_source
from clickmill.streaming.run import STATE_RETENTION, Clock, Run, await_queries
from clickmill.streaming.stretches import (
    sort_into_sessions,
    last_index_per_key,
    aggregate_time_segments,
)
from clickmill.workspace import Workspace

_NO_DEADLINE = 2**62

ALERTS = AppendTable(
    "msg_id BIGINT, order_id BIGINT, user_id BIGINT, site_id BIGINT, due_at TIMESTAMP"
)


def alert_unpaid_orders(
    spark: SparkSession,
    app_actions: Source,
    output: str,
    run: Run,
    wait: dt.timedelta = 30 * MINUTE,
    clock: Clock = Clock.ARRIVAL,
    retention: dt.timedelta = STATE_RETENTION,
    buckets: int = STATE_BUCKETS,
) -> StreamingQuery:
    """Append an alert for each order that is still unpaid `wait` after its first order action arrived.

    A payment counts even if it arrives before its order. An order's state expires after `retention` of inactivity.
    Tracked orders are grouped into `buckets` state rows.
    """
    if wait > retention:
        raise ValueError("orders would be forgotten before their alerts are due")
    run.check_clock(clock)
    if clock is Clock.WALL:
        segments = _aggregate_order_actions(app_actions.stream(spark), retention)
        watermark_delay = dt.timedelta()
    else:
        # Delay the watermark by the retention period so that no relevant action is dropped as late data.
        watermark_delay = retention
        segments = run.stream_on_clock(
            spark,
            app_actions,
            lambda actions: _aggregate_order_actions(actions, retention),
            watermark_delay,
        )
    # Referencing `event_time` prevents predicate pushdown past the watermark, which must see all actions.
    orders = (
        segments.filter("key > 0 OR event_time IS NULL")
        .drop("rows")
        .withColumn("is_settled", F.lit(0))
    )
    timers = _OrderStateTimers(
        to_micros(wait), to_micros(retention), to_micros(watermark_delay)
    )
    alerts = apply_bucketed_state(
        run, orders, timers.advance, clock, buckets
    ).selectExpr(
        "order_message AS msg_id",
        "key AS order_id",
        "IF(has_user = 1, user_id, NULL) AS user_id",
        "IF(has_site = 1, site_id, NULL) AS site_id",
        f"timestamp_micros(ordered + {timers.wait}) AS due_at",
    )
    return run.append(alerts, ALERTS.at(output), emits_on_clock=True)


def unpaid_order_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders that were not paid within 30 minutes."""
    workspace = Workspace(spark, "alert_unpaid_orders")
    actions = create_backlog_source(workspace, data_dir, "app_actions", "arrived_at")
    await_queries(
        alert_unpaid_orders(
            spark, actions, workspace.path("alerts"), Run.once(workspace)
        )
    )
    return ALERTS.at(workspace.path("alerts")).read(spark)


def _aggregate_order_actions(actions: DataFrame, retention: dt.timedelta) -> DataFrame:
    """Pre-aggregate order and pay actions by order id. All other actions get key 0 and only advance the watermark."""
    is_order = F.col("event_type") == "order"
    is_pay = F.col("event_type") == "pay"
    arrival_us = F.unix_micros("arrived_at")
    order_columns = {
        "ordered": arrival_us,
        "order_message": F.col("msg_id"),
        "user_id": F.expr("coalesce(user_id, 0)"),
        "has_user": F.expr("int(user_id IS NOT NULL)"),
        "site_id": F.expr("coalesce(site_id, 0)"),
        "has_site": F.expr("int(site_id IS NOT NULL)"),
    }
    return aggregate_time_segments(
        actions,
        F.when(
            (is_order | is_pay) & (F.col("order_id") > 0), F.col("order_id")
        ).otherwise(0),
        retention,
        paid=F.when(is_pay, arrival_us),
        **{name: F.when(is_order, column) for name, column in order_columns.items()},
    ).fillna(
        dict.fromkeys(order_columns, 0)
        | {"ordered": _NO_DEADLINE, "paid": _NO_DEADLINE}
    )


@dataclass(frozen=True)
class _OrderStateTimers:
    """Payment deadlines and state expiry for orders. Durations are in microseconds; `lag` is the watermark delay."""

    wait: int
    retention: int
    lag: int

    def advance(
        self, state: np.ndarray, new_rows: np.ndarray, clock_ms: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the orders to keep in state and the orders whose alerts are due."""
        orders = self._take_in(state, new_rows)
        now = clock_ms * 1000 + self.lag
        latest_indices = last_index_per_key(orders)
        due_at = orders["ordered"] + self.wait
        is_unpaid = (orders["is_settled"] == 0) & (orders["paid"] >= due_at)
        is_due = due_at <= np.maximum(now, orders["last"][latest_indices])
        orders["is_settled"] |= is_due
        timeout_at = np.where(
            is_unpaid & ~is_due, due_at, orders["last"] + self.retention
        )
        orders["wake"] = -((self.lag - timeout_at) // 1000)
        return (
            orders[(latest_indices == np.arange(len(orders))) & (timeout_at > now)],
            orders[is_unpaid & is_due],
        )

    def _take_in(self, state: np.ndarray, new_rows: np.ndarray) -> np.ndarray:
        """Merge new actions into each order's state, starting a new entry after any gap long enough to expire it."""
        rows, session_starts = sort_into_sessions(state, new_rows, self.retention)
        session_ids = np.searchsorted(
            session_starts, np.arange(len(rows)), side="right"
        )
        orders = rows[
            np.lexsort((rows["order_message"], rows["ordered"], session_ids))[
                session_starts
            ]
        ]
        orders["last"] = np.maximum.reduceat(rows["last"], session_starts)
        orders["paid"] = np.minimum.reduceat(rows["paid"], session_starts)
        orders["is_settled"] = rows["is_settled"][session_starts]
        return orders
