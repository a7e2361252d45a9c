"""Sessions, the purchase funnel and retention, computed from stored actions by event time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.functions.times import MINUTE, to_millis, with_event_day
from clickmill.jobs.measures import SIGNED_IN
from clickmill.operators.lookup import lookup_join
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.workspace import Workspace


def cut_sessions(
    spark: SparkSession, app_actions: Source, gap: dt.timedelta = 30 * MINUTE
) -> DataFrame:
    """Sessionize each user's actions, starting a new session after more than `gap` of inactivity.

    Actions in the same gap-sized time bucket always share a session, so they are pre-aggregated to one row
    per user and bucket. This keeps the sort small even for skewed users such as crawlers.
    """
    time_buckets = (
        _read_signed_in_actions(spark, app_actions)
        .groupBy("user_id", F.expr(f"ts div {to_millis(gap) + 1}"))
        .agg(
            F.min(F.struct("ts", "msg_id", "from_type", "site_id")).alias("entry"),
            F.max(F.struct("ts", "msg_id", "event_type")).alias("exit"),
            F.count("*").alias("actions"),
            F.expr("count_if(event_type = 'pay') AS pay_actions"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("start_ms")
    is_same_session = F.col("start_ms") - F.lag("exit.ts").over(
        user_window
    ) <= to_millis(gap)
    return (
        time_buckets.withColumn("start_ms", F.col("entry.ts"))
        .withColumn("session", F.count_if(~is_same_session).over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("entry").alias("entry"),
            F.max("exit").alias("exit"),
            F.sum("actions").alias("actions"),
            F.sum("pay_actions").alias("pay_actions"),
        )
        .selectExpr(
            "user_id",
            "entry.ts AS start_ms",
            "exit.ts AS end_ms",
            "actions",
            "pay_actions",
            "entry.from_type AS entry_from",
            "entry.site_id AS entry_site",
            "exit.event_type AS exit_event",
        )
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user sessions in the stored actions."""
    return cut_sessions(spark, create_parquet_source(data_dir, "app_actions"))


def count_funnel(spark: SparkSession, app_actions: Source) -> DataFrame:
    """Count the users who reach each step of the ordered funnel (view, cart, order, pay) per day and site.

    A user completes the funnel if and only if their first cart after their first view is no later than their
    last order before their last payment. Two aggregations find these four timestamps without sorting events.
    """
    actions = _read_signed_in_actions(spark, app_actions)
    funnel_keys = ["day", "site_id", "user_id"]
    viewers, counts = Workspace(spark, "count_funnel").save_counted(
        actions.filter("event_type IN ('view', 'pay')")
        .groupBy(*funnel_keys)
        .agg(
            F.expr("min(ts) FILTER (WHERE event_type = 'view') AS first_view"),
            F.expr("max(ts) FILTER (WHERE event_type = 'pay') AS last_pay"),
        )
        .filter("first_view IS NOT NULL"),
        rows="true",
    )
    cart_and_order_actions = actions.filter("event_type IN ('cart', 'order')").select(
        *funnel_keys, "msg_id", "event_type", "ts"
    )
    step_times = (
        lookup_join(
            cart_and_order_actions,
            viewers,
            funnel_keys,
            "inner",
            match_nulls=True,
            dimension_rows=counts["rows"],
        )
        .groupBy(*funnel_keys)
        .agg(
            F.expr(
                "min(ts) FILTER (WHERE event_type = 'cart' AND ts >= first_view) AS first_cart"
            ),
            F.expr("max(ts) FILTER (WHERE event_type = 'order') AS last_order"),
            F.expr(
                "max(ts) FILTER (WHERE event_type = 'order' AND ts <= last_pay) AS last_paid_order"
            ),
        )
    )
    return (
        viewers.unionByName(step_times, allowMissingColumns=True)
        .groupBy("day", "site_id")
        .agg(
            F.count("first_view").alias("viewed"),
            F.count("first_cart").alias("carted"),
            F.expr("count_if(first_cart <= last_order) AS ordered"),
            F.expr("count_if(first_cart <= last_paid_order) AS paid"),
        )
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase funnel per day and site for the stored actions."""
    return count_funnel(spark, create_parquet_source(data_dir, "app_actions"))


def measure_retention(spark: SparkSession, app_actions: Source) -> DataFrame:
    """Compute cohort retention: the fraction of each day's new users active on that day and each later day."""
    active_days = (
        _read_signed_in_actions(spark, app_actions).select("user_id", "day").distinct()
    )
    return (
        active_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_after"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
        .select("cohort_day", "days_after", "cohort_size", "active_users", "retention")
    )


def daily_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cohort retention for the stored actions."""
    return measure_retention(spark, create_parquet_source(data_dir, "app_actions"))


def _read_signed_in_actions(spark: SparkSession, app_actions: Source) -> DataFrame:
    return with_event_day(app_actions.read(spark).filter(SIGNED_IN))
