"""Click stream aggregations and an audit of late-arriving events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import SECOND
from clickmill.operators.aggregates import Metrics, salted_aggregate
from clickmill.operators.ordered import OrderedScan, running_max
from clickmill.sinks.keyed import KeyedTable
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.live import start_metrics_upsert
from clickmill.streaming.replay import replay_in_parts
from clickmill.streaming.run import ALLOWED_DISORDER, Run, Until, await_queries
from clickmill.workspace import Workspace

OFFER_TOTALS = KeyedTable(
    "offer_id BIGINT, click_count BIGINT, tid_count BIGINT, payout_sum BIGINT",
    ("offer_id",),
)

_OFFER_METRICS = Metrics(
    OFFER_TOTALS.key,
    {"click_count": "count(*)", "payout_sum": "coalesce(sum(payout), 0)"},
    {"tid_count": "tid"},
)
_ADVERTISER_AGGREGATES = {
    "click_count": ("count", "*"),
    "priced_count": ("count", "payout"),
    "payout_sum": ("sum", "payout"),
    "payout_min": ("min", "payout"),
    "payout_max": ("max", "payout"),
}


def total_advertisers(
    spark: SparkSession, ad_clicks: Source, salts: int = 8
) -> DataFrame:
    """Aggregate clicks and payouts by advertiser, using salting to spread a skewed key across `salts` tasks."""
    clicks = ad_clicks.read(spark).select("advertiser_id", "payout", "arrived_at")
    totals = salted_aggregate(clicks, ["advertiser_id"], _ADVERTISER_AGGREGATES, salts)
    return totals.withColumn("payout_avg", F.try_divide("payout_sum", "priced_count"))


def skewed_advertiser_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored clicks by advertiser."""
    return total_advertisers(spark, create_parquet_source(data_dir, "ad_clicks"))


def total_offers(
    spark: SparkSession, ad_clicks: Source, store: str, run: Run
) -> StreamingQuery:
    """Maintain exact click counts, distinct tracking id counts and payout totals per offer across restarts."""
    return start_metrics_upsert(
        _OFFER_METRICS, ad_clicks.stream(spark), OFFER_TOTALS.at(store), run
    )


def checkpoint_restart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored clicks by offer in two runs, the second resuming from the first run's checkpoint."""
    workspace = Workspace(spark, "total_offers")
    for clicks in replay_in_parts(
        spark,
        create_parquet_source(data_dir, "ad_clicks"),
        workspace.path("topic"),
        parts=2,
    ):
        await_queries(
            total_offers(
                spark,
                clicks,
                workspace.path("totals"),
                Run.once(workspace, Until.CAUGHT_UP),
            )
        )
    return OFFER_TOTALS.at(workspace.path("totals")).read(spark)


def audit_late_rows(
    spark: SparkSession,
    ad_clicks: Source,
    ad_conversions: Source,
    disorder: dt.timedelta = ALLOWED_DISORDER,
) -> DataFrame:
    """Return rows whose event time is more than `disorder` behind the latest one already seen in their feed."""
    clicks, conversions = (
        source.read(spark)
        .filter("ts IS NOT NULL")
        .select(F.lit(feed).alias("feed"), "tid", "ts", "arrived_at")
        for feed, source in (
            ("ad_clicks", ad_clicks),
            ("ad_conversions", ad_conversions),
        )
    )
    events = clicks.unionByName(conversions).withColumn(
        "copy", F.monotonically_increasing_id()
    )
    # Rows with the same arrival time are scanned in event-time order, so they can't mark each other as late.
    # `copy` only lets a burst of identical rows be split across partitions; its order doesn't affect the result.
    scan = OrderedScan.of(events, ["feed"], ["arrived_at", "ts", "copy"]).add(
        newest_ts=running_max(F.col("ts"))
    )
    events_with_lag = scan.rows.drop("copy").withColumn(
        "behind_seconds", F.try_subtract("newest_ts", "ts")
    )
    return events_with_lag.filter(
        f"behind_seconds IS NULL OR behind_seconds > {disorder // SECOND}"
    )


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored clicks and conversions that arrived late."""
    return audit_late_rows(
        spark,
        create_parquet_source(data_dir, "ad_clicks"),
        create_parquet_source(data_dir, "ad_conversions"),
    )
