"""Attribute conversions to clicks with the same tracking id in the preceding ten minutes. Times are epoch seconds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import MINUTE, SECOND, is_valid_epoch_seconds, utc_day
from clickmill.operators.dedup import keep_first
from clickmill.operators.intervals import IntervalJoin, mark_followed
from clickmill.operators.ordered import as_of_join
from clickmill.plans.skew import find_hot_keys
from clickmill.sinks.append import AppendTable
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.run import ALLOWED_DISORDER, Run, await_queries
from clickmill.workspace import Workspace

ATTRIBUTION_WINDOW = 10 * MINUTE

MATCHES = AppendTable(
    "conversion_id BIGINT, tid BIGINT, conversion_ts BIGINT, click_ts BIGINT, label STRING"
)


def match_conversions(
    spark: SparkSession,
    ad_conversions: Source,
    ad_clicks: Source,
    output: str,
    run: Run,
    window: dt.timedelta = ATTRIBUTION_WINDOW,
    disorder: dt.timedelta = ALLOWED_DISORDER,
    hot_tids: tuple[int, ...] = (),
) -> StreamingQuery:
    """Join each conversion to every click in the preceding `window`, appending matches as soon as both arrive.

    Rows that arrive more than `disorder` out of order may go unmatched; the backfill recovers those matches.
    `hot_tids` lists skewed tracking ids with too many clicks for one task, such as a stuck id. The state layout
    depends on `hot_tids` and `window`, so resuming from a checkpoint fails if either has changed.
    """
    run.pin(spark, "hot_tids", sorted(set(hot_tids)))
    run.pin(spark, "window", window)
    conversions = ad_conversions.stream(spark).selectExpr(
        "conversion_id", "tid", "ts AS conversion_ts"
    )
    clicks = ad_clicks.stream(spark).selectExpr("tid", "ts AS click_ts")
    matches = IntervalJoin("tid", "conversion_ts", "click_ts", window).of_streams(
        conversions, clicks, disorder, hot_tids
    )
    return run.append(
        matches.withColumn("label", F.concat_ws(" : ", "conversion_id", "tid")),
        MATCHES.at(output),
    )


def conversion_interval_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored conversions and clicks and return their matches."""
    workspace = Workspace(spark, "match_conversions")
    conversions, clicks = _stored(data_dir)
    hot_tids = find_hot_keys(clicks.read(spark), "tid")
    await_queries(
        match_conversions(
            spark,
            conversions,
            clicks,
            workspace.path("matches"),
            Run.once(workspace),
            hot_tids=hot_tids,
        )
    )
    return MATCHES.at(workspace.path("matches")).read(spark)


def backfill_matches(
    spark: SparkSession,
    ad_conversions: Source,
    ad_clicks: Source,
    window: dt.timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Join stored conversions to every click in the preceding `window`, regardless of arrival time."""
    conversions = ad_conversions.read(spark).selectExpr(
        "conversion_id", "tid", "ts AS conversion_ts"
    )
    clicks = ad_clicks.read(spark).withColumnRenamed("ts", "click_ts")
    matches = IntervalJoin("tid", "conversion_ts", "click_ts", window).of_tables(
        conversions, clicks
    )
    time_exprs = (
        "conversion_ts",
        "click_ts",
        "conversion_ts - click_ts AS lag_seconds",
    )
    return matches.selectExpr(
        "conversion_id",
        "tid",
        *time_exprs,
        "offer_id",
        "advertiser_id",
        "payout",
        "gid",
        "acid",
    )


def conversion_attribution_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches between the stored conversions and clicks."""
    return backfill_matches(spark, *_stored(data_dir))


def credit_last_clicks(
    spark: SparkSession,
    ad_conversions: Source,
    ad_clicks: Source,
    window: dt.timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Attribute each deduplicated conversion to its latest click in the `window`, keeping unmatched conversions.

    Ties within the same second are broken by highest payout, then by lowest offer id and advertiser id.
    """
    raw_conversions = ad_conversions.read(spark).selectExpr(
        "conversion_id AS row_id", "tid", "ts"
    )
    conversions = keep_first(
        raw_conversions, ["row_id"], [F.isnull("ts"), "ts", F.isnull("tid"), "tid"]
    )
    clicks = ad_clicks.read(spark).filter("tid IS NOT NULL AND ts IS NOT NULL")
    # Bitwise NOT reverses the id order so the lowest id ranks highest, while nulls still rank lowest.
    rank_expr = (
        "struct(ts, payout, ~offer_id AS offer, ~advertiser_id AS advertiser) AS click"
    )
    # `row_id` only lets a burst of same-second clicks be split across partitions; its order doesn't affect the result.
    ranked_clicks = clicks.selectExpr(
        "tid", "ts", "monotonically_increasing_id() AS row_id", rank_expr
    )
    joined = as_of_join(conversions, ranked_clicks, "tid", "ts", "row_id", "click")
    attributed = joined.withColumn(
        "click",
        F.expr(f"IF(try_subtract(ts, click.ts) <= {window // SECOND}, click, NULL)"),
    )
    return attributed.selectExpr(
        "row_id AS conversion_id",
        "tid",
        "ts AS conversion_ts",
        "click IS NOT NULL AS attributed",
        "click.ts AS click_ts",
        "~click.offer AS offer_id",
        "~click.advertiser AS advertiser_id",
        "click.payout",
    )


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each stored conversion to its last click."""
    return credit_last_clicks(spark, *_stored(data_dir))


def with_converted(
    clicks: DataFrame, conversions: DataFrame, window: dt.timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Keep clicks with a valid timestamp, adding `day` and a `converted` flag for a conversion within `window`."""
    valid_clicks = clicks.filter(is_valid_epoch_seconds("ts")).withColumn(
        "day", utc_day("ts * 1000")
    )
    return mark_followed(valid_clicks, conversions, "tid", "ts", window, "converted")


def report_offers(
    spark: SparkSession,
    ad_conversions: Source,
    ad_clicks: Source,
    window: dt.timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Aggregate clicks, converted clicks and their payout by day, advertiser and offer, deduplicating resent clicks."""
    clicks = (
        with_converted(ad_clicks.read(spark), ad_conversions.read(spark), window)
        .drop("arrived_at")
        .distinct()
    )
    return clicks.groupBy("day", "advertiser_id", "offer_id").agg(
        F.count("*").alias("click_count"),
        F.count_if("converted").alias("converted_count"),
        F.expr("count_if(converted) / count(*) AS conversion_rate"),
        F.expr("coalesce(sum(payout) FILTER (WHERE converted), 0) AS converted_payout"),
    )


def offer_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer conversion report for the stored clicks."""
    return report_offers(spark, *_stored(data_dir))


def _stored(data_dir: str) -> tuple[Source, Source]:
    return create_parquet_source(data_dir, "ad_conversions"), create_parquet_source(
        data_dir, "ad_clicks"
    )
