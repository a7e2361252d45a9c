"""Diagnostics for the tracking servers and their topic: raw log audits, response times and hot shards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.formats.delimited import with_fields
from clickmill.functions.times import DAY, arrival_day, utc_midnight
from clickmill.jobs.weblog.records import LOG_FIELDS, field_sql, with_query_string
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source

# The rank error of an approximate percentile is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2000


def scan_raw_log(
    spark: SparkSession,
    access_log: Source,
    start: dt.datetime,
    end: dt.datetime,
    piece: str,
) -> DataFrame:
    """Return raw lines that arrived in [`start`, `end`) and have `piece` as a complete query-string entry.

    This is a bounded batch read, so it terminates on its own and does not advance any consumer's offsets.
    """
    log = access_log.unparsed().starting_at(start).read(spark, end)
    candidates = with_query_string(log.filter(F.col("log_line").contains(piece)))
    return candidates.filter(
        F.array_contains(F.split("query_string", "&"), piece)
    ).select("msg_id", "arrived_at", "shard", "log_line")


def raw_adhoc_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw item view lines for the last complete day in the stored log."""
    access_log = create_parquet_source(data_dir, "access_log")
    end = utc_midnight(access_log.latest_arrival_day(spark))
    return scan_raw_log(spark, access_log, end - DAY, end, "eventType=view")


def estimate_response_times(spark: SparkSession, access_log: Source) -> DataFrame:
    """Estimate each server's daily p50, p95 and p99 response times using bounded-size quantile sketches."""
    request_time = field_sql("request_time")
    return (
        with_fields(access_log.read(spark), "log_line")
        .filter(
            rf"array_size(fields) = {len(LOG_FIELDS)} AND {request_time} RLIKE r'\A[0-9]+(\.[0-9]+)?\z'"
        )
        .withColumn("seconds", F.expr(request_time).cast("double"))
        .groupBy(
            arrival_day(), F.expr(field_sql("upstream_addr")).alias("upstream_addr")
        )
        .agg(
            F.count("*").alias("requests"),
            F.percentile_approx(
                "seconds", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY
            ).alias("p"),
            F.max("seconds").alias("max_seconds"),
        )
        .selectExpr(
            "day",
            "upstream_addr",
            "requests",
            "p[0] AS p50",
            "p[1] AS p95",
            "p[2] AS p99",
            "max_seconds",
        )
    )


def request_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response time percentiles for the stored log."""
    return estimate_response_times(spark, create_parquet_source(data_dir, "access_log"))


def report_hot_shards(spark: SparkSession, access_log: Source) -> DataFrame:
    """Compare each shard's daily load with that day's mean and report the shard's most frequent key."""
    key_counts = (
        access_log.unparsed()
        .read(spark)
        .groupBy(arrival_day(), "shard", "msg_key")
        .count()
    )
    shard_stats = key_counts.groupBy("day", "shard").agg(
        F.sum("count").alias("messages"),
        F.count("msg_key").alias("distinct_keys"),
        F.expr(
            "min(struct(-count AS lightness, msg_key)) FILTER (WHERE msg_key IS NOT NULL)"
        ).alias("top"),
    )
    return shard_stats.select(
        "day",
        "shard",
        "messages",
        (F.col("messages") / F.avg("messages").over(Window.partitionBy("day"))).alias(
            "load_ratio"
        ),
        "distinct_keys",
        F.col("top.msg_key").alias("top_key"),
        F.expr("coalesce(-top.lightness, 0)").alias("top_key_messages"),
    )


def shard_hotspot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shard loads of the stored log."""
    return report_hot_shards(spark, create_parquet_source(data_dir, "access_log"))
