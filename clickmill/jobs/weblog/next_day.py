"""Batch job that builds the daily site report from archived logs, reusing the streaming cleaning logic."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.times import with_event_day
from clickmill.jobs.measures import ACTIONS, PAY_ACTIONS, VISITORS
from clickmill.jobs.sites import get_primary_site_rows
from clickmill.jobs.weblog.records import CLICK_PARAMS, TRACKING_HOST, click_records
from clickmill.operators.aggregates import Metrics
from clickmill.operators.lookup import lookup_join
from clickmill.sinks.append import AppendTable
from clickmill.sinks.daily import DailyTable, DateRange
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import ARRIVAL_FOLDER, Source
from clickmill.workspace import Workspace

CLICK_DETAIL = DailyTable(
    "day DATE, ts BIGINT, "
    + ", ".join(f"{param.column} {param.type}" for param in CLICK_PARAMS)
)
DAILY_SITE_REPORT = DailyTable(
    "day DATE, site_id BIGINT, site_name STRING, zone_id BIGINT, actions BIGINT, visitors BIGINT, pay_actions BIGINT"
)

_SITE_METRICS = Metrics(("day", "site_id"), ACTIONS | PAY_ACTIONS, VISITORS)
# Event dates in each arrival partition of the archive. `state` is a hash of the host and the partition's file paths.
_PARTITION_INDEX = AppendTable("state STRING, days ARRAY<DATE>")


def build_daily_report(
    spark: SparkSession,
    access_log: Source,
    site_zones: Source,
    detail: str,
    report: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    host: str = TRACKING_HOST,
) -> None:
    """Write the cleaned clicks and the site report for a date range, by default all dates in the log.

    Lines are deduplicated and assigned to their event date, however late they arrived.
    A rerun overwrites only the dates it covers. Archives are pruned to the partitions containing those dates.
    """
    date_range = DateRange(first_day or dt.date.min, last_day or dt.date.max)
    requested_range = date_range if first_day or last_day else None
    log = access_log.read(spark)
    if requested_range and ARRIVAL_FOLDER in log.columns:
        log = log.filter(
            F.col(ARRIVAL_FOLDER).isin(
                find_arrival_partitions(log, date_range, host, f"{detail}/arrivals")
            )
        )
    # Deduplicate on a hash to avoid shuffling the full log line.
    log = log.withColumn("digest", F.expr("unhex(sha2(log_line, 256))"))
    clicks = (
        with_event_day(click_records(log, host, keep=["digest"]).drop("tss"))
        .filter(date_range.include())
        .distinct()
    )
    written_days = CLICK_DETAIL.at(detail).replace_days(clicks, requested_range)
    site_metrics = _SITE_METRICS.of(
        CLICK_DETAIL.at(detail).read(spark).filter(F.col("day").isin(written_days))
    )
    sites = get_primary_site_rows(site_zones.read(spark), "site_name", "zone_id")
    DAILY_SITE_REPORT.at(report).replace_days(
        lookup_join(site_metrics, sites, ["site_id"]), requested_range
    )


def find_arrival_partitions(
    archive: DataFrame, date_range: DateRange, host: str, index_path: str
) -> list[dt.date]:
    """Return the arrival dates of partitions containing clicks in `date_range`, including late arrivals.

    A partition is scanned once each time its file list changes, and its event dates are indexed at `index_path`.
    """
    spark = archive.sparkSession
    index_table = _PARTITION_INDEX.at(index_path)
    paths_by_day = defaultdict(list)
    for path in sorted(archive.inputFiles()):
        paths_by_day[
            dt.date.fromisoformat(re.findall(f"/{ARRIVAL_FOLDER}=([^/]+)/", path)[-1])
        ].append(path)
    partitions_by_digest = {
        hashlib.sha256(repr((host, paths)).encode()).hexdigest(): day
        for day, paths in paths_by_day.items()
    }
    if new_digests := partitions_by_digest.keys() - {
        digest for (digest,) in index_table.read(spark).select("state").collect()
    }:
        digests_by_partition = F.create_map(
            *(
                F.lit(item)
                for digest in new_digests
                for item in (partitions_by_digest[digest], digest)
            )
        )
        unindexed_lines = archive.withColumn(
            "state", digests_by_partition[F.col(ARRIVAL_FOLDER)]
        ).filter("state IS NOT NULL")
        event_days = with_event_day(
            click_records(unindexed_lines, host, keep=["state"])
        ).select("state", "day")
        index_entries = event_days.unionByName(
            spark.range(1).select(
                F.explode(F.map_values(digests_by_partition)).alias("state")
            ),
            True,
        )
        index_table.append(
            index_entries.groupBy("state").agg(F.collect_set("day").alias("days"))
        )
    matching_digests = (
        index_table.read(spark)
        .select("state", F.explode("days").alias("day"))
        .filter(date_range.include())
        .select("state")
    )
    return sorted(
        partitions_by_digest[digest]
        for (digest,) in matching_digests.distinct().collect()
        if digest in partitions_by_digest
    )


def next_day_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site report for all days of the stored log and return it."""
    workspace = Workspace(spark, "build_daily_report")
    sources = create_parquet_source(data_dir, "access_log"), create_parquet_source(
        data_dir, "site_zones"
    )
    build_daily_report(
        spark, *sources, workspace.path("detail"), workspace.path("report")
    )
    return DAILY_SITE_REPORT.at(workspace.path("report")).read(spark)
