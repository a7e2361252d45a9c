"""Enrich actions with site columns using a processing-time lookup, a cached snapshot, or retroactive upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.catalog import ensure_database, ensure_table
from clickmill.formats.changelog import CHANGE_ORDER, CHANGE_ORDER_SCHEMA
from clickmill.functions.times import MINUTE, floor_time, to_micros, format_utc_sql
from clickmill.jobs.measures import NOT_STAFF
from clickmill.jobs.sites import (
    SITE_COLUMNS,
    VALID_SITE_ID,
    get_primary_site_rows,
    extract_site_changes,
)
from clickmill.jobs.widening.clicks import decode_clicks
from clickmill.operators.dedup import keep_last
from clickmill.operators.intervals import min_over_active_intervals
from clickmill.operators.lookup import lookup_join
from clickmill.plans.reuse import cached
from clickmill.sinks.append import AppendTable
from clickmill.sinks.keyed import DELETED, KeyedTable
from clickmill.sinks.topic import publish_upserts
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.run import Run, await_queries
from clickmill.streaming.side_by_side import foreach_paired_batch
from clickmill.workspace import Workspace

_SITE_VERSION_SCHEMA = f"mapping_id BIGINT, {SITE_COLUMNS}, {CHANGE_ORDER_SCHEMA}"
_SITE_HISTORY = AppendTable(
    f"{_SITE_VERSION_SCHEMA}, arrived_at TIMESTAMP, {DELETED} BOOLEAN"
)
_SITE_SNAPSHOTS = AppendTable(f"{SITE_COLUMNS}, since BIGINT")
_CHANGED_SITES = KeyedTable(_SITE_VERSION_SCHEMA, ("mapping_id",), CHANGE_ORDER)
_ALWAYS, _FOREVER = -(2**63), 2**63 - 1

NAMED_CLICKS = AppendTable(
    "msg_id BIGINT, tss STRING, user_id BIGINT, event_type STRING, site_id BIGINT, site_name STRING"
)
CACHED_LOOKUPS = AppendTable(
    "msg_id BIGINT, site_id BIGINT, loaded_at TIMESTAMP, site_name STRING, zone_id BIGINT"
)
WIDENED_ACTIONS = KeyedTable(
    f"msg_id BIGINT, user_id BIGINT, {SITE_COLUMNS}",
    ("msg_id",),
    clustered_by=("site_id",),
)


def look_up_site_names(
    spark: SparkSession,
    action_feed: Source,
    site_zones: Source,
    output: str,
    run: Run,
    database: str = "clickmill",
) -> StreamingQuery:
    """Append each customer click with its site name, looked up in the dimension at processing time.

    The source and sink are registered in the catalog as `action_feed` and `named_clicks` in `database`.
    A click produces one output row per matching dimension row. Written rows are never updated.
    """
    sink = NAMED_CLICKS.at(output)
    ensure_database(spark, database)
    ensure_table(spark, f"{database}.action_feed", action_feed)
    ensure_table(spark, f"{database}.named_clicks", sink.as_source(spark))
    clicks = (
        decode_clicks(
            action_feed.stream(spark),
            "ts BIGINT, userId BIGINT, eventType STRING, siteId BIGINT",
        )
        .filter(NOT_STAFF)
        .selectExpr(
            "msg_id",
            f"{format_utc_sql('ts')} AS tss",
            "user_id",
            "event_type",
            "site_id",
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sites = (
            site_zones.read(batch.sparkSession)
            .filter(VALID_SITE_ID)
            .select("site_id", "site_name")
        )
        sink.write(lookup_join(batch, sites, ["site_id"]), batch_id)
        spark.catalog.refreshTable(f"{database}.named_clicks")

    return run.each_batch(clicks, write_batch)


def site_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored clicks with site names and return the result table."""
    workspace = Workspace(spark, "look_up_site_names")
    ensure_database(spark, workspace.name, workspace.path("database"))
    sources = create_parquet_source(data_dir, "action_feed"), create_parquet_source(
        data_dir, "site_zones"
    )
    await_queries(
        look_up_site_names(
            spark,
            *sources,
            workspace.path("clicks"),
            Run.once(workspace),
            workspace.name,
        )
    )
    return spark.table(f"{workspace.name}.named_clicks")


def widen_from_cached_sites(
    spark: SparkSession,
    app_actions: Source,
    site_zones: Source,
    binlog_feed: Source,
    output: str,
    run: Run,
    reload_every: dt.timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Append each action with its site as of the last dimension reload before the action arrived.

    Reloads are based on arrival time, so a replay produces the same rows as the live run. All snapshots are
    stored in one small table of validity periods, which is rebuilt only when the dimension changes.
    """
    history = _SITE_HISTORY.at(f"{run.checkpoint}/site-changes")
    snapshots = _SITE_SNAPSHOTS.at(f"{run.checkpoint}/site-copies")

    def write_batch(actions: DataFrame, changes: DataFrame, batch_id: int) -> None:
        session = actions.sparkSession
        if not snapshots.batch_ids(session) or not changes.isEmpty():
            history.write(changes, batch_id)
            snapshots.write(
                _build_snapshot_periods(
                    site_zones.read(session), history.read(session), reload_every
                ),
                batch_id,
            )
        periods = snapshots.read_batches(session, snapshots.batch_ids(session)[-1:])
        with cached(
            _join_snapshot_periods(
                actions.select("site_id", "loaded_at").distinct(), periods
            )
        ) as sites:
            CACHED_LOOKUPS.at(output).write(
                lookup_join(actions, sites, ["site_id", "loaded_at"]), batch_id
            )

    loaded_at = floor_time("arrived_at", reload_every).alias("loaded_at")
    actions = app_actions.stream(spark).select("msg_id", "site_id", loaded_at)
    return foreach_paired_batch(
        run,
        actions,
        extract_site_changes(binlog_feed.unthrottled().stream(spark)),
        write_batch,
    )


def cached_site_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored actions from a site dimension that is reloaded every ten minutes."""
    workspace = Workspace(spark, "widen_from_cached_sites")
    sources = (
        create_parquet_source(data_dir, name)
        for name in ("app_actions", "site_zones", "binlog_feed")
    )
    await_queries(
        widen_from_cached_sites(
            spark, *sources, workspace.path("actions"), Run.once(workspace)
        )
    )
    return CACHED_LOOKUPS.at(workspace.path("actions")).read(spark)


def widen_and_revise(
    spark: SparkSession,
    app_actions: Source,
    site_zones: Source,
    binlog_feed: Source,
    store: str,
    run: Run,
    upsert_topic: str | None = None,
) -> StreamingQuery:
    """Upsert each action with its current site columns, updating stored actions whenever their site changes.

    Updates require a keyed store, so a topic or an append-only table is rejected as the target. Inserted and
    updated rows can also be published by key to a compacted `upsert_topic`.
    """
    sink = WIDENED_ACTIONS.at(store)
    sink.check_location(spark)
    changed_sites = _CHANGED_SITES.at(f"{run.checkpoint}/site-changes")

    def read_sites_before(session: SparkSession, batch_id: int) -> DataFrame:
        prior_changes = changed_sites.read(session, before=batch_id, with_deleted=True)
        latest_rows = keep_last(
            _union_snapshot_and_changes(site_zones.read(session), prior_changes),
            ["mapping_id"],
            CHANGE_ORDER,
        )
        return get_primary_site_rows(
            latest_rows.filter(f"NOT {DELETED}"), "site_name", "zone_id"
        )

    def write_batch(actions: DataFrame, changes: DataFrame, batch_id: int) -> None:
        session = actions.sparkSession
        changed_sites.write(
            keep_last(changes, changed_sites.key, CHANGE_ORDER), batch_id
        )
        sites = read_sites_before(session, batch_id + 1)
        if (
            sink.last_batch(session, before=batch_id) is not None
            and not changes.isEmpty()
        ):
            prior_sites = read_sites_before(session, batch_id)
            updated_keys = (
                sites.subtract(prior_sites)
                .union(prior_sites.subtract(sites))
                .select("site_id")
            )
            actions = actions.unionByName(
                sink.read(session, before=batch_id, keys=updated_keys).select(
                    *actions.columns
                )
            )
        sink.write(lookup_join(actions, sites, ["site_id"]), batch_id)
        if upsert_topic:
            publish_upserts(
                sink.upsert_records(session, batch_id), batch_id, upsert_topic
            )

    actions = app_actions.stream(spark).select("msg_id", "user_id", "site_id")
    return foreach_paired_batch(
        run, actions, extract_site_changes(binlog_feed.stream(spark)), write_batch
    )


def widen_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored actions with their site columns after applying all stored changes."""
    workspace = Workspace(spark, "widen_and_revise")
    sources = (
        create_parquet_source(data_dir, name)
        for name in ("app_actions", "site_zones", "binlog_feed")
    )
    await_queries(
        widen_and_revise(
            spark, *sources, workspace.path("actions"), Run.once(workspace)
        )
    )
    return WIDENED_ACTIONS.at(workspace.path("actions")).read(spark)


def _union_snapshot_and_changes(site_zones: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the initial snapshot with its changes. Snapshot rows have no commit time, so any change supersedes them."""
    return site_zones.withColumn(DELETED, F.lit(False)).unionByName(
        changes, allowMissingColumns=True
    )


def _build_snapshot_periods(
    site_zones: DataFrame, changes: DataFrame, reload_every: dt.timedelta
) -> DataFrame:
    """Return each site's primary row effective from reload time `since` (epoch micros), or nulls if it has none."""
    arrival_micros = "unix_micros(arrived_at)"
    next_reload = F.expr(
        f"coalesce({arrival_micros} + pmod(-{arrival_micros}, {to_micros(reload_every)}), {_ALWAYS})"
    )
    version = F.struct(*CHANGE_ORDER, DELETED, "site_id", "site_name", "zone_id")
    mapping_window = Window.partitionBy("mapping_id").orderBy("loaded")
    intervals = (
        _union_snapshot_and_changes(site_zones, changes)
        .groupBy("mapping_id", next_reload.alias("loaded"))
        .agg(F.max(version).alias("row"))
        .withColumns(
            {
                "row": F.max("row").over(mapping_window),
                "dropped": F.lead("loaded", 1, _FOREVER).over(mapping_window),
            }
        )
        .filter(f"NOT row.{DELETED} AND row.site_id IS NOT NULL")
        .groupBy("row.site_id", "loaded", "dropped")
        .agg(F.min(F.struct("mapping_id", "row.site_name", "row.zone_id")).alias("row"))
    )
    return min_over_active_intervals(
        intervals, "site_id", "loaded", "dropped", "row"
    ).select("site_id", "since", "row.*")


def _join_snapshot_periods(reloads: DataFrame, periods: DataFrame) -> DataFrame:
    """As-of join each site and `loaded_at` to its period. Each input has at most one row per site and reload."""
    period_starts = periods.selectExpr(
        "site_id", "since", "struct(site_name, zone_id) AS row"
    )
    timeline = period_starts.unionByName(
        reloads.withColumn("since", F.unix_micros("loaded_at")),
        allowMissingColumns=True,
    )
    latest_row = F.last("row", ignorenulls=True).over(
        Window.partitionBy("site_id").orderBy("since")
    )
    return (
        timeline.withColumn("row", latest_row)
        .filter("loaded_at IS NOT NULL")
        .select("site_id", "loaded_at", "row.*")
    )
