"""A streaming job that is stopped, crashes and resumes ends with the result of one unbroken run."""

from __future__ import annotations

import inspect
import itertools
from pathlib import Path
from urllib.parse import urlparse

import pytest

from clickmill.jobs.binlog import changes, orders, upserts
from clickmill.jobs.dashboards import boards, repair, windows
from clickmill.jobs.delivery import database, exports, lake
from clickmill.jobs.events import binary, relay, routing, versioned, wide
from clickmill.jobs.products import documents
from clickmill.jobs.scripts import running
from clickmill.jobs.users import state, unpaid
from clickmill.jobs.weblog import cleaning, dated_clicks, layers
from clickmill.jobs.widening import items, sites
from clickmill.sources.shop import SCHEMAS
from clickmill.streaming.run import Run, Until
from clickmill.workspace import Workspace
from tests.jobs.cases import EXPECTED
from tests.support.duck import assert_matches_sql, connect
from tests.support.parallel import started_for_each_job
from tests.support.tables import Tables, at, values

STREAMED_FEEDS = {
    cleaning.access_log_clean_job: ["access_log"],
    dated_clicks.access_log_sql_job: ["access_log"],
    layers.layered_warehouse_job: ["access_log"],
    changes.binlog_extract_job: ["binlog_feed"],
    changes.binlog_append_only_join: ["binlog_feed"],
    changes.binlog_retract_stream: ["binlog_feed"],
    orders.binlog_order_snapshot: ["binlog_feed"],
    orders.order_status_totals: ["binlog_feed"],
    orders.zone_sales_dashboard: ["binlog_feed"],
    boards.zone_dashboard_job: ["app_actions"],
    boards.running_site_totals: ["app_actions"],
    boards.buffered_merchandise_counts: ["app_actions"],
    boards.top_merchandise_per_site: ["app_actions"],
    repair.stream_batch_reconcile_job: ["app_actions"],
    windows.hopping_window_activity: ["app_actions"],
    windows.second_preagg_rollup: ["app_actions"],
    windows.cumulative_day_window: ["app_actions"],
    windows.window_changes_only: ["app_actions"],
    database.exactly_once_insert_job: ["action_feed"],
    exports.csv_batch_export: ["app_actions"],
    exports.json_batch_export: ["event_feed"],
    lake.raw_lake_archive_job: ["access_log", "event_feed", "binlog_feed"],
    lake.stream_fan_out: ["ad_conversions"],
    binary.event_protobuf_transcode: ["event_feed"],
    relay.event_json_relay_job: ["event_feed"],
    routing.event_routing_job: ["event_feed"],
    routing.event_routing_live_rules: ["event_feed"],
    wide.event_wide_layout: ["event_feed"],
    documents.product_json_parse_job: ["product_docs"],
    documents.product_json_validate_job: ["product_docs"],
    documents.product_store_upsert: ["product_docs"],
    state.first_visit_dedup: ["app_actions"],
    state.last_action_upsert: ["app_actions"],
    state.idle_state_action_counts: ["app_actions"],
    state.boundary_timer_job: ["app_actions"],
    items.live_dimension_lookup_job: ["app_actions", "binlog_feed"],
    items.on_demand_product_lookup: ["app_actions"],
    sites.site_lookup_job: ["action_feed"],
    sites.cached_site_lookup: ["app_actions", "binlog_feed"],
    sites.widen_upsert_job: ["app_actions", "binlog_feed"],
    upserts.keyed_change_topic_job: ["binlog_feed"],
    running.streaming_sql_script_job: ["action_feed"],
    unpaid.unpaid_order_alert_job: ["app_actions"],
    versioned.live_schema_decode: ["event_feed"],
}

# The stops fall inside a day, an hour and a minute, so that windows and state are cut in two.
FIRST, SECOND, LAST = itertools.pairwise(
    (at(days=-1), at(hours=60, seconds=5), at(hours=125.3), at(days=99))
)


def delete_last_commits(root: str) -> None:
    """Leave every checkpoint below `root` as a crash would: its last batch is written but not confirmed."""
    checkpoints = list(Path(urlparse(root).path).rglob("commits"))
    assert checkpoints
    for commits in checkpoints:
        last = max(int(file.name) for file in commits.iterdir() if file.name.isdigit())
        assert last > 0
        for name in (str(last), f".{last}.crc"):
            (commits / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def resumed_results(request, spark, awkward_tables, tmp_path_factory):
    """Call each job three times on growing input. All calls of one session get the same workspace and checkpoint."""
    inputs = tmp_path_factory.mktemp("growing")
    workspaces = {}
    runs = {}

    def run_in_parts(session, job):
        work = workspaces[session] = Workspace(session, "resumed")
        tables = Tables(inputs / job.__name__)
        for name in SCHEMAS.keys() - STREAMED_FEEDS[job]:
            tables.add(name, awkward_tables.rows(name))

        def run_on(span, until):
            for name in STREAMED_FEEDS[job]:
                tables.add(
                    name,
                    (
                        row
                        for row in awkward_tables.rows(name)
                        if span[0] <= row["arrived_at"] < span[1]
                    ),
                )
            runs[work] = Run(work.path("checkpoint"), work.name, until=until)
            return job(session, tables.folder)

        run_on(FIRST, Until.CAUGHT_UP)
        run_on(SECOND, Until.CAUGHT_UP)
        delete_last_commits(work.root)
        return run_on(LAST, Until.DRAINED)

    def workspace_for(session, label):
        return workspaces.get(session) or Workspace(session, label)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Run,
            "once",
            lambda work, unbroken=Run.once: runs.get(work) or unbroken(work),
        )
        for job in STREAMED_FEEDS:
            patch.setattr(inspect.getmodule(job), "Workspace", workspace_for)
        with started_for_each_job(request, spark, run_in_parts) as results:
            yield results


@pytest.mark.parametrize("job", STREAMED_FEEDS)
def test_resumed_job(resumed_results, spark, awkward_tables, job):
    result = resumed_results[job].result()
    if job in EXPECTED:
        assert_matches_sql(
            result.toArrow(), connect(awkward_tables.folder), EXPECTED[job]
        )
    else:
        assert values(result) == values(job(spark, awkward_tables.folder))
