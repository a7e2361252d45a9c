"""Test that processing a backlog in bounded micro-batches gives the same result as a single batch."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from clickmill.jobs.binlog import changes
from clickmill.jobs.dashboards import windows
from clickmill.jobs.users import state, unpaid
from clickmill.session import settings
from clickmill.storage import Location
from clickmill.streaming.replay import BATCH_BYTES_SETTING, create_backlog_source
from clickmill.streaming.run import Run, await_queries
from tests.jobs.cases import EXPECTED
from tests.support.duck import assert_matches_sql, connect
from tests.support.parallel import started_for_each_job

FEEDS = {
    windows.tumbling_window_views: "app_actions",
    state.boundary_timer_job: "app_actions",
    state.idle_state_action_counts: "app_actions",
    unpaid.unpaid_order_alert_job: "app_actions",
    changes.binlog_extract_job: "binlog_feed",
}


def four_batch_settings(spark, source):
    return settings(
        spark,
        {
            BATCH_BYTES_SETTING: str(
                Location(spark, source.location).total_size() // 4 + 1
            )
        },
    )


@pytest.fixture(scope="module")
def paced_results(request, spark, awkward_tables):
    def run_job(session, job):
        with four_batch_settings(session, awkward_tables.source(FEEDS[job])):
            return job(session, awkward_tables.folder)

    with started_for_each_job(request, spark, run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", FEEDS)
def test_multi_batch_output_matches_reference_sql(paced_results, awkward_tables, job):
    result_df = paced_results[job].result()
    assert_matches_sql(
        result_df.toArrow(), connect(awkward_tables.folder), EXPECTED[job]
    )
    parent_dirs = Path(urlparse(result_df.inputFiles()[0]).path).parents
    assert any(
        (parent_dir / "checkpoint/commits/3").exists() for parent_dir in parent_dirs
    )


@pytest.mark.parametrize(
    ("job", "clock"), [(windows.count_views, "ts"), (state.fire_timers, "arrived_at")]
)
def test_state_is_evicted_during_backlog_processing(spark, sample, work, job, clock):
    with four_batch_settings(spark, sample.source("app_actions")):
        actions = create_backlog_source(work, sample.folder, "app_actions", clock)
    query = job(spark, actions, work.path("output"), Run.once(work))
    await_queries(query)
    remaining_state_rows = query.recentProgress[0].stateOperators[0].numRowsTotal
    assert (
        0 < remaining_state_rows < spark.read.parquet(work.path("output")).count() / 20
    )
