import json

import pytest

from clickmill.jobs.widening import expected, items, sites
from clickmill.sinks.append import AppendTable
from clickmill.sinks.topic import UPSERT_RECORDS
from clickmill.streaming.run import await_queries
from tests.support.duck import assert_matches_sql, connect
from tests.support.tables import at, make_cdc_message, message, values


def test_new_site_enriches_only_subsequent_clicks(spark, tables, work, live_run):
    feed = tables.add("action_feed", [message({"userId": 8, "siteId": 1})])
    site_zones = tables.add("site_zones")
    query = sites.look_up_site_names(
        spark, feed, site_zones, work.path("clicks"), live_run, work.name
    )
    query.processAllAvailable()
    assert values(spark.table(f"{work.name}.named_clicks"), "site_name") == [None]
    tables.add("site_zones", [{"mapping_id": 1, "site_id": 1, "site_name": "new"}])
    tables.add("action_feed", [message({"userId": 9, "siteId": 1})])
    query.processAllAvailable()
    assert values(spark.table(f"{work.name}.named_clicks"), "user_id", "site_name") == [
        (8, None),
        (9, "new"),
    ]


def test_backlogged_actions_use_point_in_time_prices(
    spark, awkward_tables, tables, work, run
):
    for days in ((0, 1), (2, 3, 4), (5, 6, 7)):
        rows = (
            row
            for row in awkward_tables.rows("app_actions")
            if (row["arrived_at"] - at()).days in days
        )
        sources = tables.add("app_actions", rows), awkward_tables.source("binlog_feed")
        await_queries(
            items.price_actions(
                spark, *sources, work.path("items"), work.path("actions"), run
            )
        )
    priced_df = items.PRICED_ACTIONS.at(work.path("actions")).read(spark)
    assert_matches_sql(
        priced_df.toArrow(), connect(awkward_tables.folder), expected.PRICED_ACTIONS
    )


def test_site_change_updates_only_matching_actions(spark, tables, work, run):
    actions = tables.add(
        "app_actions", [{"msg_id": site, "site_id": site} for site in (1, 2)]
    )
    site_zones = tables.add(
        "site_zones",
        [{"mapping_id": site, "site_id": site, "zone_id": 5} for site in (1, 2)],
    )
    for changes in ([], [make_cdc_message("site_zones", "DELETE", 1, {"id": 2})]):
        sources = actions, site_zones, tables.add("binlog_feed", changes)
        await_queries(
            sites.widen_and_revise(
                spark, *sources, work.path("store"), run, work.path("topic")
            )
        )
    ((key, value),) = values(
        UPSERT_RECORDS.at(work.path("topic")).read_batches(spark, [1])
    )
    assert (json.loads(key), json.loads(value)) == (
        {"msg_id": 2},
        {"msg_id": 2, "site_id": 2},
    )
    assert values(
        sites.WIDENED_ACTIONS.at(work.path("store")).read(spark), "msg_id", "zone_id"
    ) == [(1, 5), (2, None)]


def test_upsert_rejects_append_only_target(spark, sample, work, run):
    AppendTable("id BIGINT").at(work.path("appended")).append(spark.range(1))
    sources = [
        sample.source(name) for name in ("app_actions", "site_zones", "binlog_feed")
    ]
    for target in (work.path("appended"), "kafka://broker.example:9092/actions"):
        with pytest.raises(ValueError, match="is append-only"):
            sites.widen_and_revise(spark, *sources, target, run)
