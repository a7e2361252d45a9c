import datetime as dt
import time
from collections import Counter, defaultdict

import pytest

from clickmill.functions.times import HOUR
from clickmill.jobs.dashboards import audience, boards, repair, windows
from clickmill.jobs.dashboards.expected import SITE_AUDIENCES
from clickmill.streaming.run import Run, await_queries
from tests.support.duck import connect
from tests.support.tables import at, ms, count_state_rows, values

parametrize_datasets = pytest.mark.parametrize(
    "data", ["awkward_tables", "large_sample"]
)


def view(user=9, site=1, item=1, **time_offset):
    action = {
        "event_type": "view",
        "user_id": user,
        "site_id": site,
        "merchandise_id": item,
    }
    return action | {"ts": ms(**time_offset), "arrived_at": at(**time_offset)}


def assert_estimates_are_close(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= min(max(0.05 * count, 2), count)
        for key, count in exact_counts.items()
    )


@parametrize_datasets
def test_daily_visitor_estimates(spark, request, data):
    data_dir = request.getfixturevalue(data).folder
    exact_counts = {
        row[:3]: row[3] for row in connect(data_dir).sql(SITE_AUDIENCES).fetchall()
    }
    estimates = values(audience.approx_daily_visitors(spark, data_dir))
    assert_estimates_are_close({row[:3]: row[3] for row in estimates}, exact_counts)


@parametrize_datasets
def test_seven_day_visitor_estimates(spark, request, data):
    tables = request.getfixturevalue(data)
    zones_by_site = defaultdict(set)
    daily_users = defaultdict(set)
    for site in tables.rows("site_zones"):
        zones_by_site[site["site_id"]].add(site["zone_id"])
    zones_by_site.pop(None, None)
    for row in tables.rows("app_actions"):
        if row["ts"] is not None and 0 <= row["ts"] < 253402300800000:
            for zone in zones_by_site.get(row["site_id"], [None]):
                daily_users[row["ts"] // 86_400_000, zone].update(
                    [row["user_id"]] if (row["user_id"] or 0) > 0 else []
                )
    exact_counts = {}
    for day, zone in daily_users:
        window_user_sets = (
            daily_users.get((day - days_ago, zone), ()) for days_ago in range(7)
        )
        exact_counts[dt.date(1970, 1, 1) + dt.timedelta(day), zone] = len(
            set().union(*window_user_sets)
        )
    estimates = values(audience.approx_rolling_zone_visitors(spark, tables.folder))
    assert_estimates_are_close({row[:2]: row[2] for row in estimates}, exact_counts)


def test_sketch_size_is_bounded_at_high_cardinality(spark, tables, work):
    actions = tables.add(
        "app_actions", ({"user_id": user, "ts": ms()} for user in range(1, 200_001))
    )
    audience.sketch_site_visitors(spark, actions, work.root)
    (sketch,) = values(audience.VISITOR_SKETCHES.at(work.root).read(spark), "sketch")
    (estimate,) = values(
        audience.estimate_zone_visitors(spark, work.root, tables.add("site_zones")),
        "visitors_7d",
    )
    assert len(sketch) < 17_000
    assert estimate == pytest.approx(200_000, rel=0.05)


@parametrize_datasets
def test_detects_hot_keys_with_counts_within_tolerance(spark, request, data):
    tables = request.getfixturevalue(data)
    actions = tables.rows("app_actions")
    total = len(actions)
    columns = ("site_id", "user_id", "merchandise_id", "groupon_id")
    exact_counts = Counter((name, row[name]) for row in actions for name in columns)
    hot_keys = values(repair.hot_key_detection(spark, tables.folder))
    assert {row[:2] for row in hot_keys} >= {
        key for key, count in exact_counts.items() if count >= total / 100
    }
    for name, value, estimate, total_rows in hot_keys:
        count = exact_counts.pop((name, value))
        assert total_rows == total
        assert count >= total / 200
        assert abs(estimate - count) <= total / 1000


def test_closed_window_is_emitted_once_and_evicted_from_state(spark, tables, work, run):
    def process_views(*minutes, run=run):
        actions = tables.add(
            "app_actions", [view(minutes=minute) for minute in minutes]
        )
        query = windows.count_views(spark, actions, work.path("windows"), run)
        await_queries(query)
        return (
            values(
                windows.VIEW_WINDOWS.at(work.path("windows")).read(spark),
                "window_end",
                "view_count",
            ),
            query,
        )

    assert process_views(0, 12.99)[0] == []
    closed_windows, query = process_views(9.99, 13)
    assert (closed_windows, count_state_rows(query)) == ([(at(minutes=10), 2)], 1)
    assert process_views(5, 10, run=Run.once(work))[0] == [
        (at(minutes=10), 2),
        (at(minutes=20), 3),
    ]
    with pytest.raises(ValueError, match="was drained"):
        process_views(30)


def test_running_dashboard_picks_up_new_site_mapping(spark, tables, work, live_run):
    sources = tables.add("app_actions", [view()]), tables.add("site_zones")
    query = boards.feed_zone_board(spark, *sources, work.path("board"), live_run)
    query.processAllAvailable()
    tables.add("site_zones", [{"site_id": 1, "zone_id": 3}])
    time.sleep(3)
    tables.add("app_actions", [view()] * 2)
    query.processAllAvailable()
    assert values(
        boards.ZONE_DASHBOARD.at(work.path("board")).read(spark), "zone_id", "actions"
    ) == [(None, 1), (3, 2)]


def test_retention_evicts_old_days_and_clock_skew_does_not_advance_watermark(
    spark, tables, work, run
):
    site_zones = tables.add("site_zones")
    state_row_counts = []
    dropped_counts = []
    future_event = view() | {"ts": ms(days=900)}
    batches = (
        [view(), future_event],
        [view(days=1)],
        [view(user=10) | {"arrived_at": at(days=1, minutes=59)}, view(days=3)],
        [view(days=3)],
        [view(user=11) | {"arrived_at": at(days=3)}],
    )
    for batch in batches:
        query = boards.feed_zone_board(
            spark,
            tables.add("app_actions", batch),
            site_zones,
            work.path("b"),
            run,
            HOUR,
        )
        await_queries(query)
        state_row_counts.append(count_state_rows(query))
        dropped_counts.append(
            tuple(query.lastProgress.observedMetrics["beyond_retention"])
        )
    assert dropped_counts == [(0, 1), (0, 0), (0, 0), (0, 0), (1, 0)]
    assert state_row_counts == [2, 4, 7, 4, 4]
    assert values(
        boards.ZONE_DASHBOARD.at(work.path("b")).read(spark),
        "day",
        "actions",
        "visitors",
    ) == [
        (at().date(), 2, 2),
        (at(days=1).date(), 1, 1),
        (at(days=3).date(), 2, 1),
    ]


@pytest.mark.parametrize(
    ("keep", "table", "audience_column"),
    [
        (boards.rank_items, boards.TOP_ITEMS, "viewers"),
        (audience.estimate_site_visitors, audience.VISITOR_ESTIMATES, "visitors"),
    ],
)
def test_retention_does_not_affect_on_time_rows(
    spark, tables, work, run, keep, table, audience_column
):
    for users in ([1, 2], [2, 3]):
        actions = tables.add("app_actions", [view(user=user) for user in users])
        await_queries(keep(spark, actions, work.path("store"), run, retention=HOUR))
    assert values(table.at(work.path("store")).read(spark), audience_column) == [3]


def test_emits_only_sites_with_changed_metrics(spark, tables, work, run):
    store = windows.DAILY_SITE_AUDIENCE.at(work.path("store"))
    for actions in (
        [view(site=1), view(site=2)],
        [view(site=1, minutes=15), view(user=10, site=2, minutes=15)],
    ):
        source = tables.add("app_actions", actions)
        await_queries(
            windows.send_changed_figures(
                spark, source, work.path("updates"), store.path, run
            )
        )
    assert values(store.written_in(spark, 1), "site_id") == [2]
    assert values(store.read(spark), "window_end", "visitors") == [
        (at(minutes=10), 1),
        (at(minutes=20), 2),
    ]


def test_item_reentering_top_n_retains_viewer_count(spark, tables, work, run):
    def update_ranking(*views):
        actions = tables.add(
            "app_actions", [view(user=user, item=item) for item, user in views]
        )
        await_queries(
            boards.rank_items(spark, actions, work.path("board"), run, places=2)
        )
        return values(
            boards.TOP_ITEMS.at(work.path("board")).read(spark),
            "place",
            "merchandise_id",
            "viewers",
        )

    assert update_ranking((1, 1), (2, 1), (3, 1)) == [(1, 1, 1), (2, 2, 1)]
    assert update_ranking((3, 1)) == [(1, 3, 1), (2, 1, 1)]
    assert update_ranking((2, 2)) == [(1, 2, 2), (2, 3, 1)]


def test_replay_fully_overwrites_only_the_target_day(spark, tables, work):
    yesterday, today = at().date(), at(days=1).date()
    store = repair.DAILY_SITE_METRICS.at(work.root)
    incorrect_rows = [(yesterday, 1, 99, 99), (today, 1, 99, 99), (today, 2, 99, 99)]
    store.replace_days(spark.createDataFrame(incorrect_rows, store.schema))
    late_event = view() | {"arrived_at": at(days=1)}
    early_event = view() | {"ts": ms(days=1)}
    actions = tables.add("app_actions", [view(days=1), late_event, early_event])
    for _ in range(2):
        repair.replay_day(spark, actions, work.root, today)
        assert values(store.read(spark)) == [(yesterday, 1, 99, 99), (today, 1, 1, 1)]
