import datetime as dt
import time

import pytest

from clickmill.functions.times import HOUR, SECOND
from clickmill.jobs.users import handover, state, unpaid
from clickmill.sinks.append import AppendTable
from clickmill.streaming.run import Clock, Run, await_queries
from tests.support.tables import (
    Tables,
    at,
    get_executed_plan_nodes,
    count_state_rows,
    values,
)


def test_timer_fires_once_when_due(spark, tables, work, run):
    def process_actions(*actions, run=run):
        source = tables.add(
            "app_actions",
            [{"user_id": user, "arrived_at": at(seconds=s)} for user, s in actions],
        )
        query = state.fire_timers(spark, source, work.path("firings"), run)
        await_queries(query)
        return values(
            state.TIMER_FIRINGS.at(work.path("firings")).read(spark)
        ), count_state_rows(query)

    expected_firings = [(1, at(seconds=20), 123), (2, at(seconds=20), 123)]
    assert process_actions((1, 12), (2, 12), (1, 19.999)) == ([], 2)
    assert process_actions((1, 20)) == (expected_firings, 1)
    assert process_actions(run=Run.once(work))[0] == sorted(
        [*expected_firings, (1, at(seconds=30), 123)]
    )


def test_first_visit_state_is_evicted_after_retention(spark, tables, work, run):
    state_row_counts = []
    for visits in ([(1, 0), (2, 0)], [(1, 23), (1, 29)], [(1, 30)], [(1, 31)]):
        rows = [
            {"user_id": user, "arrived_at": at(hours=hour), "ts": hour}
            for user, hour in visits
        ]
        query = state.keep_first_visits(
            spark, tables.add("app_actions", rows), work.path("visits"), run
        )
        await_queries(query)
        state_row_counts.append(count_state_rows(query))
    assert state_row_counts == [2, 3, 3, 1]
    assert values(
        state.FIRST_VISITS.at(work.path("visits")).read(spark), "user_id", "ts"
    ) == [(1, 0), (1, 29), (2, 0)]


def test_each_action_resets_idle_timeout(spark, tables, work, run):
    for minutes in ([0, 59], [118], [178, 179]):
        source = tables.add(
            "app_actions",
            [{"user_id": 1, "arrived_at": at(minutes=minute)} for minute in minutes],
        )
        await_queries(
            state.number_actions(spark, source, work.path("actions"), run, idle=HOUR)
        )
    numbered_rows = values(
        state.NUMBERED_ACTIONS.at(work.path("actions")).read(spark),
        "counting_since",
        "running_count",
    )
    assert numbered_rows == [
        (at(), 1),
        (at(), 2),
        (at(), 3),
        (at(minutes=178), 1),
        (at(minutes=178), 2),
    ]


def test_number_actions_scans_each_batch_once(spark, tables, work, run, monkeypatch):
    scan_counts = []
    original_write = AppendTable.write

    def spy_write(table, rows, batch_id):
        scan_counts.append(len(get_executed_plan_nodes(rows, "InMemoryTableScan")))
        original_write(table, rows, batch_id)

    monkeypatch.setattr(AppendTable, "write", spy_write)
    for _ in range(2):
        await_queries(
            state.number_actions(
                spark,
                tables.add("app_actions", [{"user_id": 1}]),
                work.path("actions"),
                run,
            )
        )
    assert scan_counts == [1, 1]


@pytest.mark.usefixtures("as_if_huge")
def test_running_count_includes_late_and_duplicate_actions_but_not_anonymous(
    spark, tables, work, run
):
    late_action = {"msg_id": 7, "user_id": 1, "arrived_at": at(minutes=1)}
    first_action = {"msg_id": 9, "user_id": 1, "arrived_at": at(minutes=2)}
    for actions in (
        [first_action],
        [{"user_id": None}, {"user_id": 0}],
        [late_action, late_action, late_action | {"msg_id": None}],
    ):
        await_queries(
            state.number_actions(
                spark, tables.add("app_actions", actions), work.path("actions"), run
            )
        )
    numbered_df = state.NUMBERED_ACTIONS.at(work.path("actions")).read(spark)
    assert values(numbered_df, "running_count", "msg_id") == [
        (1, 9),
        (2, None),
        (3, 7),
        (4, 7),
    ]
    assert set(values(numbered_df, "counting_since")) == {at(minutes=2)}


def test_idle_user_state_is_evicted(spark, tables, work, run):
    state_row_counts = []
    for users, hour in ((range(1, 21), 0), ([1], 29), ([1], 31), ([1], 32)):
        source = tables.add(
            "app_actions",
            [{"user_id": user, "arrived_at": at(hours=hour)} for user in users],
        )
        query = state.number_actions(spark, source, work.path("actions"), run)
        await_queries(query)
        state_row_counts.append(count_state_rows(query))
    assert state_row_counts == [20, 20, 20, 1]


def step(kind, order, **arrival_offset):
    return {"event_type": kind, "order_id": order, "arrived_at": at(**arrival_offset)}


def test_alert_fires_once_when_due_and_order_state_expires(spark, tables, work, run):
    def process_actions(*actions):
        query = unpaid.alert_unpaid_orders(
            spark, tables.add("app_actions", actions), work.path("alerts"), run
        )
        await_queries(query)
        return values(
            unpaid.ALERTS.at(work.path("alerts")).read(spark), "order_id", "due_at"
        ), count_state_rows(query)

    before_deadline = {"minutes": 31, "microseconds": -1}
    orders = [step("order", order_id, minutes=1) for order_id in (1, 2, 3, 4)]
    assert process_actions(
        step("pay", 1),
        *orders,
        step("order", 4, minutes=9),
        step("pay", 2, **before_deadline)
    ) == ([], 4)
    expected_alerts = [(3, at(minutes=31)), (4, at(minutes=31))]
    assert process_actions(step("pay", 3, minutes=31)) == (expected_alerts, 4)
    new_alerts = [(1, at(hours=30, minutes=31))]
    assert process_actions(
        step("order", 1, hours=30, minutes=1), step("view", 0, hours=31)
    ) == (new_alerts + expected_alerts, 1)


def max_state_rows_updated(query):
    return max(
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    )


def test_order_bucketing_limits_state_row_updates(spark, tables, work):
    orders = [step("order", order_id, seconds=order_id) for order_id in range(1, 5001)]
    payments = [
        step("pay", order_id, seconds=order_id + 60) for order_id in range(2, 5001, 2)
    ]
    alerts = unpaid.ALERTS.at(work.path("alerts"))
    query = unpaid.alert_unpaid_orders(
        spark, tables.add("app_actions", orders + payments), alerts.path, Run.once(work)
    )
    await_queries(query)
    assert values(alerts.read(spark), "order_id", "due_at") == [
        (n, at(seconds=n + 1800)) for n in range(1, 5001, 2)
    ]
    assert max_state_rows_updated(query) < len(orders) / 4


def test_user_bucketing_limits_state_row_updates(spark, tables, work, run):
    users = range(1, 5001)
    output_table = state.NUMBERED_ACTIONS.at(work.path("actions"))
    for hour in (0, 1):
        source = tables.add(
            "app_actions",
            [{"user_id": user, "arrived_at": at(hours=hour)} for user in users],
        )
        query = state.number_actions(spark, source, output_table.path, run)
        await_queries(query)
        assert max_state_rows_updated(query) < len(users) / 4
    assert values(output_table.read(spark), "user_id", "running_count") == [
        (user, n) for user in users for n in (1, 2)
    ]


def state_bytes(spark, run):
    state_df = spark.read.format("statestore").load(run.checkpoint)
    return state_df.selectExpr("sum(length(value.groupState.records))").first()[0]


def test_orders_in_same_bucket_have_independent_timers(spark, tables, work, run):
    def process_actions(*actions, buckets=1):
        source = tables.add("app_actions", actions)
        await_queries(
            unpaid.alert_unpaid_orders(
                spark, source, work.path("alerts"), run, buckets=buckets
            )
        )
        return values(
            unpaid.ALERTS.at(work.path("alerts")).read(spark),
            "due_at",
            "order_id",
            "user_id",
            "site_id",
        )

    max_int64 = 2**63 - 1
    orders = [
        step("order", max_int64) | {"site_id": max_int64},
        step("order", 2, minutes=10) | {"user_id": 0},
    ]
    duplicate_order = step("order", max_int64) | {"user_id": 7, "site_id": 7}
    expected_alerts = [
        (at(minutes=30), max_int64, None, max_int64),
        (at(minutes=40), 2, 0, None),
        (at(hours=31), 2, None, None),
    ]
    assert (
        process_actions(*orders, duplicate_order, step("pay", 3), step("pay", 4)) == []
    )
    four_order_bytes = state_bytes(spark, run)
    assert process_actions(step("view", 0, minutes=30)) == expected_alerts[:1]
    assert (
        process_actions(
            step("order", 3, hours=29),
            step("order", 2, hours=30.5),
            step("view", 0, hours=31),
        )
        == expected_alerts
    )
    assert state_bytes(spark, run) == four_order_bytes / 2
    with pytest.raises(ValueError, match="was started with buckets"):
        process_actions(buckets=2)


def test_users_in_same_bucket_are_evicted_independently(spark, tables, work, run):
    state_sizes = []
    output_table = state.NUMBERED_ACTIONS.at(work.path("actions"))
    for visits in ([(1, 0), (2, 0), (3, 0), (4, 2), (1, 31)], [(1, 32)]):
        source = tables.add(
            "app_actions",
            [{"user_id": user, "arrived_at": at(hours=hour)} for user, hour in visits],
        )
        await_queries(
            state.number_actions(spark, source, output_table.path, run, buckets=1)
        )
        state_sizes.append(state_bytes(spark, run))
    assert state_sizes[1] == state_sizes[0] / 2
    assert values(output_table.read(spark).filter("user_id = 1"), "running_count") == [
        1,
        1,
        2,
    ]


def read_initial_rows(spark, table):
    deadline = time.monotonic() + 90
    while table.read(spark).isEmpty() and time.monotonic() < deadline:
        time.sleep(0.3)
    return table.read(spark)


def test_wall_clock_timers_fire_on_idle_stream(spark, tables, work, live_run):
    actions = tables.add("app_actions", [{"user_id": 1}] * 2)
    firings = state.TIMER_FIRINGS.at(work.path("firings"))
    state.fire_timers(
        spark, actions, firings.path, live_run, every=2 * SECOND, clock=Clock.WALL
    )
    assert values(read_initial_rows(spark, firings), "user_id", "payload") == [(1, 123)]


def test_wall_clock_alerts_fire_on_idle_stream(spark, tables, work, live_run):
    now = dt.datetime.now(dt.UTC)
    alerts = unpaid.ALERTS.at(work.path("alerts"))
    actions = tables.add("app_actions", [step("order", 1) | {"arrived_at": now}])
    unpaid.alert_unpaid_orders(
        spark, actions, alerts.path, live_run, 5 * SECOND, Clock.WALL
    )
    assert (
        values(read_initial_rows(spark, alerts), "due_at")
        == [now + 5 * SECOND]
        <= [dt.datetime.now(dt.UTC)]
    )


def test_switches_from_archive_to_topic_at_cutover(spark, tables, tmp_path, work, run):
    def make_views(*items_and_hours):
        base_event = {"user_id": 1, "event_type": "view"}
        return [
            base_event | {"merchandise_id": item, "arrived_at": at(hours=hour)}
            for item, hour in items_and_hours
        ]

    def update_totals(archive_path, rows, cutover=at(hours=3)):
        await_queries(
            handover.hand_over_user_totals(
                spark,
                archive_path,
                tables.add("app_actions", rows),
                cutover,
                totals.path,
                run,
            )
        )
        return values(totals.read(spark))

    totals = handover.USER_TOTALS.at(work.path("totals"))
    archive_path = (
        Tables(tmp_path / "archive")
        .add("app_actions", make_views((5, 1), (6, 2), (7, 3)))
        .location
    )
    assert update_totals(archive_path, make_views((6, 2), (7, 3))) == [
        (1, 3, 1, 3, at(hours=1), at(hours=3))
    ]
    assert values(totals.read(spark, before=1)) == [
        (1, 2, 0, 2, at(hours=1), at(hours=2))
    ]
    assert update_totals("/no/longer/needed", make_views((5, 4), (8, 5))) == [
        (1, 5, 3, 4, at(hours=1), at(hours=5))
    ]
    with pytest.raises(ValueError, match="was started with cut"):
        update_totals(archive_path, [], at(hours=4))
