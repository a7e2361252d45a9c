"""Test report boundary conditions on small inputs with hand-computed expected results."""

import datetime as dt

from clickmill.functions.times import MINUTE, SECOND
from clickmill.jobs.binlog import continuity, orders, prices
from clickmill.jobs.dashboards import repair
from clickmill.jobs.events import registered
from clickmill.jobs.users import behaviour
from tests.support.tables import at, make_cdc_message, message, ms, values

MONDAY = dt.date(2025, 3, 3)
TUESDAY = dt.date(2025, 3, 4)


def make_action(user, event_type=None, site=1, **time_offset):
    return {
        "user_id": user,
        "event_type": event_type,
        "site_id": site,
        "ts": ms(**time_offset),
    }


def test_gap_of_exactly_thirty_minutes_continues_session(spark, tables):
    late_launch = make_action(1, "launch", site=None) | {"from_type": "push"}
    actions = [
        make_action(1, "pay", minutes=30),
        make_action(1, None, minutes=30),
        make_action(1, "Pay", 2, minutes=60, milliseconds=1),
    ]
    tables.add(
        "app_actions", [*actions, late_launch, make_action(0, "pay"), {"user_id": 1}]
    )
    assert values(behaviour.user_sessions(spark, tables.folder)) == [
        (1, ms(), ms(minutes=30), 3, 1, "push", None, None),
        (1, ms(hours=1) + 1, ms(hours=1) + 1, 1, 0, None, 2, "Pay"),
    ]


def test_funnel_allows_ties_but_requires_ordered_same_day_steps(spark, tables):
    journeys = {
        1: {"pay": 1, "order": 1, "cart": 1, "view": 1},
        2: {"cart": 1, "view": 2, "order": 3},
        3: {"view": 1, "cart": 2, "pay": 3, "order": 4},
        4: {"view": 23, "cart": 23, "order": 24},
        5: {"cart": 1, "order": 2, "pay": 3},
    }
    actions = [
        make_action(user, step, hours=hour)
        for user, journey in journeys.items()
        for step, hour in journey.items()
    ]
    tables.add("app_actions", actions)
    assert values(behaviour.purchase_funnel(spark, tables.folder)) == [
        (MONDAY, 1, 4, 3, 2, 1)
    ]


def test_retention_counts_users_returning_after_inactive_days(spark, tables):
    visits = ((1, 0), (1, 23), (1, 48), (2, 0), (3, 24), (3, 48), (-1, 0))
    tables.add("app_actions", [make_action(user, hours=hour) for user, hour in visits])
    assert values(behaviour.daily_retention(spark, tables.folder)) == [
        (MONDAY, 0, 2, 2, 1.0),
        (MONDAY, 2, 2, 1, 0.5),
        (TUESDAY, 0, 1, 1, 1.0),
        (TUESDAY, 1, 1, 1, 1.0),
    ]


def test_price_is_valid_until_changed_or_deleted(spark, tables):
    history = [
        ("UPDATE", 2, 5),
        ("INSERT", 1, 5),
        ("UPDATE", 3, 6),
        ("UPDATE", 3, "x"),
        ("UPDATE", 4, None),
    ]
    history += [("DELETE", 5, None), ("INSERT", 7, None)]
    changes = [
        make_cdc_message("merchandise", op, es, {"id": 1, "price": price})
        for op, es, price in history
    ]
    tables.add("binlog_feed", changes)
    assert values(prices.merchandise_price_history(spark, tables.folder)) == [
        (1, 1, 3, 5),
        (1, 3, 5, None),
        (1, 7, None, None),
    ]


def test_payment_reconciliation_classifies_orders(spark, tables):
    statuses = {1: "refunded", 2: "shipped", 3: "created", 4: "paid", 5: "cancelled"}
    inserted_rows = (
        {"id": order_id, "status": status, "amount": 10 * order_id}
        for order_id, status in statuses.items()
    )
    changes = [
        make_cdc_message("shop_order", "DELETE", 2, {"id": 4}),
        make_cdc_message("shop_order", "INSERT", 1, *inserted_rows),
    ]
    tables.add("binlog_feed", changes)
    tables.add(
        "app_actions",
        [{"event_type": "pay", "order_id": order_id} for order_id in (0, 1, 1, 3, 4)],
    )
    assert values(orders.payment_order_reconciliation(spark, tables.folder)) == [
        (1, 2, "refunded", 10, "matched"),
        (2, 0, "shipped", 20, "untracked"),
        (3, 1, "created", 30, "not_paid"),
        (4, 1, None, None, "no_order"),
    ]


def test_gap_audit_classifies_missing_cdc_events(spark, tables):
    def make_change(order_id, op, es, status, old_status=None):
        return make_cdc_message(
            "shop_order",
            op,
            es,
            {"id": order_id, "status": status},
            old=old_status and [{"status": old_status}],
        )

    contiguous_changes = [
        make_change(1, "INSERT", 1, "created"),
        make_change(1, "UPDATE", 2, "paid", "created"),
    ] * 2
    changes_with_gaps = [
        make_change(1, "UPDATE", 3, "refunded", "shipped"),
        make_change(1, "INSERT", 4, "new"),
        make_change(2, "DELETE", 1, "paid"),
    ]
    tables.add("binlog_feed", contiguous_changes + changes_with_gaps)
    assert values(
        continuity.binlog_gap_audit(spark, tables.folder), "row_id", "es", "problem"
    ) == [
        (1, 3, "missing_update"),
        (1, 4, "missing_delete"),
        (2, 1, "missing_insert"),
    ]


def test_delay_equal_to_grace_period_is_not_late(spark, tables):
    actions = tables.add(
        "app_actions",
        [make_action(1) | {"arrived_at": at(seconds=s)} for s in (-5, 10, 10.001, 61)],
    )
    assert values(
        repair.weigh_grace_periods(spark, actions, (10 * SECOND, MINUTE))
    ) == [
        (MONDAY, 4, 10_000, 2, 0.5),
        (MONDAY, 4, 60_000, 1, 0.25),
    ]


def test_schema_drift_lists_each_field_once_per_type(spark, tables):
    payloads = [
        '{"key":"a","n":1}',
        '{"key":"a","n":"1"}',
        '{"key":"a","n":null,"n":1e400}',
        '{"n":[]}',
        "[]",
    ]
    tables.add(
        "event_feed",
        [message(payload, hours=hour) for hour, payload in enumerate(payloads)],
    )
    assert values(registered.event_schema_drift(spark, tables.folder)) == [
        (None, "n", "array", 1, at(hours=3), at(hours=3)),
        ("a", "n", "number", 2, at(), at(hours=2)),
        ("a", "n", "string", 1, at(hours=1), at(hours=1)),
    ]
