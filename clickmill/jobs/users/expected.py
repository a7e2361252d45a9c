"""Expected results of the user-level jobs, as DuckDB SQL."""

from clickmill.jobs.expected import (
    ARRIVAL_DAY,
    ARRIVAL_MILLIS,
    DATED_ACTIONS,
    floor_time_sql,
)

_SIGNED_IN_ACTIONS = f"(SELECT * FROM {DATED_ACTIONS} WHERE user_id > 0)"
_SHARE_EDGES = "(SELECT * FROM app_actions WHERE user_id > 0 AND share_user_id > 0 AND user_id <> share_user_id)"


def _next_funnel_step_sql(previous_step: str, event_type: str) -> str:
    """Select the users who convert from `previous_step` to `event_type`, with their earliest conversion time."""
    return f"""(
    SELECT a.day, a.site_id, a.user_id, a.event_type, min(a.ts) AS ts
    FROM {_SIGNED_IN_ACTIONS} a JOIN {previous_step} r
        ON a.day = r.day AND a.site_id IS NOT DISTINCT FROM r.site_id AND a.user_id = r.user_id AND a.ts >= r.ts
    WHERE a.event_type = '{event_type}' GROUP BY ALL)"""


SESSIONS = f"""
WITH gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, msg_id) AS gap FROM {_SIGNED_IN_ACTIONS}),
numbered AS (
    SELECT *, sum(IF(gap > 1800000, 1, 0)) OVER (PARTITION BY user_id ORDER BY ts, msg_id) AS visit FROM gaps
)
SELECT user_id, min(ts) AS start_ms, max(ts) AS end_ms,
    count(*) AS actions, count(*) FILTER (event_type = 'pay') AS pay_actions,
    first(from_type ORDER BY ts, msg_id) AS entry_from, first(site_id ORDER BY ts, msg_id) AS entry_site,
    last(event_type ORDER BY ts, msg_id) AS exit_event
FROM numbered GROUP BY user_id, visit
"""

FUNNELS = f"""
WITH views AS (
    SELECT day, site_id, user_id, event_type, min(ts) AS ts FROM {_SIGNED_IN_ACTIONS} WHERE event_type = 'view' GROUP BY ALL
),
carts AS {_next_funnel_step_sql("views", "cart")},
checkouts AS {_next_funnel_step_sql("carts", "order")},
pays AS {_next_funnel_step_sql("checkouts", "pay")}
SELECT day, site_id, count(*) FILTER (event_type = 'view') AS viewed, count(*) FILTER (event_type = 'cart') AS carted,
    count(*) FILTER (event_type = 'order') AS ordered, count(*) FILTER (event_type = 'pay') AS paid
FROM (FROM views UNION ALL FROM carts UNION ALL FROM checkouts UNION ALL FROM pays)
GROUP BY ALL
"""

RETENTION = f"""
WITH cohorts AS (
    SELECT user_id, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM {_SIGNED_IN_ACTIONS} GROUP BY user_id
)
SELECT cohort_day, CAST(day - cohort_day AS INT) AS days_after, cohort_size,
    count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_size AS retention
FROM {_SIGNED_IN_ACTIONS} JOIN cohorts USING (user_id)
GROUP BY cohort_day, day, cohort_size
"""

INVITATION_CHAINS = f"""
WITH RECURSIVE users AS (
    SELECT user_id, inviter_id
    FROM (SELECT DISTINCT unnest([user_id, share_user_id]) AS user_id FROM {_SHARE_EDGES})
    LEFT JOIN (
        SELECT user_id, first(share_user_id ORDER BY ts NULLS LAST, msg_id) AS inviter_id FROM {_SHARE_EDGES} GROUP BY ALL
    ) USING (user_id)
),
chains AS (
    SELECT user_id, user_id AS root_id, 0 AS depth FROM users WHERE inviter_id IS NULL
    UNION ALL SELECT u.user_id, root_id, depth + 1 FROM chains c JOIN users u ON u.inviter_id = c.user_id
)
SELECT user_id, inviter_id, root_id, depth FROM users LEFT JOIN chains USING (user_id)
"""

COMMUNITIES = f"""
WITH RECURSIVE edges AS (
    SELECT user_id AS one, share_user_id AS other FROM {_SHARE_EDGES} UNION SELECT share_user_id, user_id FROM {_SHARE_EDGES}
),
reached AS (
    SELECT one AS user_id, one AS origin FROM edges GROUP BY one HAVING one < min(other)
    UNION SELECT other, origin FROM reached JOIN edges ON one = user_id WHERE other > origin
)
SELECT user_id, min(origin) AS community_id, count(*) OVER (PARTITION BY min(origin)) AS community_size
FROM reached GROUP BY user_id
"""

FIRST_VISITS = f"""
SELECT {ARRIVAL_DAY} AS day, user_id, msg_id, ts, site_id, event_type, from_type
FROM app_actions WHERE user_id > 0
QUALIFY row_number() OVER (PARTITION BY day, user_id ORDER BY arrived_at, msg_id) = 1
"""

LAST_ACTIONS = """
SELECT user_id, msg_id, ts, event_type, site_id, merchandise_id
FROM app_actions WHERE user_id > 0 AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, msg_id DESC) = 1
"""

NUMBERED_ACTIONS = """
WITH gaps AS (
    SELECT msg_id, user_id, epoch_us(arrived_at) AS arrival,
        arrival - lag(arrival) OVER (PARTITION BY user_id ORDER BY arrival, msg_id) AS gap
    FROM app_actions WHERE user_id > 0
),
spells AS (
    SELECT *, sum(IF(gap >= 30 * 3600000000, 1, 0)) OVER (PARTITION BY user_id ORDER BY arrival, msg_id) AS spell
    FROM gaps
)
SELECT msg_id, user_id, row_number() OVER so_far AS running_count,
    make_timestamp(min(arrival) OVER so_far) AS counting_since
FROM spells WINDOW so_far AS (PARTITION BY user_id, spell ORDER BY arrival, msg_id)
"""

TIMER_FIRINGS = f"""
SELECT DISTINCT user_id, {floor_time_sql(ARRIVAL_MILLIS, 10_000)} + INTERVAL 10 SECOND AS fire_at, 123 AS payload
FROM app_actions WHERE user_id IS NOT NULL
"""

USER_TOTALS = """
WITH actions AS (
    SELECT *, epoch_us(arrived_at) AS arrival, max(epoch_us(arrived_at)) OVER () // 86400000000 * 86400000000 AS cut
    FROM app_actions
)
SELECT user_id, count(*) AS actions, count(*) FILTER (arrival >= cut) AS live_actions,
    count(DISTINCT merchandise_id) FILTER (event_type = 'view' AND merchandise_id > 0) AS viewed_items,
    make_timestamp(min(arrival)) AS first_seen, make_timestamp(max(arrival)) AS last_seen
FROM actions WHERE user_id > 0 GROUP BY user_id
"""

UNPAID_ORDERS = """
WITH steps AS (
    SELECT *, epoch_us(arrived_at) AS arrival,
        arrival - lag(arrival) OVER (PARTITION BY order_id ORDER BY arrived_at, msg_id) >= 30 * 3600000000 AS is_afresh
    FROM app_actions WHERE order_id > 0 AND event_type IN ('order', 'pay')
),
lives AS (
    SELECT *, count(*) FILTER (is_afresh) OVER (PARTITION BY order_id ORDER BY arrived_at, msg_id) AS life FROM steps
),
timers AS (
    SELECT *, arrival + 1800000000 AS due FROM lives WHERE event_type = 'order'
    QUALIFY row_number() OVER (PARTITION BY order_id, life ORDER BY arrived_at, msg_id) = 1
)
SELECT msg_id, order_id, user_id, site_id, make_timestamp(due) AS due_at FROM timers t
WHERE NOT EXISTS (
    FROM lives p WHERE p.event_type = 'pay' AND p.order_id = t.order_id AND p.life = t.life AND p.arrival < t.due
)
"""
