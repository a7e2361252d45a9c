"""DuckDB reference queries defining the expected results of the dashboard jobs."""

from clickmill.jobs.expected import (
    ARRIVAL_DAY,
    ARRIVAL_MILLIS,
    BUYERS,
    DATED_ACTIONS,
    VISITORS,
    floor_time_sql,
    total,
)


def _cumulative_windows_sql(step_minutes: int) -> str:
    """Build a subquery with one row per action for each cumulative window (starting at midnight) that contains it."""
    step_ms = step_minutes * 60_000
    window_ends_sql = f"generate_series({ARRIVAL_MILLIS} // {step_ms} * {step_ms} + {step_ms}, epoch_ms(day + 1), {step_ms})"
    return f"(SELECT *, epoch_ms(unnest({window_ends_sql})) AS window_end FROM (SELECT *, {ARRIVAL_DAY} AS day FROM app_actions))"


SITE_AUDIENCES = f"""
SELECT day, site_id, count(*) AS actions, {VISITORS} AS visitors, {BUYERS} AS buyers,
    count(DISTINCT merchandise_id) FILTER (merchandise_id > 0 AND event_type = 'view') AS viewed_items
FROM {DATED_ACTIONS} GROUP BY ALL
"""

ZONE_DASHBOARD = f"""
SELECT day, zone_id, count(*) AS actions, {VISITORS} AS visitors, {BUYERS} AS buyers,
    count(DISTINCT order_id) FILTER (order_id > 0 AND event_type = 'pay') AS paid_orders
FROM {DATED_ACTIONS} LEFT JOIN (SELECT DISTINCT site_id, zone_id FROM site_zones) USING (site_id)
GROUP BY ALL
"""

SITE_TOTALS = """
SELECT site_id, event_type, count(*) AS actions, min(ts) AS first_ts, max(ts) AS last_ts FROM app_actions GROUP BY ALL
"""

ITEM_COUNTS = """
SELECT merchandise_id, count(*) AS actions,
    count(*) FILTER (event_type = 'view') AS view_count, count(*) FILTER (event_type = 'cart') AS cart_count,
    count(*) FILTER (event_type = 'order') AS order_count, count(*) FILTER (event_type = 'pay') AS pay_count
FROM app_actions WHERE merchandise_id > 0 GROUP BY ALL
"""

TOP_ITEMS = f"""
WITH items AS (
    SELECT day, site_id, merchandise_id, count(DISTINCT user_id) AS viewers, count(*) AS view_count
    FROM {DATED_ACTIONS} WHERE event_type = 'view' AND user_id > 0 AND merchandise_id > 0 GROUP BY ALL
)
SELECT day, site_id, CAST(row_number() OVER board AS INT) AS place, merchandise_id, viewers, view_count
FROM items
WINDOW board AS (PARTITION BY day, site_id ORDER BY viewers DESC, view_count DESC, merchandise_id)
QUALIFY place <= 10
"""

LAST_DAY_METRICS = f"""
SELECT day, site_id, count(*) AS actions, {VISITORS} AS visitors
FROM {DATED_ACTIONS}
WHERE day = {ARRIVAL_DAY} AND day = (SELECT max({ARRIVAL_DAY}) FROM app_actions)
GROUP BY ALL
"""

LIVE_AND_BATCH_METRICS = f"""
SELECT day, event_type, count(*) FILTER (in_time) AS live_actions, count(*) AS batch_actions,
    count(*) FILTER (NOT in_time) AS missed_actions,
    count(DISTINCT user_id) FILTER (user_id > 0 AND in_time) AS live_visitors, {VISITORS} AS batch_visitors
FROM (SELECT *, {ARRIVAL_MILLIS} < epoch_ms(day + 1) + 180000 AS in_time FROM {DATED_ACTIONS})
GROUP BY ALL
"""

LATE_ARRIVAL_RATES = f"""
SELECT day, count(*) AS actions, grace_ms, count(*) FILTER ({ARRIVAL_MILLIS} - ts > grace_ms) AS late_actions,
    late_actions / actions AS late_share
FROM (SELECT *, CAST(unnest([10, 60, 180, 600, 3600, 108000]) AS BIGINT) * 1000 AS grace_ms FROM {DATED_ACTIONS})
GROUP BY day, grace_ms
"""

VIEW_WINDOWS = f"""
SELECT site_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS view_count
FROM (SELECT *, {floor_time_sql("ts", 600_000)} AS window_start FROM {DATED_ACTIONS} WHERE event_type = 'view')
GROUP BY ALL
"""

RECENT_ACTIVITY = f"""
SELECT event_type, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS actions, {VISITORS} AS visitors
FROM (
    SELECT *, {floor_time_sql(ARRIVAL_MILLIS, 900_000)} - to_minutes(unnest([0, 15, 30, 45])) AS window_start FROM app_actions
)
GROUP BY ALL
"""

MINUTE_LOAD = f"""
WITH seconds AS (SELECT site_id, {ARRIVAL_MILLIS} // 1000 AS tick, count(*) AS n FROM app_actions GROUP BY ALL)
SELECT site_id, {floor_time_sql("tick * 1000", 60_000)} AS minute_start, {total("n")} AS actions,
    CAST(count(*) AS INT) AS active_seconds, max(n) AS peak_per_second
FROM seconds GROUP BY ALL
"""

CUMULATIVE_DAILY_METRICS = f"""
SELECT site_id, CAST(day AS TIMESTAMP) AS window_start, window_end, count(*) AS actions, {VISITORS} AS visitors
FROM {_cumulative_windows_sql(60)} GROUP BY ALL
"""

CHANGED_AUDIENCES = f"""
WITH windows AS (
    SELECT site_id, day, window_end, {VISITORS} AS visitors, {BUYERS} AS buyers
    FROM {_cumulative_windows_sql(10)} GROUP BY ALL
)
SELECT * FROM windows
WINDOW curve AS (PARTITION BY site_id, day ORDER BY window_end)
QUALIFY visitors <> lag(visitors, 1, 0) OVER curve OR buyers <> lag(buyers, 1, 0) OVER curve
"""
