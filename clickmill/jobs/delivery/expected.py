"""DuckDB reference queries defining the expected results of the delivery jobs."""

from clickmill.jobs.expected import ARRIVAL_DAY, messages, text, total

INSERTED_MESSAGES = "SELECT payload AS value, 1 AS total FROM action_feed"

CONSUMER_COUNTS = f"""
WITH clicks AS (
    SELECT msg_id, {ARRIVAL_DAY} AS day, {text("eventType")} AS event_type
    FROM {messages("action_feed")} WHERE doc IS NOT NULL
),
seen AS (
    SELECT 'history' AS consumer, * FROM clicks
    UNION ALL SELECT 'today', * FROM clicks WHERE day = (SELECT max({ARRIVAL_DAY}) FROM action_feed)
)
SELECT consumer, event_type, count(*) AS messages, min(msg_id) AS first_msg_id FROM seen GROUP BY ALL
"""

EXPORTED_ACTIONS = "SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at) FROM app_actions"

LOADED_BY_NAME = f"""
SELECT msg_id, arrived_at, ts, user_id, event_type, NULL::VARCHAR AS from_type, NULL::VARCHAR AS column_type,
    NULL::BIGINT AS groupon_id, site_id, NULL::BIGINT AS merchandise_id, NULL::BIGINT AS share_user_id,
    NULL::BIGINT AS order_id
FROM ({EXPORTED_ACTIONS})
"""

ARCHIVE_MANIFEST = f"""
WITH archive AS (
    SELECT 'access_log' AS feed, msg_id, arrived_at, log_line AS body FROM access_log
    UNION ALL SELECT 'event_feed', msg_id, arrived_at, payload FROM event_feed
    UNION ALL SELECT 'binlog_feed', msg_id, arrived_at, payload FROM binlog_feed
)
SELECT feed, {ARRIVAL_DAY} AS day, count(*) AS messages, count(*) - count(body) AS null_messages,
    {total("strlen(body)")} AS text_bytes, min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id
FROM archive GROUP BY ALL
"""

COPY_SUMMARIES = f"""
SELECT sink, {ARRIVAL_DAY} AS day, count(*) AS row_count, count(DISTINCT conversion_id) AS conversions,
    count(DISTINCT tid) AS tids, min(ts) AS min_ts, max(ts) AS max_ts
FROM (SELECT *, unnest(['store', 'lake']) AS sink FROM ad_conversions)
GROUP BY ALL
"""

SEQUENCE_NUMBERS = """
SELECT seq_value, CAST(seq_value % 4 AS INT) AS reader
FROM (SELECT row_number() OVER () + 3 AS seq_value FROM app_actions)
"""
