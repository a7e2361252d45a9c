"""Expected result of the bundled script, as DuckDB SQL."""

from clickmill.jobs.expected import json_integer_sql, messages, text

CAMPAIGN_ZONES = f"""
WITH clicks AS (
    SELECT {json_integer_sql("ts")} AS ts, {json_integer_sql("userId")} AS user_id, {text("eventType")} AS event_type,
        {json_integer_sql("grouponId")} AS groupon_id, TRY_CAST({json_integer_sql("siteId")} AS INT) AS site_id
    FROM {messages("action_feed")}
)
SELECT groupon_id, zone_id, count(*) AS actions, count(*) FILTER (event_type = 'pay') AS pay_actions, max(ts) AS last_ts
FROM clicks LEFT JOIN site_zones USING (site_id) WHERE user_id > 7 GROUP BY ALL
"""
