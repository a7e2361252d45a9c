"""Expected results of the event jobs, as DuckDB SQL. Results containing JSON have multiple valid serializations."""

from clickmill.jobs.expected import (
    ARRIVAL_DAY,
    json_integer_sql,
    json_field_sql,
    messages,
    text,
    total,
)

_EVENTS = f"(SELECT *, {text('key')} AS event_key FROM {messages('event_feed')})"

ROUTED_BY_LATEST_RULES = f"""
WITH rules AS (
    SELECT * FROM route_rules
    QUALIFY row_number() OVER (PARTITION BY event_key, topic ORDER BY published_at DESC, rule_id DESC) = 1 AND enabled
)
SELECT msg_id, CASE WHEN doc IS NULL THEN '__invalid' ELSE coalesce(rules.topic, '__unrouted') END AS topic,
    event_key, payload
FROM {_EVENTS} LEFT JOIN rules USING (event_key)
"""

ROUTED_BY_POINT_IN_TIME_RULES = f"""
WITH parsed AS (SELECT * FROM {_EVENTS} WHERE doc IS NOT NULL),
routes AS (
    SELECT msg_id, topic, rule_id FROM parsed JOIN route_rules USING (event_key)
    WHERE published_at <= arrived_at
    QUALIFY row_number() OVER (PARTITION BY msg_id, topic ORDER BY published_at DESC, rule_id DESC) = 1 AND enabled
)
SELECT msg_id, coalesce(routes.topic, '__unrouted') AS topic, event_key, rule_id
FROM parsed LEFT JOIN routes USING (msg_id)
"""

PAYMENT_REPORT = f"""
WITH payments AS (
    SELECT {ARRIVAL_DAY} AS day, {json_field_sql("pay")} AS pay, json_extract({json_field_sql("lines")}, '$[*]') AS lines
    FROM {_EVENTS} WHERE event_key = 'pay_done'
)
SELECT day, {text("method", "pay")} AS pay_method, count(*) AS payments,
    {total(json_integer_sql("cents", "pay"))} AS total_cents, {total("len(lines)")} AS line_count,
    {total(f"list_sum([{json_integer_sql('qty', 'item')} FOR item IN lines])")} AS total_qty
FROM payments GROUP BY ALL
"""

FIELD_PROFILE = f"""
WITH members AS (
    SELECT msg_id, epoch_us(arrived_at) AS arrival, {json_field_sql("key")} AS its_key, unnest(json_keys(doc)) AS member_name,
        unnest(json_type(doc, '$.*')) AS type_name, generate_subscripts(json_keys(doc), 1) AS place
    FROM {messages("event_feed")}
)
SELECT
    CASE WHEN regexp_full_match(CAST(its_key AS VARCHAR), '".*"|-?[0-9]+') THEN its_key ->> '$' END AS event_key,
    member_name,
    CASE
        WHEN type_name = 'VARCHAR' THEN 'string'
        WHEN type_name IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type_name)
        ELSE 'number'
    END AS kind,
    count(*) AS events, make_timestamp(min(arrival)) AS first_seen, make_timestamp(max(arrival)) AS last_seen
FROM (SELECT * FROM members QUALIFY row_number() OVER (PARTITION BY msg_id, member_name ORDER BY place DESC) = 1)
WHERE member_name <> 'key'
GROUP BY ALL
"""
