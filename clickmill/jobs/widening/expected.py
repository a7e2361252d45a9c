"""DuckDB SQL queries that define the expected results of the enrichment jobs."""

from clickmill.jobs.expected import (
    ARRIVAL_MILLIS,
    VALID_MILLIS_RANGE,
    CURRENT_PRODUCTS,
    changes,
    final_snapshot_sql,
    primary_site_rows_sql,
    floor_time_sql,
    json_integer_sql,
    messages,
    text,
)

_VALID_SITES = (
    "(SELECT * FROM site_zones WHERE site_id BETWEEN -2147483648 AND 2147483647)"
)
_SITE_VERSIONS = f"""(
    SELECT mapping_id AS id, mapping_id, site_id, site_name, zone_id, 0 AS place, false AS is_delete, NULL AS arrival
    FROM site_zones
    UNION ALL
    SELECT id, id, site_id, site_name, zone_id, place, is_delete, epoch_us(arrived_at)
    FROM {changes("site_zones", ("site_id", "zone_id"), ("site_name",))})"""

DECODED_CLICKS = f"""
SELECT msg_id, doc IS NOT NULL AS parsed, {json_integer_sql("ts")} AS ts, {json_integer_sql("userId")} AS user_id,
    {text("eventType")} AS event_type, {text("columnType")} AS column_type, {text("fromType")} AS from_type,
    {json_integer_sql("grouponId")} AS groupon_id, {json_integer_sql("siteId")} AS site_id, {json_integer_sql("merchandiseId")} AS merchandise_id
FROM {messages("action_feed")}
"""

NAMED_CLICKS = f"""
SELECT msg_id, CASE WHEN ts {VALID_MILLIS_RANGE} THEN strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') END AS tss,
    user_id, event_type, site_id, site_name
FROM ({DECODED_CLICKS}) LEFT JOIN {_VALID_SITES} USING (site_id)
WHERE user_id > 7
"""

SITES_AS_LAST_LOADED = f"""
WITH actions AS (SELECT msg_id, site_id, {floor_time_sql(ARRIVAL_MILLIS, 600_000)} AS loaded_at FROM app_actions),
copies AS (
    SELECT *
    FROM (SELECT DISTINCT loaded_at FROM actions) JOIN {_SITE_VERSIONS} ON place = 0 OR arrival <= epoch_us(loaded_at)
    QUALIFY row_number() OVER (PARTITION BY loaded_at, id ORDER BY place DESC) = 1 AND NOT is_delete
)
SELECT msg_id, site_id, loaded_at, site_name, zone_id
FROM actions LEFT JOIN copies USING (site_id, loaded_at)
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY mapping_id) = 1
"""

SITES_AS_REVISED = f"""
SELECT msg_id, user_id, site_id, site_name, zone_id
FROM app_actions LEFT JOIN {primary_site_rows_sql(final_snapshot_sql(_SITE_VERSIONS))} USING (site_id)
"""

PRICED_ACTIONS = f"""
WITH actions AS (SELECT msg_id, arrived_at, merchandise_id FROM app_actions WHERE merchandise_id > 0),
known AS (
    SELECT a.msg_id, id, category_id, price, soldout
    FROM actions a JOIN {changes("merchandise", ("category_id", "price", "soldout"))} c
        ON id = merchandise_id AND c.arrived_at <= a.arrived_at
    QUALIFY row_number() OVER (PARTITION BY a.msg_id ORDER BY place DESC) = 1 AND NOT is_delete
)
SELECT msg_id, merchandise_id, id IS NOT NULL AS found, category_id, price, soldout
FROM actions LEFT JOIN known USING (msg_id)
"""

DESCRIBED_ACTIONS = f"""
SELECT msg_id, merchandise_id, doc IS NOT NULL AS found, {json_integer_sql("category_id")} AS category_id,
    {text("category_title")} AS category_title, {json_integer_sql("groupon_sale_price_avg")} AS sale_price
FROM app_actions LEFT JOIN {CURRENT_PRODUCTS} USING (merchandise_id)
WHERE merchandise_id > 0
"""

WIDE_ACTIONS = f"""
SELECT msg_id, ts, user_id, event_type, site_id, merchandise_id, site_name, zone_name,
    {text("category_title")} AS category_title, {json_integer_sql("groupon_sale_price_avg")} AS sale_price
FROM app_actions
LEFT JOIN {primary_site_rows_sql(_VALID_SITES)} USING (site_id)
LEFT JOIN {CURRENT_PRODUCTS} USING (merchandise_id)
"""
