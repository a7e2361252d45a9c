"""Expected results of the binlog jobs, as DuckDB SQL."""

from clickmill.jobs.expected import (
    VALID_MILLIS_RANGE,
    VISITORS,
    row_changes_sql,
    changes,
    epoch_date_sql,
    final_snapshot_sql,
    primary_site_rows_sql,
    json_integer_sql,
    text,
    total,
)


def _json_to_map_sql(doc: str) -> str:
    keys_sql = f"list_distinct(json_keys({doc}))"
    value_sql = f"list_reverse(json_extract_string({doc}, '$.*'))[list_position(list_reverse(json_keys({doc})), name)]"
    return f"CASE WHEN json_type({doc}) = 'OBJECT' THEN map({keys_sql}, [{value_sql} FOR name IN {keys_sql}]) END"


def _before_image_sql(column: str) -> str:
    """Build SQL that selects the JSON object containing the pre-update value of `column`."""
    return f"(CASE WHEN list_contains(json_keys(former), '{column}') THEN former ELSE element END)"


_ORDER_NUMERIC_COLUMNS = (
    "user_id",
    "site_id",
    "merchandise_id",
    "quantity",
    "amount",
    "created_ms",
)
_ORDERS = final_snapshot_sql(
    changes("shop_order", _ORDER_NUMERIC_COLUMNS, ("status", "coupon_id"))
)
_ORDER_ROWS = f"""(
    SELECT *, {json_integer_sql("id", "element")} AS order_id, {json_integer_sql("site_id", "element")} AS site_id,
        {json_integer_sql("amount", "element")} AS amount, {text("status", "element")} AS status
    FROM {row_changes_sql()} WHERE table_name = 'shop_order')"""

CHANGED_ROWS = f"""
SELECT msg_id, row_index, {text("database")} AS database_name, table_name, binlog_type, es,
    {json_integer_sql("ts")} AS captured_ms, {_json_to_map_sql("element")} AS row_values, {_json_to_map_sql("former")} AS old_values
FROM {row_changes_sql()}
"""

EXTRACTED_CHANGES = f"""
WITH RECURSIVE copies AS (
    SELECT msg_id, payload, epoch_us(arrived_at) AS arrival,
        row_number() OVER (PARTITION BY payload ORDER BY arrived_at, msg_id) AS nth
    FROM binlog_feed
),
walk AS (
    SELECT msg_id, payload, nth, true AS kept, arrival AS last_kept FROM copies WHERE nth = 1
    UNION ALL
    SELECT c.msg_id, c.payload, c.nth, c.arrival - w.last_kept >= 30 * 3600000000 AS is_due,
        CASE WHEN is_due THEN c.arrival ELSE w.last_kept END
    FROM walk w JOIN copies c ON c.payload = w.payload AND c.nth = w.nth + 1
),
fresh AS (SELECT * FROM binlog_feed WHERE msg_id IN (SELECT msg_id FROM walk WHERE kept))
SELECT msg_id, row_index, table_name, binlog_type, {json_integer_sql("id", "element")} AS row_id, es
FROM {row_changes_sql("fresh")} WHERE table_name IS NOT NULL
"""

ORDER_INSERTS = f"""
SELECT msg_id, row_index, 'INSERT' AS op, binlog_type, order_id, site_id, amount, status, site_name
FROM {_ORDER_ROWS} LEFT JOIN {primary_site_rows_sql()} USING (site_id)
WHERE binlog_type <> 'DELETE'
"""

ORDER_CHANGELOG = f"""
SELECT msg_id, row_index, CASE binlog_type WHEN 'INSERT' THEN '+I' WHEN 'UPDATE' THEN '+U' ELSE '-D' END AS op,
    order_id, site_id, amount, status
FROM {_ORDER_ROWS}
UNION ALL
SELECT msg_id, row_index, '-U', {json_integer_sql("id", _before_image_sql("id"))}, {json_integer_sql("site_id", _before_image_sql("site_id"))},
    {json_integer_sql("amount", _before_image_sql("amount"))}, {text("status", _before_image_sql("status"))}
FROM {_ORDER_ROWS} WHERE binlog_type = 'UPDATE'
"""

CURRENT_ORDERS = f"""
SELECT id AS order_id, user_id, site_id, merchandise_id, quantity, amount, status, created_ms, coupon_id,
    es AS changed_ms
FROM {_ORDERS}
"""

STATUS_TOTALS = f"""
SELECT site_id, status, count(*) AS orders, {total("amount")} AS total_amount FROM {_ORDERS} GROUP BY ALL
"""

SALES_DASHBOARD = f"""
SELECT {epoch_date_sql("created_ms")} AS day, zone_id, count(*) AS orders, {VISITORS} AS buyers, {total("amount")} AS turnover
FROM {_ORDERS} LEFT JOIN {primary_site_rows_sql()} USING (site_id)
WHERE status IN ('paid', 'shipped') AND created_ms {VALID_MILLIS_RANGE}
GROUP BY ALL
"""

PAYMENT_RECONCILIATION = f"""
WITH tracked AS (
    SELECT order_id, count(*) AS pays FROM app_actions WHERE event_type = 'pay' AND order_id > 0 GROUP BY ALL
),
booked AS (SELECT id AS order_id, *, status IN ('paid', 'shipped', 'refunded') AS is_paid FROM {_ORDERS})
SELECT order_id, coalesce(pays, 0) AS pay_actions, status, amount, CASE
    WHEN pays > 0 AND is_paid THEN 'matched'
    WHEN is_paid THEN 'untracked'
    WHEN id IS NOT NULL THEN 'not_paid'
    ELSE 'no_order'
END AS verdict
FROM tracked FULL JOIN booked USING (order_id)
WHERE pays > 0 OR is_paid
"""

PRICE_PERIODS = f"""
WITH moments AS (
    SELECT id, es, is_delete, price, CASE WHEN is_delete THEN 'absent' ELSE CAST(price AS VARCHAR) END AS state
    FROM {changes("merchandise", ("price",))}
    QUALIFY row_number() OVER (PARTITION BY id, es ORDER BY place DESC) = 1
),
turns AS (
    SELECT * FROM moments WINDOW item AS (PARTITION BY id ORDER BY es)
    QUALIFY row_number() OVER item = 1 OR state IS DISTINCT FROM lag(state) OVER item
)
SELECT id AS merchandise_id, es AS valid_from_ms, lead(es) OVER (PARTITION BY id ORDER BY es) AS valid_to_ms, price
FROM turns QUALIFY NOT is_delete
"""

STATUS_GAPS = f"""
WITH sent_once AS (
    SELECT order_id AS row_id, es, msg_id, row_index, binlog_type, status, former_value
    FROM (SELECT *, {text("status", _before_image_sql("status"))} AS former_value FROM {_ORDER_ROWS})
    WHERE order_id IS NOT NULL AND es IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, es, binlog_type, status, former_value ORDER BY msg_id, row_index
    ) = 1
),
followed AS (
    SELECT *, lag(status) OVER history AS last_seen_value,
        lag(binlog_type <> 'DELETE', 1, false) OVER history AS existed
    FROM sent_once WINDOW history AS (PARTITION BY row_id ORDER BY es, msg_id, row_index)
)
SELECT row_id, es, msg_id, row_index, CASE
    WHEN existed AND binlog_type = 'INSERT' THEN 'missing_delete'
    WHEN NOT existed AND binlog_type <> 'INSERT' THEN 'missing_insert'
    WHEN existed AND former_value IS DISTINCT FROM last_seen_value THEN 'missing_update'
END AS problem, last_seen_value, former_value
FROM followed WHERE problem IS NOT NULL
"""

KEYED_MESSAGES = f"""
WITH published AS (
    SELECT * FROM (SELECT *, {json_integer_sql("id", "element")} AS row_id FROM {row_changes_sql()})
    WHERE table_name IS NOT NULL AND row_id IS NOT NULL AND es IS NOT NULL
    QUALIFY es = max(es) OVER (PARTITION BY table_name, row_id ORDER BY arrived_at, msg_id, row_index)
)
SELECT msg_id, row_index, table_name, row_id, es,
    CASE WHEN binlog_type <> 'DELETE' THEN {_json_to_map_sql("element")} END AS row_values,
    row_number() OVER (PARTITION BY table_name, row_id ORDER BY arrived_at, msg_id, row_index) AS key_position
FROM published
"""
