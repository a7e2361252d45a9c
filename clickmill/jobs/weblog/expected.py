"""DuckDB SQL queries that define the expected results of the access-log jobs."""

from clickmill.jobs.expected import (
    ARRIVAL_DAY,
    VISITORS,
    epoch_date_sql,
    primary_site_rows_sql,
    floor_time_sql,
)

# Patterns for a percent-encoded UTF-8 character and for the longest valid prefix of a truncated sequence.
_UTF8_CONTINUATION_BYTE = "%[89ab][0-9a-f]"
_UTF8_THREE_BYTE_PREFIX = (
    f"(?:%e0%[ab][0-9a-f]|%ed%[89][0-9a-f]|%e[1-9abcef]{_UTF8_CONTINUATION_BYTE})"
)
_UTF8_FOUR_BYTE_PREFIX = (
    f"(?:%f0%[9ab][0-9a-f]|%f4%8[0-9a-f]|%f[123]{_UTF8_CONTINUATION_BYTE})"
)
_UTF8_VALID_SEQUENCE = f"%[0-7][0-9a-f]|%(?:c[2-9a-f]|d[0-9a-f]){_UTF8_CONTINUATION_BYTE}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}|[^%]+"
_UTF8_INVALID_SEQUENCE = f"{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}|{_UTF8_FOUR_BYTE_PREFIX}|{_UTF8_THREE_BYTE_PREFIX}|%.."


def _with_params_sql(lines_sql: str) -> str:
    """Return SQL that adds a `params` map to log lines already split into the field list `f`."""
    return rf"""(
    WITH lines AS {lines_sql},
    pieces AS (
        SELECT msg_id, unnest(all_pieces) AS piece, generate_subscripts(all_pieces, 1) AS place
        FROM (SELECT msg_id, string_split(replace(f[15], '%', ''), '&') AS all_pieces FROM lines)
    ),
    pairs AS (
        SELECT msg_id, parts[1] AS name, replace(replace(arg_max(parts[2], place), '\x', '%'), '+', ' ') AS escaped
        FROM (SELECT *, string_split(rtrim(piece, '='), '=') AS parts FROM pieces)
        WHERE len(parts) = 2
        GROUP BY msg_id, name
    ),
    maps AS (
        SELECT msg_id, list((name, CASE
            WHEN NOT contains(escaped, '%') THEN escaped
            WHEN regexp_full_match(escaped, '(?i)(?:[^%]|%[0-9a-f][0-9a-f])*') THEN array_to_string([
                CASE WHEN regexp_full_match(part, '(?i){_UTF8_VALID_SEQUENCE}') THEN url_decode(part) ELSE chr(65533) END
                FOR part IN regexp_extract_all(escaped, '(?i){_UTF8_VALID_SEQUENCE}|{_UTF8_INVALID_SEQUENCE}')
            ], '')
        END)) AS entries
        FROM pairs GROUP BY msg_id
    )
    SELECT lines.*, map_from_entries(coalesce(entries, [])) AS params FROM lines LEFT JOIN maps USING (msg_id))"""


def _integer_sql(expr: str) -> str:
    return f"TRY_CAST(regexp_extract({expr}, '^[+-]?[0-9]+$') AS BIGINT)"


def _integer_params_sql(default: int, **param_names: str) -> str:
    return ", ".join(
        f"coalesce({_integer_sql(f'params[{name!r}]')}, {default}) AS {alias}"
        for alias, name in param_names.items()
    )


def _decimal_params_sql(default: int, **param_names: str) -> str:
    cast_template = r"TRY_CAST(regexp_extract(params[{!r}], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)"
    cast_exprs = {
        alias: cast_template.format(name) for alias, name in param_names.items()
    }
    return ", ".join(
        f"CASE WHEN isfinite({expr}) THEN {expr} ELSE {default} END AS {alias}"
        for alias, expr in cast_exprs.items()
    )


def _texts(**param_names: str) -> str:
    return ", ".join(
        f"coalesce(params[{name!r}], '') AS {alias}"
        for alias, name in param_names.items()
    )


_SPLIT_LINES = "(SELECT *, string_split(log_line, '|') AS f FROM access_log)"
_LINES_WITH_PARAMS = _with_params_sql(
    f"(SELECT * FROM {_SPLIT_LINES} WHERE len(f) >= 15)"
)
_LOGGED_MILLIS = (
    "TRY_CAST(regexp_extract(replace(f[5], '.', ''), '^[0-9]{1,14}$') AS BIGINT)"
)
_CLASSIFIED_LINES = """(
    SELECT *, string_split(rtrim(replace(log_line, '%', ''), '|'), '|') AS f, CASE
        WHEN log_line IS NULL THEN 'null_line'
        WHEN len(f) < 15 THEN 'too_few_fields'
        WHEN starts_with(f[1], '127.0.0.1') THEN 'local'
        WHEN f[2] <> 'beacon.shop.example' THEN 'other_host'
        WHEN f[6] IN ('HEAD / HTTP/1.0', 'GET / HTTP/1.0') THEN 'probe'
        WHEN starts_with(f[6], 'OPTIONS') THEN 'options'
        WHEN f[15] = '' THEN 'empty_query'
        ELSE 'kept'
    END AS outcome
    FROM access_log)"""
_VALID_LINES = _with_params_sql(
    f"(SELECT * FROM {_CLASSIFIED_LINES} WHERE outcome = 'kept')"
)

CLICK_RECORDS = f"""
SELECT msg_id, {_LOGGED_MILLIS} AS ts, strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS tss,
    {_integer_params_sql(0, user_id="userid")},
    {_texts(event_type="eventType", from_type="fromType", column_type="columnType")},
    {_integer_params_sql(0, groupon_id="grouponid", site_id="site_id", partner_id="partner_id", category_id="categorySec_id")},
    {_integer_params_sql(0, merchandise_id="merchandiseId", share_user_id="share_userid", order_id="orderid")},
    {_integer_params_sql(0, active_id="activeid", point_index="point_index", flash_kill_tab_id="flashkilltabid")},
    {_integer_params_sql(0, live_id="live_id", kingkong_id="kingkong_id")},
    {_decimal_params_sql(0, latitude="lat", longitude="lon")}
FROM {_VALID_LINES}
"""

PUBLISHED_CLICKS = f"SELECT site_id, user_id FROM ({CLICK_RECORDS})"

DATED_CLICKS = f"""
SELECT msg_id, {_LOGGED_MILLIS} AS ts, strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS tss,
    strftime(epoch_ms(ts), '%Y-%m-%d') AS tss_day,
    {_integer_params_sql(-1, user_id="userid")},
    {_texts(event_type="eventType", from_type="fromType", column_type="columnType")},
    {_integer_params_sql(-1, site_id="site_id", groupon_id="grouponid", partner_id="partner_id", category_id="categoryid")},
    {_integer_params_sql(-1, sec_category_id="categorySec_id", merchandise_id="merchandiseid", share_user_id="share_userid")},
    {_integer_params_sql(-1, active_id="activeid", point_index="point_index", kingkong_id="kingkong_id")},
    {_integer_params_sql(-1, flash_kill_tab_id="flashkilltabid", live_id="live_id", order_id="orderid")},
    {_decimal_params_sql(-1, latitude="lat", longitude="lon")},
    {_texts(coupon_id="couponid", search_tag="searchTag", area_name="to_areaname")}
FROM {_LINES_WITH_PARAMS}
WHERE len(f) = 15 AND length(f[15]) > 1
"""

LOG_COLUMNS = f"""
SELECT msg_id, v[1] AS remote_addr, v[2] AS host, v[3] AS request_time, v[4] AS time_local, v[5] AS msec,
    v[6] AS request, v[7] AS status, v[8] AS body_bytes_sent, v[9] AS http_referer, v[10] AS http_cookie,
    v[11] AS http_user_agent, v[12] AS http_x_forwarded_for, v[13] AS upstream_addr, v[14] AS request_length,
    v[15] AS query_string
FROM (SELECT msg_id, [nullif(field, '') FOR field IN f] AS v FROM {_SPLIT_LINES} WHERE len(f) = 15)
"""

LINE_OUTCOMES = f"""
SELECT {ARRIVAL_DAY} AS day, outcome, count(*) AS messages, min(msg_id) AS first_msg_id FROM {_CLASSIFIED_LINES} GROUP BY ALL
"""

HOURLY_ZONE_METRICS = f"""
SELECT {floor_time_sql("ts", 3_600_000)} AS hour_start, zone_id, event_type,
    count(*) AS actions, count(DISTINCT user_id) AS visitors
FROM ({CLICK_RECORDS}) LEFT JOIN {primary_site_rows_sql()} USING (site_id)
WHERE user_id > 7 AND ts IS NOT NULL
GROUP BY ALL
"""

DAILY_SITE_REPORT = f"""
SELECT {epoch_date_sql("ts")} AS day, site_id, site_name, zone_id,
    count(*) AS actions, {VISITORS} AS visitors, count(*) FILTER (event_type = 'pay') AS pay_actions
FROM ({CLICK_RECORDS}) LEFT JOIN {primary_site_rows_sql()} USING (site_id)
WHERE ts IS NOT NULL AND msg_id IN (SELECT min(msg_id) FROM access_log GROUP BY log_line)
GROUP BY ALL
"""

LAST_COMPLETE_DAY_RAW_VIEWS = f"""
SELECT msg_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at, shard, log_line
FROM (SELECT *, {ARRIVAL_DAY} AS day FROM {_SPLIT_LINES})
WHERE day = (SELECT max({ARRIVAL_DAY}) - 1 FROM access_log)
    AND list_contains(string_split(f[15], '&'), 'eventType=view')
"""

SHARD_LOADS = f"""
WITH per_key AS (SELECT {ARRIVAL_DAY} AS day, shard, msg_key, count(*) AS n FROM access_log GROUP BY ALL)
SELECT day, shard, CAST(sum(n) AS BIGINT) AS messages, sum(n) / avg(sum(n)) OVER (PARTITION BY day) AS load_ratio,
    count(msg_key) AS distinct_keys,
    first(msg_key ORDER BY n DESC, msg_key) FILTER (msg_key IS NOT NULL) AS top_key,
    coalesce(max(n) FILTER (msg_key IS NOT NULL), 0) AS top_key_messages
FROM per_key GROUP BY day, shard
"""

PARAM_MAPS = f"SELECT msg_id, params, CAST(cardinality(params) AS INT) AS param_count FROM {_LINES_WITH_PARAMS}"

PARAM_COLUMNS = f"""
SELECT msg_id, params['userid'] AS user_id, params['eventType'] AS event_type, params['searchTag'] AS search_tag,
    params['to_areaname'] AS area_name, params['couponid'] AS coupon_id
FROM {_LINES_WITH_PARAMS}
"""

PARAM_PROFILE = f"""
SELECT entry.key AS param_name, count(*) AS messages, count(*) - count(entry.value) AS undecodable,
    count({_integer_sql("entry.value")}) AS integers, count(DISTINCT entry.value) AS distinct_values,
    make_timestamp(min(epoch_us(arrived_at))) AS first_seen
FROM (SELECT arrived_at, unnest(map_entries(params)) AS entry FROM {_LINES_WITH_PARAMS})
GROUP BY ALL
"""

SEARCH_TERMS = f"""
SELECT day, term, count(*) AS searches, {VISITORS} AS searchers
FROM (
    SELECT {ARRIVAL_DAY} AS day, params['searchTag'] AS term, {_integer_params_sql(0, user_id="userid")}
    FROM {_LINES_WITH_PARAMS} WHERE params['eventType'] = 'search'
)
WHERE term IS NOT NULL
GROUP BY ALL
"""
