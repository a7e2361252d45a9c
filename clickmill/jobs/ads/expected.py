"""Expected results of the click and conversion jobs, as DuckDB SQL."""

from clickmill.jobs.expected import VALID_SECONDS_RANGE, epoch_date_sql, total

_WITHIN_WINDOW = "v.tid = c.tid AND CAST(v.ts AS HUGEINT) - c.ts BETWEEN 0 AND 600"

ALL_MATCHES = f"""
SELECT conversion_id, v.tid, v.ts AS conversion_ts, c.ts AS click_ts, v.ts - c.ts AS lag_seconds,
    offer_id, advertiser_id, payout, gid, acid
FROM ad_conversions v JOIN ad_clicks c ON {_WITHIN_WINDOW}
"""

LABELLED_MATCHES = f"""
SELECT conversion_id, tid, conversion_ts, click_ts, conversion_id || ' : ' || tid AS label
FROM ({ALL_MATCHES})
WHERE conversion_ts {VALID_SECONDS_RANGE} AND click_ts {VALID_SECONDS_RANGE}
"""

LAST_CLICKS = f"""
WITH v AS (
    SELECT * FROM ad_conversions
    QUALIFY row_number() OVER (PARTITION BY conversion_id ORDER BY ts NULLS LAST, tid NULLS LAST) = 1
)
SELECT conversion_id, v.tid, v.ts AS conversion_ts, c.ts IS NOT NULL AS attributed, c.ts AS click_ts,
    offer_id, advertiser_id, payout
FROM v LEFT JOIN ad_clicks c ON {_WITHIN_WINDOW}
QUALIFY row_number() OVER (
    PARTITION BY conversion_id
    ORDER BY c.ts DESC, payout DESC NULLS LAST, offer_id NULLS LAST, advertiser_id NULLS LAST
) = 1
"""

OFFER_REPORT = f"""
WITH clicks AS (
    SELECT *, EXISTS (SELECT 1 FROM ad_conversions v WHERE {_WITHIN_WINDOW}) AS converted
    FROM (SELECT DISTINCT * EXCLUDE (arrived_at) FROM ad_clicks WHERE ts {VALID_SECONDS_RANGE}) c
)
SELECT {epoch_date_sql("ts * 1000")} AS day, advertiser_id, offer_id,
    count(*) AS click_count, count(*) FILTER (converted) AS converted_count,
    count(*) FILTER (converted) / count(*) AS conversion_rate,
    {total("CASE WHEN converted THEN payout END")} AS converted_payout
FROM clicks GROUP BY ALL
"""

ADVERTISER_TOTALS = """
SELECT advertiser_id, count(*) AS click_count, count(payout) AS priced_count, CAST(sum(payout) AS BIGINT) AS payout_sum,
    min(payout) AS payout_min, max(payout) AS payout_max, avg(payout) AS payout_avg
FROM ad_clicks GROUP BY ALL
"""

OFFER_TOTALS = f"""
SELECT offer_id, count(*) AS click_count, count(DISTINCT tid) AS tid_count, {total("payout")} AS payout_sum
FROM ad_clicks GROUP BY ALL
"""

LATE_ROWS = """
WITH both_feeds AS (
    SELECT 'ad_clicks' AS feed, tid, ts, epoch_us(arrived_at) AS arrival FROM ad_clicks
    UNION ALL SELECT 'ad_conversions', tid, ts, epoch_us(arrived_at) FROM ad_conversions
)
SELECT *, TRY_CAST(CAST(newest_ts AS HUGEINT) - ts AS BIGINT) AS behind_seconds
FROM (
    SELECT feed, tid, ts, make_timestamp(arrival) AS arrived_at,
        max(ts) OVER (PARTITION BY feed ORDER BY arrival RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ts
    FROM both_feeds
)
WHERE CAST(newest_ts AS HUGEINT) - ts > 180
"""
