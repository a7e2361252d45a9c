-- Follow each group-buying campaign by sales zone: widen the customers' clicks, then keep their totals.

CREATE TABLE IF NOT EXISTS action_feed (
    ts BIGINT, userId BIGINT, eventType STRING, columnType STRING, fromType STRING,
    grouponId BIGINT, siteId BIGINT, merchandiseId BIGINT
) USING json
TBLPROPERTIES (kind = 'json', feed = '${action_feed}');

CREATE TABLE IF NOT EXISTS site_zones (
    mapping_id BIGINT, site_id BIGINT, site_name STRING, zone_id BIGINT, zone_name STRING
) USING parquet LOCATION '${site_zones}'
TBLPROPERTIES (kind = 'dimension');

CREATE TABLE IF NOT EXISTS zoned_clicks (
    msg_id BIGINT, ts BIGINT, user_id BIGINT, event_type STRING, groupon_id BIGINT, site_id BIGINT, zone_id BIGINT
) USING parquet LOCATION '${output}/zoned_clicks'
TBLPROPERTIES (kind = 'append');

CREATE TABLE IF NOT EXISTS campaign_zones (
    groupon_id BIGINT, zone_id BIGINT, actions BIGINT, pay_actions BIGINT, last_ts BIGINT
) USING parquet LOCATION '${output}/campaign_zones'
TBLPROPERTIES (kind = 'keyed', key = 'groupon_id, zone_id');

SET consumer = widen;
SET start = earliest;
INSERT INTO zoned_clicks
SELECT a.msg_id, a.ts, a.userId, a.eventType, a.grouponId, a.siteId, z.zone_id
FROM action_feed a
-- The database keeps a site's id in 32 bits, so a wider id names no site.
LEFT JOIN site_zones z ON try_cast(a.siteId AS INT) = z.site_id
WHERE a.userId > 7;

SET consumer = total;
INSERT INTO campaign_zones
SELECT groupon_id, zone_id, count(*), count_if(event_type = 'pay'), max(ts)
FROM zoned_clicks
GROUP BY groupon_id, zone_id;
