"""The shop's feeds and tables. Every feed schema starts with the broker's message ID and arrival time."""

from __future__ import annotations

from clickmill.sources.database import DatabaseSource
from clickmill.sources.kafka import KAFKA_SCHEME, KafkaSource, parse_kafka_address
from clickmill.sources.lines import LINES_SCHEME, LineSource
from clickmill.sources.source import Source

ENVELOPE_SCHEMA = "msg_id BIGINT, arrived_at TIMESTAMP"
JSON_FEED_SCHEMA = f"{ENVELOPE_SCHEMA}, payload STRING"

SCHEMAS = {
    "access_log": f"{ENVELOPE_SCHEMA}, shard INT, msg_key STRING, log_line STRING",
    "action_feed": JSON_FEED_SCHEMA,
    "app_actions": (
        f"{ENVELOPE_SCHEMA}, ts BIGINT, user_id BIGINT, event_type STRING, from_type STRING, column_type STRING, "
        "groupon_id BIGINT, site_id BIGINT, merchandise_id BIGINT, share_user_id BIGINT, order_id BIGINT"
    ),
    "event_feed": JSON_FEED_SCHEMA,
    "binlog_feed": JSON_FEED_SCHEMA,
    "product_docs": JSON_FEED_SCHEMA,
    "ad_clicks": (
        "tid BIGINT, offer_id BIGINT, advertiser_id BIGINT, payout INT, gid INT, acid INT, ts BIGINT, "
        "arrived_at TIMESTAMP"
    ),
    "ad_conversions": "conversion_id BIGINT, tid BIGINT, ts BIGINT, arrived_at TIMESTAMP",
    "students": "student_id BIGINT, student_name STRING, class_name STRING, age INT",
    "exam_results": "student_id BIGINT, score1 DOUBLE, score2 DOUBLE",
    "site_zones": "mapping_id BIGINT, site_id BIGINT, site_name STRING, zone_id BIGINT, zone_name STRING",
    "route_rules": "rule_id BIGINT, event_key STRING, topic STRING, enabled BOOLEAN, published_at TIMESTAMP",
    "schema_versions": (
        "schema_id BIGINT, topic STRING, version BIGINT, members ARRAY<STRUCT<name:STRING,type:STRING>>, "
        "valid_from TIMESTAMP"
    ),
}

_TEXT_FEEDS = {"access_log", "action_feed", "event_feed", "binlog_feed", "product_docs"}


def create_table_source(table_name: str, location: str) -> Source:
    """Create a table's source from a Parquet path, `lines:<text files>`, `kafka://<brokers>/<topic>` or JDBC URL."""
    if location.startswith("jdbc:"):
        return DatabaseSource(
            location, SCHEMAS[table_name], options={"dbtable": table_name}
        )
    return create_source(
        location, SCHEMAS[table_name], is_text=table_name in _TEXT_FEEDS
    )


def create_source(location: str, schema: str, *, is_text: bool) -> Source:
    """Create a file or Kafka source for any feed. Set `is_text` if its last column holds unparsed messages."""
    if location.startswith(LINES_SCHEME):
        if not is_text:
            raise ValueError(
                f"typed columns cannot be read from the lines of text at {location}"
            )
        return LineSource(location.removeprefix(LINES_SCHEME), schema)
    if location.startswith(KAFKA_SCHEME):
        topic, broker_options = parse_kafka_address(location)
        return KafkaSource(topic, schema, options=broker_options)
    return Source(location, schema, rebalance_by="msg_id" if is_text else None)


def create_parquet_source(data_dir: str, table_name: str) -> Source:
    """Create a source for the table stored at `<data_dir>/<table_name>.parquet`."""
    return create_table_source(
        table_name, f"{data_dir.rstrip('/')}/{table_name}.parquet"
    )
