"""Decode the cleaned click records that other teams publish as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.formats.json_records import decode_json
from clickmill.sources.shop import create_parquet_source

CLICK_FIELDS = (
    "ts BIGINT, userId BIGINT, eventType STRING, columnType STRING, fromType STRING, grouponId BIGINT, "
    "siteId BIGINT, merchandiseId BIGINT"
)
_COLUMN_NAMES = {
    "userId": "user_id",
    "eventType": "event_type",
    "columnType": "column_type",
    "fromType": "from_type",
    "grouponId": "groupon_id",
    "siteId": "site_id",
    "merchandiseId": "merchandise_id",
}


def decode_clicks(messages: DataFrame, schema: str = CLICK_FIELDS) -> DataFrame:
    """Replace each JSON payload with a `parsed` flag and the `schema` fields, mapped to their column names."""
    return decode_json(messages, schema, rename=_COLUMN_NAMES).drop("payload")


def action_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every stored click message, retaining rows for malformed messages."""
    return decode_clicks(
        create_parquet_source(data_dir, "action_feed").read(spark)
    ).drop("arrived_at")
