"""Profile incoming fields, register topic schemas and decode messages using the schema registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.formats.event_json import MEMBERS, EventFormat
from clickmill.formats.registry import SchemaRegistry
from clickmill.functions.json_values import json_type_sql
from clickmill.functions.sql_text import quoted
from clickmill.jobs.widening.clicks import CLICK_FIELDS
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.workspace import Workspace

_EVENT_SCHEMA = "key STRING, uid BIGINT, ts BIGINT, os STRING, site BIGINT"
# Date of the app release that added the experiment group and network fields to events.
_EXPERIMENTS_RELEASE = dt.datetime(2025, 3, 7, tzinfo=dt.UTC)


def profile_members(spark: SparkSession, event_feed: Source) -> DataFrame:
    """Count the observed fields by event key and JSON type, with first-seen and last-seen timestamps.

    This reveals schema drift (added, removed or mistyped fields) that calls for a new schema version.
    """
    events_df = EventFormat(("key",)).split(event_feed.read(spark))
    fields_df = events_df.selectExpr(
        "key AS event_key", "arrived_at", f"explode({MEMBERS}) AS (member_name, value)"
    )
    return fields_df.groupBy(
        "event_key", "member_name", F.expr(json_type_sql("value")).alias("kind")
    ).agg(
        F.count("*").alias("events"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of the stored events."""
    return profile_members(spark, create_parquet_source(data_dir, "event_feed"))


def register_schema(
    spark: SparkSession, registry: str, topic: str, schema: str, valid_from: dt.datetime
) -> None:
    """Register a new schema version for a topic. It may add or remove fields, but not change their types."""
    SchemaRegistry(spark, registry).register(topic, schema, valid_from)


def register_shop_schemas(spark: SparkSession, registry: str) -> None:
    """Idempotently register the schema history of the click and event topics."""
    schema_registry = SchemaRegistry(spark, registry)
    schema_registry.register("action_feed", CLICK_FIELDS)
    schema_registry.register("event_feed", _EVENT_SCHEMA)
    schema_registry.register(
        "event_feed", f"{_EVENT_SCHEMA}, ab STRING, net STRING", _EXPERIMENTS_RELEASE
    )


def decode_registered(
    spark: SparkSession, action_feed: Source, event_feed: Source, registry: str
) -> DataFrame:
    """Decode each click and event message into a typed JSON `record` using its topic's registered schema."""
    schema_registry = SchemaRegistry(spark, registry)

    def decode_topic(topic: str, source: Source) -> DataFrame:
        messages_df = source.read(spark)
        decoded_df = schema_registry.decode(topic, messages_df)
        field_names = decoded_df.drop(
            *messages_df.columns, "schema_version", "parsed"
        ).columns
        record = F.when(F.col("parsed"), F.to_json(F.struct(*map(quoted, field_names))))
        return decoded_df.select(
            F.lit(topic).alias("topic"),
            "msg_id",
            "schema_version",
            "parsed",
            record.alias("record"),
        )

    return decode_topic("action_feed", action_feed).unionByName(
        decode_topic("event_feed", event_feed)
    )


def registered_schema_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the shop's schemas and use them to decode both stored topics."""
    registry = Workspace(spark, "decode_registered").path("registry")
    register_shop_schemas(spark, registry)
    return decode_registered(
        spark,
        create_parquet_source(data_dir, "action_feed"),
        create_parquet_source(data_dir, "event_feed"),
        registry,
    )
