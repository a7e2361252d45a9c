"""Three storage layouts for events with dynamic fields, none of which needs a schema change for a new field.

Key-value rows suit queries across all fields, a map suits looking up a few by name, and a JSON string
preserves nested values. See `wide` for a fourth layout with one column per field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.formats.event_json import MEMBERS, EventFormat
from clickmill.formats.json_records import decode_json
from clickmill.functions.json_values import (
    identifier_sql,
    integer_sql,
    json_type_sql,
    string_sql,
    text_sql,
)
from clickmill.functions.times import arrival_day
from clickmill.sinks.append import AppendTable
from clickmill.sinks.fan_out import quarantining
from clickmill.sources.shop import ENVELOPE_SCHEMA, create_parquet_source
from clickmill.sources.source import Source
from clickmill.workspace import Workspace

KEY_VALUE_EVENTS = AppendTable(
    "msg_id BIGINT, member_name STRING, event_key STRING, uid STRING, kind STRING, text_value STRING, "
    "number_value DOUBLE, json_value STRING"
)
MAP_EVENTS = AppendTable(
    "msg_id BIGINT, event_key STRING, uid STRING, ext MAP<STRING, STRING>"
)
JSON_EVENTS = AppendTable(f"{ENVELOPE_SCHEMA}, key STRING, uid STRING, others STRING")


def with_string_fields(messages_df: DataFrame) -> DataFrame:
    """Parse events with `members` as a string map: strings are unescaped, nulls stay null, other values become JSON."""
    string_fields = F.expr(
        f"transform_values({MEMBERS}, (name, value) -> {text_sql('value')})"
    )
    return EventFormat().split(messages_df).withColumn(MEMBERS, string_fields)


def store_as_key_values(
    spark: SparkSession, event_feed: Source, output: str, quarantine: str
) -> None:
    """Append one row per event and dynamic field, with the value in the column that matches its JSON type."""
    with quarantining(
        EventFormat().split(event_feed.read(spark)), quarantine
    ) as valid_df:
        fields_df = valid_df.selectExpr(
            "msg_id",
            "key AS event_key",
            "uid",
            f"explode({MEMBERS}) AS (member_name, value)",
        )
        key_value_df = fields_df.selectExpr(
            "*", f"{json_type_sql('value')} AS kind", f"{text_sql('value')} AS text"
        ).selectExpr(
            "*",
            f"""CASE WHEN kind IN ('string', 'boolean') THEN text WHEN kind = 'number' THEN {identifier_sql("value")}
            END AS text_value""",
            "CAST(IF(kind = 'number', text, NULL) AS DOUBLE) AS number_value",
            "IF(kind IN ('array', 'object'), text, NULL) AS json_value",
        )
        KEY_VALUE_EVENTS.at(output).append(key_value_df)


def event_key_value_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events as key-value rows."""
    workspace = Workspace(spark, "store_as_key_values")
    store_as_key_values(
        spark,
        create_parquet_source(data_dir, "event_feed"),
        workspace.path("events"),
        workspace.path("quarantine"),
    )
    return KEY_VALUE_EVENTS.at(workspace.path("events")).read(spark)


def store_with_map(
    spark: SparkSession, event_feed: Source, output: str, quarantine: str
) -> None:
    """Append each event as its common columns plus a string map of the remaining fields."""
    with quarantining(
        with_string_fields(event_feed.read(spark)), quarantine
    ) as valid_df:
        MAP_EVENTS.at(output).append(
            valid_df.withColumnsRenamed({"key": "event_key", MEMBERS: "ext"})
        )


def event_map_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events in the map layout, with selected fields extracted from the map."""
    workspace = Workspace(spark, "store_with_map")
    store_with_map(
        spark,
        create_parquet_source(data_dir, "event_feed"),
        workspace.path("events"),
        workspace.path("quarantine"),
    )
    events_df = MAP_EVENTS.at(workspace.path("events")).read(spark)
    return events_df.selectExpr(
        "*",
        "size(ext) AS ext_size",
        "ext['os'] AS os",
        "ext['sku'] AS sku",
        "ext['qty'] AS qty",
    )


def store_with_json(
    spark: SparkSession, event_feed: Source, output: str, quarantine: str
) -> None:
    """Append each event as its common columns plus a JSON string of the remaining fields."""
    with quarantining(
        EventFormat().decode(event_feed.read(spark)), quarantine
    ) as valid_df:
        JSON_EVENTS.at(output).append(valid_df)


def report_payments(spark: SparkSession, events: str) -> DataFrame:
    """Aggregate payments by day and method from the nested fields of events stored in the JSON layout."""
    payment_schema = (
        "pay STRUCT<method: VARIANT, cents: STRING>, lines ARRAY<STRUCT<qty: STRING>>"
    )
    payments_df = decode_json(
        JSON_EVENTS.at(events).read(spark).filter("key = 'pay_done'"),
        payment_schema,
        "others",
    )
    quantity_sql = f"aggregate(lines, 0L, (total, line) -> total + coalesce({integer_sql('line.qty')}, 0))"
    return payments_df.groupBy(
        arrival_day(), F.expr(string_sql("pay.method")).alias("pay_method")
    ).agg(
        F.count("*").alias("payments"),
        F.expr(f"coalesce(sum({integer_sql('pay.cents')}), 0) AS total_cents"),
        F.expr("coalesce(sum(array_size(lines)), 0) AS line_count"),
        F.expr(f"coalesce(sum({quantity_sql}), 0) AS total_qty"),
    )


def event_json_extension_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the events in the JSON layout and return the payment report."""
    workspace = Workspace(spark, "store_with_json")
    store_with_json(
        spark,
        create_parquet_source(data_dir, "event_feed"),
        workspace.path("events"),
        workspace.path("quarantine"),
    )
    return report_payments(spark, workspace.path("events"))
