"""Losslessly transcode JSON events to compact Protobuf messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickmill.formats.json_records import decode_json_map
from clickmill.formats.protobuf import ProtobufFormat
from clickmill.functions.json_values import object_sql
from clickmill.plans.reuse import with_column_once
from clickmill.sinks.append import AppendTable
from clickmill.sinks.fan_out import quarantining
from clickmill.sources.shop import ENVELOPE_SCHEMA
from clickmill.sources.source import Source
from clickmill.streaming.replay import create_backlog_source
from clickmill.streaming.run import Run, await_queries
from clickmill.workspace import Workspace

# Fields common to most events. Add new fields at the end, because Protobuf field numbers are assigned by position.
_TYPED_FIELDS_SCHEMA = (
    "key STRING, uid STRING, ts BIGINT, os STRING, site BIGINT, battery BIGINT, wifi BOOLEAN, page STRING, "
    "load_ms BIGINT, sku STRING, qty BIGINT, words STRING, hits BIGINT, addr STRING, ok BOOLEAN"
)

EVENT_MESSAGE = ProtobufFormat("Event", f"others STRING, {_TYPED_FIELDS_SCHEMA}")
BINARY_EVENTS = AppendTable(f"{ENVELOPE_SCHEMA}, json_bytes INT, message BINARY")


def decode_typed_events(messages_df: DataFrame) -> DataFrame:
    """Add the `parsed` flag and a column for each EVENT_MESSAGE field.

    A typed column is populated only if the JSON value has exactly the declared type. All other fields,
    including nulls, are kept as a JSON string in `others` so the original event can be reconstructed.
    """
    field_types = {
        field.name: field.dataType.simpleString().upper()
        for field in StructType.fromDDL(_TYPED_FIELDS_SCHEMA)
    }
    type_map_sql = (
        "map("
        + ", ".join(
            f"'{name}', '{type_name}'" for name, type_name in field_types.items()
        )
        + ")"
    )
    matching_fields = F.expr(
        f"map_filter(members, (name, value) -> {type_map_sql}[name] = schema_of_variant(value))"
    )
    return with_column_once(
        decode_json_map(messages_df), "fitting", matching_fields
    ).selectExpr(
        *messages_df.columns,
        "members IS NOT NULL AS parsed",
        object_sql(
            "map_filter(members, (name, value) -> NOT map_contains_key(fitting, name))"
        )
        + " AS others",
        *(
            f"CAST(fitting['{name}'] AS {type_name}) AS {name}"
            for name, type_name in field_types.items()
        ),
    )


def transcode_events(
    spark: SparkSession, event_feed: Source, output: str, quarantine: str, run: Run
) -> StreamingQuery:
    """Append each JSON event as a Protobuf message, along with its original size in bytes."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with quarantining(batch_df, quarantine, batch_id) as valid_df:
            BINARY_EVENTS.at(output).write(
                valid_df.withColumn("message", EVENT_MESSAGE.encode()), batch_id
            )

    messages_df = event_feed.stream(spark).withColumn(
        "json_bytes", F.octet_length("payload")
    )
    return run.each_batch(decode_typed_events(messages_df), write_batch)


def event_protobuf_transcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode the stored events and return the decoded messages with their JSON and Protobuf sizes."""
    workspace = Workspace(spark, "transcode_events")
    source = create_backlog_source(workspace, data_dir, "event_feed")
    await_queries(
        transcode_events(
            spark,
            source,
            workspace.path("events"),
            workspace.path("quarantine"),
            Run.once(workspace),
        )
    )
    events_df = (
        BINARY_EVENTS.at(workspace.path("events"))
        .read(spark)
        .withColumn("event", EVENT_MESSAGE.decode("message"))
    )
    decoded_df = events_df.selectExpr(
        "msg_id", "json_bytes", "octet_length(message) AS message_bytes", "event.*"
    )
    return decoded_df.withColumnRenamed("key", "event_key")
