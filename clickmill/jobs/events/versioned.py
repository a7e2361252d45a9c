"""Decode a streaming topic using a schema registry table, so that schema evolution requires no restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.formats.json_records import decode_json_map
from clickmill.functions.json_values import integer_sql, json_type_sql, object_sql
from clickmill.operators.lookup import lookup_join
from clickmill.plans.reuse import with_column_once
from clickmill.sinks.append import AppendTable
from clickmill.sinks.fan_out import quarantining
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.replay import create_backlog_source
from clickmill.streaming.run import Run, await_queries
from clickmill.workspace import Workspace

VERSIONED_RECORDS = AppendTable(
    "msg_id BIGINT, version BIGINT, record STRING, mistyped ARRAY<STRING>, undeclared ARRAY<STRING>"
)

# Maps each JSON type to the registry type that accepts it without conversion.
_JSON_TYPE_MAP_SQL = "map('number', 'number', 'string', 'text', 'boolean', 'boolean', 'array', 'json', 'object', 'json')"
_TYPED_VALUE_SQL = f"""CASE
    WHEN types[name] = 'integer' THEN CAST({integer_sql("CAST(value AS STRING)")} AS VARIANT)
    WHEN types[name] = {_JSON_TYPE_MAP_SQL}[{json_type_sql("value")}] THEN value
END"""


def decode_by_versions(
    spark: SparkSession,
    event_feed: Source,
    schema_versions: Source,
    output: str,
    quarantine: str,
    run: Run,
    topic: str = "event_feed",
) -> StreamingQuery:
    """Append each message as a JSON `record` of the fields that match the schema version in effect at arrival.

    The registry is reloaded for every micro-batch. If versions share a `valid_from`, the last registered applies.
    If a field is declared twice, its first type applies. Mistyped and undeclared fields are listed by name;
    before a topic's first version, all fields are undeclared. Null fields are treated as missing.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions_df = _get_validity_periods(
            schema_versions.read(batch_df.sparkSession).filter(F.col("topic") == topic)
        )
        as_of_condition = "valid_from <= arrived_at AND (replaced_at IS NULL OR arrived_at < replaced_at)"
        with quarantining(batch_df, quarantine, batch_id) as valid_df:
            versioned_df = lookup_join(
                valid_df.withColumn("topic", F.lit(topic)),
                versions_df,
                ["topic"],
                "left",
                as_of_condition,
            )
            VERSIONED_RECORDS.at(output).write(
                _apply_schema_types(versioned_df), batch_id
            )

    messages_df = decode_json_map(event_feed.stream(spark))
    return run.each_batch(
        messages_df.withColumn("parsed", F.isnotnull("members")), write_batch
    )


def live_schema_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored events using the stored schema registry and return the records."""
    workspace = Workspace(spark, "decode_by_versions")
    sources = create_backlog_source(
        workspace, data_dir, "event_feed"
    ), create_parquet_source(data_dir, "schema_versions")
    await_queries(
        decode_by_versions(
            spark,
            *sources,
            workspace.path("records"),
            workspace.path("quarantine"),
            Run.once(workspace),
        )
    )
    return VERSIONED_RECORDS.at(workspace.path("records")).read(spark)


def _get_validity_periods(versions_df: DataFrame) -> DataFrame:
    deduplicated_fields_sql = "filter(members, (member, place) -> array_position(members.name, member.name) = place + 1)"
    replaced_at = F.lead("valid_from").over(
        Window.partitionBy("topic").orderBy("valid_from", "schema_id")
    )
    field_types = F.expr(f"map_from_entries({deduplicated_fields_sql})")
    return versions_df.select(
        "topic",
        "version",
        "valid_from",
        replaced_at.alias("replaced_at"),
        field_types.alias("types"),
    )


def _apply_schema_types(messages_df: DataFrame) -> DataFrame:
    non_null_fields_sql = (
        "map_filter(members, (name, value) -> NOT is_variant_null(value))"
    )
    invalid_names_sql = (
        "sort_array(map_keys(map_filter(typed, (name, value) -> value IS NULL)))"
    )
    is_declared_sql = "coalesce(map_contains_key(types, name), false)"
    typed_df = with_column_once(
        messages_df,
        "typed",
        F.expr(
            f"transform_values({non_null_fields_sql}, (name, value) -> {_TYPED_VALUE_SQL})"
        ),
    )
    return typed_df.selectExpr(
        "msg_id",
        "version",
        f"{object_sql('map_filter(typed, (name, value) -> value IS NOT NULL)')} AS record",
        f"filter({invalid_names_sql}, name -> {is_declared_sql}) AS mistyped",
        f"filter({invalid_names_sql}, name -> NOT {is_declared_sql}) AS undeclared",
    )
