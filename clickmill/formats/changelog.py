"""Change data capture (CDC) messages in canal-json format: one message per statement, with its changed rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from clickmill.formats.json_records import decode_json, may_exceed_parser_limits_sql
from clickmill.functions.json_values import integer_sql
from clickmill.functions.sql_text import literal, quoted

# Changes are applied in order of commit time, message ID, then row index within the message.
CHANGE_ORDER = ("es", "msg_id", "row_index")
CHANGE_ORDER_SCHEMA = "es BIGINT, msg_id BIGINT, row_index INT"

_ROW_ARRAY_TYPE = "ARRAY<MAP<STRING, STRING>>"
_STATEMENT_SCHEMA = f"database STRING, table STRING, type STRING, es BIGINT, ts BIGINT, data {_ROW_ARRAY_TYPE}, old {_ROW_ARRAY_TYPE}"
_COLUMN_RENAMES = {
    "database": "database_name",
    "table": "table_name",
    "type": "binlog_type",
    "ts": "captured_ms",
}


def decode_statements(messages: DataFrame) -> DataFrame:
    """Decode canal-json messages, adding a `parsed` flag and one column per statement field."""
    return decode_json(messages, _STATEMENT_SCHEMA, rename=_COLUMN_RENAMES)


def explode_row_changes(
    statements: DataFrame, *, append_only: bool = False
) -> DataFrame:
    """Explode decoded statements into one row per changed database row.

    `binlog_type` is the change type, `row_values` the after image (the before image for a DELETE), and
    `old_values` the previous values of an update's changed columns. `append_only` drops deletes and
    `old_values` and adds `op`, always INSERT, so that the rows can be joined and appended without retractions.
    """
    change_types = (
        ("INSERT", "UPDATE") if append_only else ("INSERT", "UPDATE", "DELETE")
    )
    metadata_columns = (
        "msg_id",
        "arrived_at",
        "database_name",
        "table_name",
        "binlog_type",
        "es",
        "captured_ms",
    )
    row_pairs_sql = (
        "slice(arrays_zip(data, coalesce(old, array())), 1, array_size(data))"
    )
    changes = (
        statements.filter(F.col("binlog_type").isin(*change_types))
        .selectExpr(
            *metadata_columns, f"posexplode({row_pairs_sql}) AS (row_index, pair)"
        )
        .selectExpr(*metadata_columns, "row_index", "pair.*")
        .toDF(*metadata_columns, "row_index", "row_values", "old_values")
    )
    return (
        changes.drop("old_values").withColumn("op", F.lit("INSERT"))
        if append_only
        else changes
    )


def extract_table_changes(
    messages: DataFrame, table: str, *, append_only: bool = False
) -> DataFrame:
    """Return the row-level changes of one source table, as produced by `explode_row_changes`.

    Undecodable messages are dropped. For streams, the observed metric `undecodable_<table>` counts those that
    may belong to the table and, in `beyond_parser_limits`, the subset that may exceed the parser's limits.
    The extraction job retains their raw payloads.
    """
    # Prefilter to avoid parsing most messages from other tables. Keep payloads that contain a backslash,
    # since the table name may be escaped.
    candidates = messages.filter(
        F.col("payload").contains(f'"{table}"') | F.col("payload").contains("\\")
    )
    statements = decode_statements(candidates.select("msg_id", "arrived_at", "payload"))
    if statements.isStreaming:
        oversized_count = F.expr(
            f"count_if(NOT parsed AND {may_exceed_parser_limits_sql('payload')}) AS beyond_parser_limits"
        )
        statements = statements.observe(
            f"undecodable_{table}",
            F.expr("count_if(NOT parsed) AS messages"),
            oversized_count,
        )
    return explode_row_changes(
        statements.filter(F.col("table_name") == table), append_only=append_only
    )


def extract_keyed_changes(messages: DataFrame, table: str, schema: str) -> DataFrame:
    """Return the changes of one table that can be applied by key: those with an integer `id` and `es`.

    The result contains `id`, the columns in `schema`, `row_values`, `arrived_at`, `_deleted` and the
    CHANGE_ORDER columns.
    """
    common_columns = (
        "row_values",
        "arrived_at",
        "binlog_type = 'DELETE' AS _deleted",
        *CHANGE_ORDER,
    )
    changes = extract_table_changes(messages, table).selectExpr(
        *row_columns_sql(f"id BIGINT, {schema}"), *common_columns
    )
    return changes.filter("id IS NOT NULL AND es IS NOT NULL")


def row_columns_sql(schema: str) -> list[str]:
    """Return SQL that extracts the columns in `schema` from `row_values`. Values that fail to cast become null."""
    return _cast_columns_sql(schema, lambda key_sql: f"row_values[{key_sql}]")


def previous_value_sql(key_sql: str) -> str:
    """Return SQL for a column's string value before the change. `old_values` holds only the changed columns."""
    return f"IF(map_contains_key(old_values, {key_sql}), old_values, row_values)[{key_sql}]"


def to_retract_stream(changes: DataFrame, schema: str) -> DataFrame:
    """Convert the output of `explode_row_changes` to a retract stream with `op` and the columns in `schema`.

    An insert emits `+I` and a delete `-D`. An update retracts the old row with `-U` and adds the new row with `+U`.
    """
    ops = "CASE binlog_type WHEN 'INSERT' THEN array('+I') WHEN 'DELETE' THEN array('-D') ELSE array('-U', '+U') END"
    exprs = _cast_columns_sql(
        schema,
        lambda key_sql: f"IF(op = '-U', {previous_value_sql(key_sql)}, row_values[{key_sql}])",
    )
    return changes.selectExpr("*", f"explode({ops}) AS op").selectExpr(
        "msg_id", "row_index", "op", *exprs
    )


def _cast_columns_sql(schema: str, get_value_sql: Callable[[str], str]) -> list[str]:
    exprs = []
    for field in StructType.fromDDL(schema):
        raw_sql = get_value_sql(literal(field.name))
        is_integer = field.dataType == LongType()
        cast_sql = (
            integer_sql(raw_sql)
            if is_integer
            else f"try_cast({raw_sql} AS {field.dataType.simpleString()})"
        )
        exprs.append(f"{cast_sql} AS {quoted(field.name)}")
    return exprs
