"""A wide event table whose schema evolves by adding a string column for each new field.

The table directory contains `rows` (the data) and `columns` (the field-to-column mapping). Each batch writes
only the columns it populates; columns missing from a file are read as null.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.formats.event_json import MEMBERS
from clickmill.functions.sql_text import literal, quoted
from clickmill.jobs.events.layouts import with_string_fields
from clickmill.operators.aggregates import Metrics
from clickmill.operators.lookup import lookup_join
from clickmill.sinks.append import AppendTable
from clickmill.sinks.fan_out import quarantining
from clickmill.sources.source import Source
from clickmill.streaming.replay import create_backlog_source
from clickmill.streaming.run import Run, await_queries
from clickmill.workspace import Workspace

_BASE_SCHEMA = "msg_id BIGINT, key STRING, uid STRING"
_COLUMN_MAPPING = AppendTable("member_name STRING, column_name STRING")
_SAFE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9]*(_[a-z0-9]+)*")
_USAGE_AGGREGATES = {
    "filled_rows": "count(*)",
    "first_msg_id": "min(msg_id)",
    "last_msg_id": "max(msg_id)",
}


def to_column_name(field_name: str) -> str:
    """Sanitize a field name so that case, dots and whitespace cannot cause collisions. Safe names are unchanged."""
    if _SAFE_NAME_PATTERN.fullmatch(field_name) and field_name != "msg_id":
        return field_name
    prefix = "_".join(re.findall("[a-z0-9]+", field_name.lower())) or "member"
    return f"{prefix}__{hashlib.sha256(field_name.encode()).hexdigest()[:12]}"


def load_wide_events(
    spark: SparkSession, event_feed: Source, output: str, quarantine: str, run: Run
) -> StreamingQuery:
    """Append each event as one row with a string column per field. New fields add columns, with no upper limit."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with quarantining(batch_df, quarantine, batch_id) as valid_df:
            column_mapping = _assign_columns(valid_df, output)
            select_exprs = (
                f"{MEMBERS}[{literal(field_name)}] AS {quoted(column)}"
                for field_name, column in column_mapping.items()
            )
            _define_rows_table(output, column_mapping.values()).write(
                valid_df.selectExpr("msg_id", "key", "uid", *select_exprs), batch_id
            )

    return run.each_batch(with_string_fields(event_feed.stream(spark)), write_batch)


def read_column_mapping(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the field-to-column mapping of the table at `path`."""
    return dict(sorted(_COLUMN_MAPPING.at(f"{path}/columns").read(spark).collect()))


def read_wide_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide table with its current schema."""
    return _define_rows_table(path, read_column_mapping(spark, path).values()).read(
        spark
    )


def describe_wide_events(spark: SparkSession, table: str) -> DataFrame:
    """Return the non-null row count and the first and last message ID for each field of the wide table."""
    columns = read_column_mapping(spark, table).values()
    events_df = _define_rows_table(table, columns).read(spark)
    # Use concat_ws on the column names because it skips the many nulls that an array would have to store.
    concat_args_sql = "".join(
        f", IF({quoted(column)} IS NULL, NULL, '{column}')" for column in columns
    )
    populated_columns_df = events_df.selectExpr(
        "msg_id", f"explode(split(concat_ws(' '{concat_args_sql}), ' ')) AS column_name"
    )
    mapping_df = _COLUMN_MAPPING.at(f"{table}/columns").read(spark)
    usage_df = lookup_join(
        Metrics(("column_name",), _USAGE_AGGREGATES).of(populated_columns_df),
        mapping_df,
        ["column_name"],
        "inner",
    )
    return usage_df.select("member_name", "column_name", *_USAGE_AGGREGATES)


def event_wide_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored events into a wide table and describe its columns."""
    workspace = Workspace(spark, "load_wide_events")
    source = create_backlog_source(workspace, data_dir, "event_feed")
    await_queries(
        load_wide_events(
            spark,
            source,
            workspace.path("events"),
            workspace.path("quarantine"),
            Run.once(workspace),
        )
    )
    return describe_wide_events(spark, workspace.path("events"))


def _assign_columns(events_df: DataFrame, path: str) -> dict[str, str]:
    """Map populated fields to columns and save new mappings. Building the schema needs all names on the driver."""
    spark = events_df.sparkSession
    populated_fields_df = (
        events_df.select(F.explode(MEMBERS))
        .filter("value IS NOT NULL")
        .select("key")
        .distinct()
    )
    column_mapping = {
        field_name: to_column_name(field_name)
        for (field_name,) in sorted(populated_fields_df.collect())
    }
    if (
        new_mappings := column_mapping.items()
        - read_column_mapping(spark, path).items()
    ):
        arrow_table = pa.table(
            list(zip(*sorted(new_mappings), strict=True)),
            names=["member_name", "column_name"],
        )
        _COLUMN_MAPPING.at(f"{path}/columns").append(
            spark.createDataFrame(arrow_table).coalesce(1)
        )
    return column_mapping


def _define_rows_table(path: str, columns: Iterable[str]) -> AppendTable:
    return AppendTable(
        _BASE_SCHEMA + "".join(f", {quoted(name)} STRING" for name in columns)
    ).at(f"{path}/rows")
