"""Export file batches for a columnar store's loader: CSV for typed rows, JSON Lines for semi-structured events."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill.formats.event_json import MEMBERS, EventFormat
from clickmill.formats.json_lines import from_line, to_line
from clickmill.formats.json_records import decode_json_map
from clickmill.functions.json_values import object_sql
from clickmill.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from clickmill.sinks.append import AppendTable
from clickmill.sinks.fan_out import quarantining
from clickmill.sources.shop import SCHEMAS
from clickmill.sources.source import Source
from clickmill.streaming.replay import create_backlog_source
from clickmill.streaming.run import Run, await_queries
from clickmill.workspace import Workspace

# RFC 4180 with LF line endings: quotes are escaped by doubling, null is an empty field and an empty string is "".
_CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **MICROSECOND_TIMESTAMP_OPTIONS,
}

ROWS_PER_FILE = 1_000_000
CSV_BATCHES = AppendTable(SCHEMAS["app_actions"], format="csv", options=_CSV_DIALECT)
JSON_BATCHES = AppendTable("line STRING", format="text")


def export_csv(
    spark: SparkSession,
    app_actions: Source,
    output: str,
    run: Run,
    rows_per_file: int = ROWS_PER_FILE,
) -> StreamingQuery:
    """Export actions as CSV files that round-trip losslessly. Each batch directory is committed atomically."""
    return run.each_batch(
        app_actions.stream(spark),
        CSV_BATCHES.at(output, maxRecordsPerFile=rows_per_file).write,
    )


def read_csv_export(spark: SparkSession, output: str) -> DataFrame:
    """Read the exported actions."""
    # Spark also reads quoted strings that match nullValue as null, so use a sentinel that won't occur in the data.
    return CSV_BATCHES.at(output, nullValue=uuid.uuid4().hex).read(spark)


def csv_batch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored actions to CSV and read them back."""
    workspace = Workspace(spark, "export_csv")
    await_queries(
        export_csv(
            spark,
            create_backlog_source(workspace, data_dir, "app_actions"),
            workspace.path("batches"),
            Run.once(workspace),
        )
    )
    return read_csv_export(spark, workspace.path("batches"))


def export_json(
    spark: SparkSession,
    event_feed: Source,
    output: str,
    quarantine: str,
    run: Run,
    rows_per_file: int = ROWS_PER_FILE,
) -> StreamingQuery:
    """Export events as JSON Lines files. Each batch directory is committed atomically."""
    output_table = JSON_BATCHES.at(output, maxRecordsPerFile=rows_per_file)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with quarantining(batch_df, quarantine, batch_id, keep_text=True) as valid_df:
            output_table.write(valid_df.withColumn("line", to_line()), batch_id)

    single_line_payload_sql = f"coalesce({object_sql(MEMBERS)}, payload) AS payload"
    events_df = decode_json_map(event_feed.stream(spark), output=MEMBERS).selectExpr(
        "msg_id",
        "arrived_at",
        f"{MEMBERS} IS NOT NULL AS parsed",
        single_line_payload_sql,
    )
    return run.each_batch(events_df, write_batch)


def json_batch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored events to JSON Lines and read them back."""
    workspace = Workspace(spark, "export_json")
    source = create_backlog_source(workspace, data_dir, "event_feed")
    await_queries(
        export_json(
            spark,
            source,
            workspace.path("batches"),
            workspace.path("quarantine"),
            Run.once(workspace),
        )
    )
    lines_df = (
        JSON_BATCHES.at(workspace.path("batches"))
        .read(spark)
        .select(*from_line("line"))
    )
    events_df = EventFormat().with_declared(decode_json_map(lines_df, output=MEMBERS))
    return events_df.selectExpr(
        "msg_id",
        "key AS event_key",
        "uid",
        f"size({MEMBERS}) AS member_count",
        "payload AS document",
    )
