"""Clean the raw access log into click records and report on rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.formats.delimited import decode_delimited
from clickmill.formats.json_records import encode_json
from clickmill.functions.times import arrival_day
from clickmill.jobs.weblog.records import (
    LOG_SCHEMA,
    TRACKING_HOST,
    select_click_params,
    click_records,
    validate_log_lines,
)
from clickmill.sinks.fan_out import QUARANTINE, undecodable
from clickmill.sinks.topic import DEFAULT_WRITERS, Topic
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.run import Run, await_queries
from clickmill.workspace import Workspace

PUBLISHED_CLICK_SCHEMA = "siteId BIGINT, userId BIGINT"


def clean_access_log(
    spark: SparkSession,
    access_log: Source,
    output: str,
    run: Run,
    host: str = TRACKING_HOST,
    writers: int = DEFAULT_WRITERS,
    view: str = "click_records",
) -> StreamingQuery:
    """Clean the log into click records and publish each record's site and user IDs as JSON.

    All typed columns are exposed through the streaming temporary `view` for SQL queries in the same session.
    """
    log = access_log.stream(spark)
    click_records(log, host).createOrReplaceTempView(view)
    messages = (
        click_records(log, host, select_click_params("user_id", "site_id"))
        .withColumnsRenamed({"user_id": "userId", "site_id": "siteId"})
        .withColumn("payload", encode_json(PUBLISHED_CLICK_SCHEMA))
    )
    return run.launch(spark, Topic(output, writers).stream_writer(messages))


def access_log_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stored log and return the published site and user IDs."""
    workspace = Workspace(spark, "clean_access_log")
    await_queries(
        clean_access_log(
            spark,
            create_parquet_source(data_dir, "access_log"),
            workspace.path("clicks"),
            Run.once(workspace),
        )
    )
    published = Topic(workspace.path("clicks")).read(spark)
    clicks = published.select(
        F.from_json("payload", PUBLISHED_CLICK_SCHEMA).alias("click")
    )
    return clicks.selectExpr("click.siteId AS site_id", "click.userId AS user_id")


def decode_access_log(
    spark: SparkSession,
    access_log: Source,
    quarantine: str,
    schema: str = LOG_SCHEMA,
    delimiter: str = "|",
) -> DataFrame:
    """Parse the log using `schema` and quarantine lines with the wrong number of fields."""
    log = access_log.read(spark)
    decoded = decode_delimited(log, schema, "log_line", delimiter)
    QUARANTINE.at(quarantine).append(undecodable(decoded, "log_line"))
    return decoded.filter("parsed").drop(
        "parsed", *(name for name in log.columns if name != "msg_id")
    )


def access_log_csv_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string columns of every well-formed line in the stored log."""
    quarantine = Workspace(spark, "decode_access_log").path("quarantine")
    return decode_access_log(
        spark, create_parquet_source(data_dir, "access_log"), quarantine
    )


def report_rejects(
    spark: SparkSession, access_log: Source, quarantine: str, host: str = TRACKING_HOST
) -> DataFrame:
    """Count lines by arrival day and validation outcome, and quarantine the rejected lines."""
    validated = validate_log_lines(access_log.read(spark), host)
    rejected = validated.filter("outcome <> 'kept'").withColumnsRenamed(
        {"outcome": "reason", "log_line": "text"}
    )
    QUARANTINE.at(quarantine).append(rejected)
    return validated.groupBy(arrival_day(), "outcome").agg(
        F.count("*").alias("messages"), F.min("msg_id").alias("first_msg_id")
    )


def access_log_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily line counts by validation outcome for the stored log."""
    return report_rejects(
        spark,
        create_parquet_source(data_dir, "access_log"),
        Workspace(spark, "report_rejects").path("quarantine"),
    )
