"""Load a text stream into a SQL database with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill.session import is_local
from clickmill.sinks.database import DatabaseTable
from clickmill.sinks.fan_out import fan_out, print_batch
from clickmill.sources.source import Source
from clickmill.streaming.replay import create_backlog_source
from clickmill.streaming.run import Run, await_queries
from clickmill.workspace import Workspace

# Spark config key for the JDBC URL used by one-off runs. The database must be reachable from every executor.
DATABASE_URL_KEY = "spark.clickmill.database.url"

MESSAGE_SCHEMA = "value STRING, total INT, insert_time BIGINT"

# Spark's current_timestamp() is constant within a batch. This is evaluated per row, so even a single large batch
# can be range-partitioned by insert time.
_NOW_MILLIS = "bigint(java_method('java.lang.System', 'currentTimeMillis'))"


def define_message_table(
    url: str, table_name: str, job_id: str = "", connections: int = 16
) -> DatabaseTable:
    """Define a message table indexed on insert time."""
    return DatabaseTable(
        url,
        table_name,
        MESSAGE_SCHEMA,
        job_id,
        {"numPartitions": str(connections)},
        indexed="insert_time",
    )


def insert_messages(
    spark: SparkSession,
    action_feed: Source,
    url: str,
    table: str,
    run: Run,
    connections: int = 16,
) -> StreamingQuery:
    """Insert each message payload into a database table exactly once, and print each batch.

    The rows of each checkpointed batch become visible atomically. A failed commit is rolled back and stops the job,
    and the next run retries that batch.
    """
    target = define_message_table(url, table, run.checkpoint, connections)
    target.create_if_absent(spark)
    messages = action_feed.unparsed().stream(spark)
    rows = messages.selectExpr(
        "payload AS value", "1 AS total", f"{_NOW_MILLIS} AS insert_time"
    )
    return run.each_batch(rows, fan_out(target.write, print_batch))


def exactly_once_insert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the stored click messages into a new table and return the committed rows."""
    workspace = Workspace(spark, "messages")
    url = spark.conf.get(DATABASE_URL_KEY, None) or get_embedded_database_url(spark)
    await_queries(
        insert_messages(
            spark,
            create_backlog_source(workspace, data_dir, "action_feed"),
            url,
            workspace.name,
            Run.once(workspace),
        )
    )
    return (
        define_message_table(url, workspace.name).read(spark).select("value", "total")
    )


def get_embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of an in-memory Derby database, accessible only within the local Spark JVM."""
    if not is_local(spark):
        raise RuntimeError(
            f"set {DATABASE_URL_KEY} to the JDBC address of a database that all executors reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return "jdbc:derby:memory:clickmill;create=true"
