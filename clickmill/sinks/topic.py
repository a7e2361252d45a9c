"""Sinks that publish JSON messages to a JSON Lines directory, a Kafka topic or the console."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickmill.formats.json_lines import from_line, to_line
from clickmill.sinks.append import AppendTable
from clickmill.sources.kafka import KAFKA_SCHEME, parse_kafka_address

CONSOLE = "console"
DEFAULT_WRITERS = 4

UPSERT_RECORDS = AppendTable("key STRING, value STRING", format="json")

_LINES = AppendTable(
    "line STRING, writer STRING", format="text", partition_by=("writer",)
)


def is_message_stream(location: str) -> bool:
    """Return whether `location` is a Kafka topic or the console rather than a directory."""
    return location == CONSOLE or location.startswith(KAFKA_SCHEME)


def resolve_connector(location: str) -> tuple[str, dict[str, str]]:
    """Return the Spark sink format and options for a Kafka or console location."""
    if location == CONSOLE:
        return "console", {"truncate": "false", "numRows": str(2**31 - 1)}
    topic, broker_options = parse_kafka_address(location)
    return "kafka", {"topic": topic, **broker_options}


def assign_writers(messages: DataFrame, num_writers: int) -> DataFrame:
    """Add a zero-based `writer` by hashing `msg_id`, so the assignment is unaffected by key skew or retries."""
    if num_writers < 1:
        raise ValueError("there must be at least one writer")
    return messages.withColumn(
        "writer", F.expr(f"CAST(pmod(xxhash64(msg_id), {num_writers}) AS INT)")
    )


def publish_upserts(records: DataFrame, batch_id: int, location: str) -> None:
    """Publish one batch of `key` and `value` records to a topic whose consumers keep the latest value per key.

    A null value is a tombstone. A batch has at most one record per key, so resending it is idempotent.
    """
    if is_message_stream(location):
        send(records, location)
    else:
        UPSERT_RECORDS.at(location).write(records, batch_id)


@dataclass(frozen=True)
class Topic:
    """A sink that distributes messages (`msg_id` and a single-line JSON `payload`) evenly across `writers`.

    Directory output is exactly-once, with one subdirectory per writer, each written by any number of tasks.
    Output to `kafka://<brokers>/<topic>` is at-least-once, with one producer per writer and `msg_id` as the key.
    """

    location: str
    writers: int = DEFAULT_WRITERS

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream that has no other sink."""
        if not is_message_stream(self.location):
            return _LINES.at(self.location).stream_writer(self._lines(messages))
        sink_format, options = resolve_connector(self.location)
        return self.records(messages).writeStream.format(sink_format).options(**options)

    def write(self, messages: DataFrame, batch_id: int) -> None:
        """Publish one batch."""
        if is_message_stream(self.location):
            send(self.records(messages), self.location)
        else:
            _LINES.at(self.location).write(self._lines(messages), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the `msg_id`, `payload` and `writer` of every message in a directory-backed topic."""
        return (
            _LINES.at(self.location)
            .read(spark)
            .select(*from_line("line"), F.col("writer").cast("int"))
        )

    def records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to `key` and `value` records for the connector, with one partition per writer."""
        return messages.repartition(self.writers, "msg_id").selectExpr(
            "string(msg_id) AS key", "payload AS value"
        )

    def _lines(self, messages: DataFrame) -> DataFrame:
        return assign_writers(messages, self.writers).withColumn("line", to_line())


def send(records: DataFrame, location: str) -> None:
    """Write `key` and `value` records to a Kafka topic or the console."""
    sink_format, options = resolve_connector(location)
    records.write.format(sink_format).options(**options).mode("append").save()
