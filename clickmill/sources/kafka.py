"""Kafka source with the same schema as the file feeds. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from clickmill.plans.reuse import with_column_once
from clickmill.sources.source import Source

KAFKA_SCHEME = "kafka://"
_MAX_SHARDS = 1 << 16


def parse_kafka_address(location: str) -> tuple[str, dict[str, str]]:
    """Parse `kafka://<brokers>/<topic>` into the topic and the bootstrap servers option."""
    brokers, _, topic = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not brokers or not topic:
        raise ValueError(f"{location} is not of the form kafka://<brokers>/<topic>")
    return topic, {"kafka.bootstrap.servers": brokers}


@dataclass(frozen=True)
class KafkaSource(Source):
    """`location` is the topic; `options` name the brokers, as in `kafka.bootstrap.servers`.

    `msg_id`, `arrived_at`, `shard` and `msg_key` come from the broker. If the schema has one other column,
    it takes the message, as text or as bytes. If it has several, they are members of the message, a JSON object.
    """

    format: str = "kafka"

    def address(self, spark: SparkSession) -> dict[str, str]:
        return {"subscribe": self.location}

    def read(self, spark: SparkSession, end: dt.datetime | None = None) -> DataFrame:
        records = (
            spark.read.format(self.format).options(**self.reader_options(end)).load()
        )
        return self._within(self.messages(records), end)

    def stream(self, spark: SparkSession) -> DataFrame:
        records = (
            spark.readStream.format(self.format).options(**self.reader_options()).load()
        )
        return self._within(self.messages(records), None)

    def reader_options(self, end: dt.datetime | None = None) -> dict[str, str]:
        """Build reader options that push the time bounds down to Kafka, so nothing outside them is fetched."""
        offset_opts = {"startingOffsets": "earliest"}
        if self.start is not None:
            offset_opts = {
                "startingTimestamp": _epoch_ms(self.start),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        if end is not None:
            offset_opts["endingTimestamp"] = _epoch_ms(end)
        return {"subscribe": self.location, **offset_opts, **self.options}

    def messages(self, records: DataFrame) -> DataFrame:
        """Map Kafka records to the source schema. `msg_id` is unique and increases within a Kafka partition."""
        schema = StructType.fromDDL(self.schema)
        columns = {
            "msg_id": F.col("offset") * _MAX_SHARDS + F.col("partition"),
            "arrived_at": F.col("timestamp"),
            "shard": F.col("partition"),
            "msg_key": F.col("key").cast("string"),
        }
        body_schema = StructType(
            [field for field in schema if field.name not in columns]
        )
        body_text = F.make_valid_utf8(F.col("value").cast("string"))
        if len(body_schema) == 1:
            columns[body_schema.names[0]] = (
                F.col("value") if body_schema[0].dataType == BinaryType() else body_text
            )
        else:
            records = with_column_once(
                records, "body", F.from_json(body_text, body_schema)
            )
            columns |= {name: F.col("body")[name] for name in body_schema.names}
        return records.select(*(columns[name].alias(name) for name in schema.names))


def _epoch_ms(timestamp: dt.datetime) -> str:
    return str(int(timestamp.timestamp() * 1000))
