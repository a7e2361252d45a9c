"""Source for plain text files, such as rotated web server logs or JSON Lines files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.sources.source import Source

LINES_SCHEME = "lines:"

# Reserve two IDs per byte: a split has at most one line per byte, but the first also reads the line at byte 0.
_FIRST_ID = "shiftrightunsigned(xxhash64(_metadata.file_path), 2) + 2 * _metadata.file_block_start"


@dataclass(frozen=True)
class LineSource(Source):
    """Reads each line as a message into the schema's last column. Compressed files are read transparently.

    `arrived_at` is the file's modification time. `msg_id` starts at a 62-bit hash of the file path and increases
    with every line, so it distinguishes identical lines and preserves their order within a file.
    """

    format: str = "text"

    def read(self, spark: SparkSession, end: dt.datetime | None = None) -> DataFrame:
        return self._messages(
            spark.read.options(**self.options).text(self.location), end
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._messages(
            spark.readStream.options(**self.options).text(self._stream_path(spark)),
            None,
        )

    def _messages(self, lines: DataFrame, end: dt.datetime | None) -> DataFrame:
        def assign_message_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Add each line's index within its file split to `msg_id`, which initially holds the split's base ID."""
            last_base_id, line_count = -1, 0
            for batch in filter(len, batches):
                base_ids = batch["msg_id"].to_numpy()
                idx = np.arange(len(batch))
                pos = idx - np.maximum.accumulate(
                    np.where(np.diff(base_ids, prepend=last_base_id), idx, -line_count)
                )
                last_base_id = base_ids[-1]
                line_count = pos[-1] + 1
                yield batch.set_column(0, batch.field(0), pa.array(base_ids + pos))

        schema = StructType.fromDDL(self.schema)
        messages = lines.selectExpr(
            f"{_FIRST_ID} AS msg_id",
            "_metadata.file_modification_time AS arrived_at",
            f"make_valid_utf8(value) AS {schema.names[-1]}",
        )
        return (
            self._within(messages, end)
            .mapInArrow(assign_message_ids, messages.schema)
            .to(schema)
        )
