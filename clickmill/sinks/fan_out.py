"""Fan-out writes to multiple sinks that read and decode the source only once."""

from __future__ import annotations

import fcntl
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.formats.json_records import may_exceed_parser_limits_sql
from clickmill.plans.reuse import cached
from clickmill.sinks.append import AppendTable
from clickmill.sinks.declared import BatchWriter, pass_over

QUARANTINE = AppendTable(
    "msg_id BIGINT, arrived_at TIMESTAMP, reason STRING, text STRING"
)


def fan_out(*writers: BatchWriter) -> BatchWriter:
    """Return a writer that sends each batch to all `writers`. On retry, those that already committed skip it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            for writer in writers:
                writer(batch, batch_id)

    return write


def print_batch(batch: DataFrame, batch_id: int) -> None:
    """Print each record as one untruncated JSON line to the stdout of the executor that processes it."""
    record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    pass_over(
        batch.select(F.concat(F.lit(f"{batch_id}> "), record, F.lit("\n"))).mapInArrow(
            _print_lines, "n INT"
        )
    )


def undecodable(messages: DataFrame, text: str = "payload") -> DataFrame:
    """Return the messages where `parsed` is false as quarantine records, with their original text.

    Messages that may be well-formed but exceed the parser's size or nesting limits get a separate reason.
    """
    reason = f"IF({may_exceed_parser_limits_sql(text)}, 'beyond_parser_limits', 'undecodable') AS reason"
    return messages.filter("NOT parsed").selectExpr(
        "msg_id", "arrived_at", reason, f"{text} AS text"
    )


@contextmanager
def quarantining(
    messages: DataFrame,
    quarantine: str,
    batch_id: int | None = None,
    *,
    keep_text: bool = False,
) -> Iterator[DataFrame]:
    """Yield the messages where `parsed` is true, then write the parse failures to the `quarantine` path.

    `payload` is dropped from the yielded messages unless `keep_text` is set. Streaming jobs pass their
    `batch_id`; batch jobs omit it and append to the quarantine table on every run.
    """
    if not keep_text:
        messages = messages.withColumn("payload", F.expr("IF(parsed, NULL, payload)"))
    quarantine_table = QUARANTINE.at(quarantine)
    with cached(messages):
        parsed_df = messages.filter("parsed").drop("parsed")
        yield parsed_df if keep_text else parsed_df.drop("payload")
        if batch_id is None:
            quarantine_table.append(undecodable(messages))
        else:
            quarantine_table.write(undecodable(messages), batch_id)


def _print_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Tasks on the same executor share stdout, so lock it to avoid interleaved output.
        fcntl.lockf(sys.stdout, fcntl.LOCK_EX)
        sys.stdout.buffer.write("".join(batch[0].to_pylist()).encode())
        sys.stdout.flush()
        fcntl.lockf(sys.stdout, fcntl.LOCK_UN)
    return iter(())
