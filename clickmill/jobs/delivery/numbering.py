"""Generate unique sequence numbers from parallel readers, e.g. for surrogate keys."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.sinks.append import AppendTable
from clickmill.sources.sequence import numbers_emitted, strided_sequence
from clickmill.sources.shop import create_parquet_source
from clickmill.streaming.run import Run, Until, await_queries
from clickmill.workspace import Workspace

SEQUENCE_NUMBERS = AppendTable("seq_value BIGINT, reader INT")


def issue_numbers(
    spark: SparkSession,
    count: int,
    output: str,
    run: Run,
    readers: int = 4,
    per_batch: int = 10_000_000,
) -> None:
    """Append `count` unique consecutive numbers starting at `readers`, committing every `per_batch` rows per reader.

    A stopped job resumes from its checkpoint, which is only valid for the same `count` and `readers`.
    """
    sequence_df = strided_sequence(
        spark, readers, min(per_batch, count // max(readers, 1) + 1)
    )
    numbers_df = sequence_df.filter(F.col("seq_value") < readers + count)
    emitted_count = 0
    while emitted_count < count:
        query = replace(run, until=Until.CAUGHT_UP).append(
            numbers_df, SEQUENCE_NUMBERS.at(output)
        )
        await_queries(query)
        emitted_count = numbers_emitted(query)


def strided_sequence_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one sequence number per stored action and return each number with its reader ID."""
    workspace = Workspace(spark, "issue_numbers")
    issue_numbers(
        spark,
        create_parquet_source(data_dir, "app_actions").read(spark).count(),
        workspace.path("numbers"),
        Run.once(workspace),
    )
    return SEQUENCE_NUMBERS.at(workspace.path("numbers")).read(spark)
