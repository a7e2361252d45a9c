"""A streaming integer sequence generated by parallel readers, with no duplicates or gaps.

With n readers, reader i emits i + n, i + 2n and so on. This matches how Spark's rate source assigns values to
partitions round-robin. Its offset, the number of values emitted, is stored in the checkpoint.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def strided_sequence(spark: SparkSession, readers: int, per_batch: int) -> DataFrame:
    """Return an unbounded stream of `seq_value` and `reader`. Each reader emits `per_batch` values per micro-batch."""
    if readers < 1:
        raise ValueError("there must be at least one reader")
    rate = spark.readStream.format("rate-micro-batch").options(
        numPartitions=readers, rowsPerBatch=readers * per_batch
    )
    return rate.load().selectExpr(
        f"value + {readers} AS seq_value", f"int(value % {readers}) AS reader"
    )


def numbers_emitted(query: StreamingQuery) -> int:
    """Return how many values the sequence source of `query` had emitted across all runs, as of the last commit."""
    progress = query.lastProgress
    return (
        json.loads(progress.json)["sources"][0]["endOffset"]["offset"]
        if progress
        else 0
    )
