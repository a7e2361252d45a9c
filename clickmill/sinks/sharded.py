"""Sharded tables that store all rows for a key in a single shard, in sorted order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.operators.lookup import lookup_join
from clickmill.sinks.append import AppendTable

# Captures the batch ID, task number and per-task file counter, which together order a shard's files.
_FILE_NUMBERS_PATTERN = r"batch=([0-9]+)/part-([0-9]+)-[^/]*\.c([0-9]+)\.[^/]*$"


def shard_and_sort(
    df: DataFrame, key: str, num_shards: int, order_by: Sequence[str]
) -> DataFrame:
    """Add a `shard` column by hashing `key`, and sort the rows for a table partitioned by shard.

    The range sort splits a hot key across consecutive files, so no shard or key is limited to a single task.
    """
    return df.withColumn("shard", F.pmod(F.hash(key), F.lit(num_shards))).sort(
        "shard", key, *order_by
    )


def read_with_positions(spark: SparkSession, table: AppendTable, key: str) -> DataFrame:
    """Read a table written with `shard_and_sort`, adding each row's `position` within its key in storage order.

    A key's rows are contiguous in each file, so their last row index and a running count give the position.
    """
    df = table.as_source(spark).read(spark)
    indexed_df = df.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index AS row"
    )
    file_order = (
        F.regexp_extract("file", _FILE_NUMBERS_PATTERN, group).cast("bigint")
        for group in (1, 2, 3)
    )
    running_count = F.sum("rows").over(Window.partitionBy(key).orderBy(*file_order))
    offsets_df = (
        indexed_df.groupBy(key, "file")
        .agg(F.count("*").alias("rows"), F.max("row").alias("last_row"))
        .select(key, "file", (running_count - F.col("last_row")).alias("offset"))
    )
    joined_df = lookup_join(
        indexed_df, offsets_df, [key, "file"], "inner", match_nulls=True
    )
    return joined_df.selectExpr(*df.columns, "row + offset AS position")
