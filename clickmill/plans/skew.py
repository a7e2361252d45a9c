"""Data skew handling: detect hot keys from a bounded sample and salt them.

The detected keys only affect how work is distributed, never the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from clickmill.functions.sql_text import quoted
from clickmill.session import get_shuffle_partitions

# Inputs with fewer rows than this session setting are not worth splitting, even if they are skewed.
MIN_ROWS_SETTING = "spark.clickmill.skew.minRows"
# Number of sampled rows per share. A share is a quarter of the average load per task.
SAMPLED_PER_SHARE = 40
# Number of salt values for each hot key in a stream.
STREAM_SALTS = 16

_DEFAULT_MIN_ROWS = 200_000
_SHARES_PER_TASK = 4


def get_share_count(df: DataFrame) -> int:
    """Return the number of shares (equal units of work) to split `df` into."""
    return _SHARES_PER_TASK * get_shuffle_partitions(df.sparkSession)


def sample_by_share(df: DataFrame) -> DataFrame | None:
    """Return a sample sized in proportion to the task count, or None if `df` is too small for skew to matter."""
    row_count = df.count()
    if row_count <= int(
        df.sparkSession.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS))
    ):
        return None
    return df.sample(
        min(SAMPLED_PER_SHARE * get_share_count(df) / row_count, 1.0), seed=1
    )


def find_hot_keys(df: DataFrame, key: str) -> tuple:
    """Return the non-null `key` values with at least one share of the rows: at most about one key per share."""
    sample = sample_by_share(df.select(key).dropna())
    if sample is None:
        return ()
    return tuple(
        row[key]
        for row in sample.groupBy(key)
        .count()
        .filter(F.col("count") >= SAMPLED_PER_SHARE)
        .collect()
    )


def with_salt(df: DataFrame, is_hot: Column, num_salts: int) -> DataFrame:
    """Add a `_salt` column that distributes hot-key rows across `num_salts` values.

    The salt is a hash of the row and its input partition ID, so it is deterministic across task retries,
    and duplicate rows from different partitions are still spread out.
    """
    hashable_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    salt = F.pmod(F.hash(*hashable_cols, F.spark_partition_id()), F.lit(num_salts))
    return df.withColumn("_salt", F.when(is_hot, salt).otherwise(0))


def replicate_for_salts(df: DataFrame, is_hot: Column, num_salts: int) -> DataFrame:
    """Replicate hot-key rows once per `_salt` value, so they join to all matching rows from `with_salt`."""
    return df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
