"""DataFrame size estimation for deciding whether to broadcast."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from clickmill.functions.sql_text import quoted

_SLOT_BYTES = 8
# Above this many files per core, a full scan takes much longer than reading a table's first rows.
_FILES_PER_CORE = 16
_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgt]?)b?", setting).groups()
    return int(number) * _UNITS[unit]


def measure_bytes(df: DataFrame, row_count: int | None = None) -> int:
    """Estimate the uncompressed size of `df`. Scans it unless `row_count` is given and rows are fixed-width."""
    fixed_width = _fixed_bytes(df)
    lengths = [
        f"coalesce({length}, 0)" for length in map(_length_sql, df.schema) if length
    ]
    if row_count is not None and not lengths:
        return fixed_width * row_count
    return (
        df.selectExpr(f"sum({' + '.join([f'{fixed_width}L', *lengths])})").first()[0]
        or 0
    )


def fits_broadcast(df: DataFrame, row_count: int | None = None) -> bool:
    """Return whether `df` is within the session's broadcast threshold, according to `measure_bytes`.

    For a table with many files, reading stops early once the row count alone rules out a broadcast.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    if (
        row_count is None
        and _has_many_files(df)
        and not df.offset(threshold // _fixed_bytes(df)).isEmpty()
    ):
        return False
    return measure_bytes(df, row_count) <= threshold


def _fixed_bytes(df: DataFrame) -> int:
    return _SLOT_BYTES * (len(df.columns) + 1)


def _has_many_files(df: DataFrame) -> bool:
    # Keep the file names in the JVM: the Python API would fetch them one at a time.
    return (
        len(df._jdf.inputFiles())
        > _FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )


def _length_sql(field: StructField) -> str | None:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"octet_length({quoted(field.name)})"
    if isinstance(field.dataType, ArrayType | MapType | StructType | VariantType):
        return f"octet_length(to_json({quoted(field.name)}))"
    return None
