"""Single-pass detection of the most frequent column values, using fixed-size frequent-items sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.sql_text import literal, quoted

# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return `key_name`, `key_value`, `estimated_rows` and `total_rows` for frequent values in same-typed columns.

    Finds every value, including null, in at least a `min_support` fraction of the rows, and none below half of that.
    The estimation error is less than `min_support / 10` of the total row count.
    """
    max_items_tracked = math.ceil(50 / min_support)
    top_k = math.ceil(2 / min_support)
    sketches_sql = ", ".join(
        f"{literal(name)}, approx_top_k_accumulate({quoted(name)}, {max_items_tracked})"
        for name in columns
    )
    partial_sketches = (
        df.select(*columns)
        .withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(F.expr(f"map({sketches_sql}) AS sketches"), F.count("*").alias("rows"))
        .selectExpr("explode(sketches) AS (key_name, sketch)", "rows")
    )
    estimates_sql = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_value, estimated_rows)"
    )
    return (
        partial_sketches.groupBy("key_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr("key_name", estimates_sql, "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_support * F.col("total_rows"))
    )
