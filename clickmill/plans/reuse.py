"""Helpers that avoid recomputing columns and DataFrames."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.session import exclusive_settings


def with_column_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    Spark inlines a plain `withColumn` expression into every downstream filter on that column. Wrapping it
    in a generator blocks pushdown of those filters, while all other filters are still pushed to the scan.
    """
    return rows.select("*", F.explode(F.array(expr)).alias(name))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily cache `rows` for the duration of a `with` block. Lost cache blocks are recomputed."""
    # Let AQE coalesce partitions; otherwise even a small cached result keeps the full shuffle partition count.
    with exclusive_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
