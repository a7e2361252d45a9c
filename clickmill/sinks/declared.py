"""Shared sink utilities: schema alignment by column name and atomic batch commits."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.functions.sql_text import quoted
from clickmill.storage import Location

BatchWriter = Callable[[DataFrame, int], None]

STAGING = "_staging"


def select_schema_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns by name to match `schema`. Raises if a column is missing."""
    target_schema = StructType.fromDDL(schema)
    return df.selectExpr(*map(quoted, target_schema.names)).to(target_schema)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.range(1).select().to(StructType.fromDDL(schema)).limit(0)


@contextmanager
def staged(root: Location, name: str) -> Iterator[Location]:
    """Yield a staging folder under `root` and publish it as `name` if the block succeeds.

    Files left by a failed attempt stay hidden from readers.
    """
    staging_dir = root / f"{STAGING}/{uuid.uuid4().hex}"
    yield staging_dir
    staging_dir.publish_as(root / name)


def pass_over(df: DataFrame) -> None:
    """Evaluate `df` with a no-op write. Skipped batches must still run for stateful operators to commit state."""
    df.write.format("noop").mode("append").save()
