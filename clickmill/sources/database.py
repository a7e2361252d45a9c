"""JDBC source for dimension tables. Every read sees the table's current contents."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.sources.source import Source


@dataclass(frozen=True)
class DatabaseSource(Source):
    """A table at the JDBC URL `location`. `options` holds `dbtable` and, for large tables, partitioning options."""

    format: str = "jdbc"

    def address(self, spark: SparkSession) -> dict[str, str]:
        return {"url": self.location}

    def read(self, spark: SparkSession, end: dt.datetime | None = None) -> DataFrame:
        df = (
            spark.read.format(self.format)
            .options(**self.address(spark), **self.options)
            .load()
        )
        return self._within(df.to(StructType.fromDDL(self.schema)), end)

    def stream(self, spark: SparkSession) -> DataFrame:
        raise TypeError(
            "a database table cannot be streamed; stream its change log instead"
        )
