"""A date-partitioned table that is updated by overwriting whole partitions."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.sinks.declared import select_schema_columns, create_empty_df, staged
from clickmill.storage import Location

_LOAD_PREFIX = "load="
_DAY_PREFIX = "day="


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`, unbounded by default."""

    first: dt.date = dt.date.min
    last: dt.date = dt.date.max

    def include(self) -> Column:
        """Return a predicate for rows whose `day` is in the range."""
        return F.expr(f"day >= DATE'{self.first}' AND day <= DATE'{self.last}'")


@dataclass(frozen=True)
class DailyTable:
    """A Parquet table laid out as `load=<n>/day=<date>`. Define it once, then bind it to a path with `at`.

    Each day is read from the latest load that contains it. All partitions of a load are therefore replaced
    atomically, a failed load changes nothing, and a running query never loses the files it is reading.
    """

    schema: str
    path: str = ""

    def at(self, path: str) -> Self:
        """Return a copy bound to `path`."""
        return replace(self, path=path.rstrip("/"))

    def replace_days(
        self, df: DataFrame, date_range: DateRange | None = None
    ) -> list[dt.date]:
        """Overwrite the partitions in `df` and return their dates. Other partitions in `date_range` are emptied."""
        root = Location(df.sparkSession, self.path)
        with staged(
            root, f"{_LOAD_PREFIX}{max(root.numbers(_LOAD_PREFIX), default=-1) + 1}"
        ) as load_dir:
            select_schema_columns(df, self.schema).hint(
                "rebalance", "day"
            ).write.partitionBy("day").parquet(load_dir.path)
            written_days = _list_days(load_dir)
            for day in self._current_folders(root):
                if date_range and date_range.first <= day <= date_range.last:
                    (load_dir / f"{_DAY_PREFIX}{day}").ensure_folder()
        return written_days

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot. Filters on `day` use partition pruning."""
        folders = self._current_folders(Location(spark, self.path)).values()
        if not folders:
            return create_empty_df(spark, self.schema)
        return select_schema_columns(
            spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders),
            self.schema,
        )

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """List the partition folders superseded by a later load. Retention tooling may delete them."""
        root = Location(spark, self.path)
        current = self._current_folders(root)
        return [
            folder for day, folder in self._all_folders(root) if folder != current[day]
        ]

    def _current_folders(self, root: Location) -> dict[dt.date, str]:
        return dict(self._all_folders(root))

    def _all_folders(self, root: Location) -> list[tuple[dt.date, str]]:
        load_dirs = (
            root / f"{_LOAD_PREFIX}{load_id}" for load_id in root.numbers(_LOAD_PREFIX)
        )
        return [
            (day, f"{load_dir.path}/{_DAY_PREFIX}{day}")
            for load_dir in load_dirs
            for day in _list_days(load_dir)
        ]


def _list_days(load_dir: Location) -> list[dt.date]:
    return [
        dt.date.fromisoformat(name.removeprefix(_DAY_PREFIX))
        for name in load_dir.names(_DAY_PREFIX)
    ]
