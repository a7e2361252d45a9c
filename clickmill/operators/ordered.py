"""Skew-tolerant running sums and maxima over the ordered rows of each key.

A plain window sorts all rows of a key in one task. Here a hot key is split into consecutive slices
that are scanned in parallel, and each slice is combined with the aggregates of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clickmill.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from clickmill.plans.reuse import with_column_once
from clickmill.plans.skew import SAMPLED_PER_SHARE, sample_by_share


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative per-key aggregate and the function that merges two of its partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_row: bool = True


def running_sum(value: Column) -> RunningAggregate:
    """Sum `value` up to and including the current row."""
    return RunningAggregate(
        value,
        F.sum,
        lambda prefix, partial: F.coalesce(prefix + partial, prefix, partial),
    )


def running_max(value: Column) -> RunningAggregate:
    """Take the maximum non-null `value` up to and including the current row."""
    return RunningAggregate(value, F.max, F.greatest)


def preceding_max(value: Column) -> RunningAggregate:
    """Take the maximum non-null `value` before the current row."""
    return RunningAggregate(value, F.max, F.greatest, includes_row=False)


class _SliceBounds(NamedTuple):
    """A sorted array literal with the key and position of each slice's last row. There are a few per task."""

    points: Column
    count: int


@dataclass(frozen=True)
class OrderedScan:
    """Computes running aggregates over the ordered rows of each key. Create one with `of`."""

    _sliced: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _cuts: _SliceBounds | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedScan:
        """Create a scan sorted by `order_by` (ascending, nulls first), which should be unique within each key.

        This samples `df`, and `add` reads it twice if there is a hot key, so cache or save expensive input first.
        """
        sort_key = F.struct(
            F.struct(*keys).alias("key"), F.struct(*order_by).alias("position")
        )
        bounds = _choose_slice_bounds(df.select(sort_key.alias("point")))
        return cls(
            _with_slice(df, sort_key, bounds) if bounds else df, keys, order_by, bounds
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with the aggregate columns added so far."""
        return self._sliced.drop("_slice")

    def add(self, **aggs: RunningAggregate) -> OrderedScan:
        """Add a column for each of `aggs`. Later aggregates can reference it without another shuffle."""
        scanned = self._sliced.withColumns(
            {name: self._within_slice(agg) for name, agg in aggs.items()}
        )
        if self._cuts:
            # Safe to broadcast: one row per slice boundary and a few boundaries per task, regardless of data size.
            prefix_df = F.broadcast(self._carried(aggs))
            condition = (F.col("_slice") == F.col("_next_slice")) & (
                F.struct(*self._keys) == F.col("_cut_key")
            )
            combined = {
                name: agg.combine(F.col(f"_before_{name}"), F.col(name))
                for name, agg in aggs.items()
            }
            scanned = (
                scanned.join(prefix_df, condition, "left")
                .withColumns(combined)
                .drop(*prefix_df.columns)
            )
        return replace(self, _sliced=scanned)

    def _within_slice(self, agg: RunningAggregate) -> Column:
        partition_by = [*self._keys, "_slice"] if self._cuts else self._keys
        end = Window.currentRow if agg.includes_row else -1
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, end)
        )
        return agg.aggregate(agg.value).over(window)

    def _carried(self, aggs: dict[str, RunningAggregate]) -> DataFrame:
        """Compute each key's cumulative aggregates at each of its slice boundaries."""
        key = F.struct(*self._keys)
        per_slice = (
            self._sliced.filter(key == F.get(self._cuts.points, F.col("_slice"))["key"])
            .groupBy(key.alias("_cut_key"), (F.col("_slice") + 1).alias("_next_slice"))
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        )
        window = Window.partitionBy("_cut_key").orderBy("_next_slice")
        prefix_cols = (
            agg.aggregate(F.col(name)).over(window).alias(f"_before_{name}")
            for name, agg in aggs.items()
        )
        return per_slice.select("_cut_key", "_next_slice", *prefix_cols)


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    row_id: str,
    version: str,
) -> DataFrame:
    """Add to each fact the highest `version` of its key at or before its time, or null if there is none.

    Both sides must have the columns `key`, `time` and `row_id`, the tiebreaker for equal times.
    `version` is a struct column of `versions`, ordered by its leading fields. To avoid a range join,
    both sides are unioned and a single ordered scan forward-fills the highest version.
    """
    timeline = facts.withColumn("_is_fact", F.lit(True)).unionByName(
        versions.select(key, time, row_id, version, F.lit(False).alias("_is_fact")),
        allowMissingColumns=True,
    )
    scan = OrderedScan.of(timeline, [key], [time, "_is_fact", row_id]).add(
        _latest=running_max(F.col(version))
    )
    return scan.rows.filter("_is_fact").select(
        *facts.columns, F.col("_latest").alias(version)
    )


def _choose_slice_bounds(sort_keys: DataFrame) -> _SliceBounds | None:
    """Choose a boundary every `SAMPLED_PER_SHARE` sampled rows of a key. Smaller keys are not split."""
    sample = sample_by_share(sort_keys)
    if sample is None:
        return None
    row_number = F.row_number().over(
        Window.partitionBy("point.key").orderBy("point.position")
    )
    bounds_df = sample.withColumn("place", row_number).filter(
        F.col("place") % SAMPLED_PER_SHARE == 0
    )
    bounds = F.sort_array(F.collect_set("point"))
    as_json, count = bounds_df.agg(
        F.to_json(bounds, MICROSECOND_TIMESTAMP_OPTIONS), F.size(bounds)
    ).first()
    schema = ArrayType(sort_keys.schema["point"].dataType)
    return (
        _SliceBounds(
            F.from_json(F.lit(as_json), schema, MICROSECOND_TIMESTAMP_OPTIONS), count
        )
        if count
        else None
    )


def _with_slice(df: DataFrame, sort_key: Column, bounds: _SliceBounds) -> DataFrame:
    """Add `_slice`, the number of slice boundaries before each row.

    Uses a binary search with one projection per step, because higher-order functions do not support codegen.
    """
    index = F.col("_passed")
    df = df.withColumn("_passed", F.lit(0))
    for bit in reversed(range(bounds.count.bit_length())):
        probe = index + (1 << bit)
        df = df.withColumn(
            "_passed",
            F.when(F.get(bounds.points, probe - 1) < sort_key, probe).otherwise(index),
        )
    return with_column_once(df, "_slice", index).drop("_passed")
