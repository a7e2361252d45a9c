"""Time-range joins between rows with the same key. Times are integer epoch seconds.

Times are bucketed and the bucket is added to the join key. Each row is then compared only with rows in
nearby buckets, and a hot key is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.numbers import floor_div_sql
from clickmill.functions.times import SECOND, format_interval, is_valid_epoch_seconds
from clickmill.operators.lookup import lookup_join
from clickmill.plans.skew import STREAM_SALTS, replicate_for_salts, with_salt


@dataclass(frozen=True)
class IntervalJoin:
    """Inner join on `key` where `left_time - before <= right_time <= left_time + after`.

    `key` must be the only column name the two sides share. Rows with a null key or time never match.
    """

    key: str
    left_time: str
    right_time: str
    before: dt.timedelta
    after: dt.timedelta = dt.timedelta()

    def of_tables(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join two batch DataFrames. The right side should be the larger one."""
        lag = f"try_subtract({self.left_time}, {self.right_time})"
        in_range = (
            f"{lag} >= {-(self.after // SECOND)} AND {lag} <= {self.before // SECOND}"
        )
        joined = lookup_join(
            self._in_own_bucket(right),
            self._in_reach(left),
            [self.key, "_bucket"],
            "inner",
            in_range,
        )
        return joined.drop("_bucket")

    def of_streams(
        self,
        left: DataFrame,
        right: DataFrame,
        watermark_delay: dt.timedelta,
        hot_keys: Sequence[object] = (),
    ) -> DataFrame:
        """Join two streams on event time. State is evicted once no row within `watermark_delay` can match it.

        A micro-batch spans few buckets, so right-side rows with `hot_keys` are also salted. The state layout
        depends on the hot keys and the interval, so a job must `pin` both to its checkpoint.
        """
        is_hot = F.col(self.key).isin(*hot_keys)
        left = self._in_reach(
            _with_watermark(left, self.left_time, "_left_clock", watermark_delay)
        )
        right = self._in_own_bucket(
            _with_watermark(right, self.right_time, "_right_clock", watermark_delay)
        )
        right_aliases = {
            name: f"_right_{name}" for name in (self.key, "_bucket", "_salt")
        }
        conditions = [
            *(f"{name} = {alias}" for name, alias in right_aliases.items()),
            f"_right_clock >= _left_clock - INTERVAL {self.before // SECOND} SECONDS",
            f"_right_clock <= _left_clock + INTERVAL {self.after // SECOND} SECONDS",
        ]
        joined = replicate_for_salts(left, is_hot, STREAM_SALTS).join(
            with_salt(right, is_hot, STREAM_SALTS).withColumnsRenamed(right_aliases),
            F.expr(" AND ".join(conditions)),
        )
        return joined.drop(
            "_bucket", "_salt", "_left_clock", "_right_clock", *right_aliases.values()
        )

    def _bucket_sql(self, time_sql: str) -> str:
        return floor_div_sql(time_sql, 2 * ((self.before + self.after) // SECOND) + 1)

    def _in_own_bucket(self, right: DataFrame) -> DataFrame:
        valid_df = right.filter(
            f"{self.key} IS NOT NULL AND {self.right_time} IS NOT NULL"
        )
        return valid_df.selectExpr(
            "*", f"{self._bucket_sql(self.right_time)} AS _bucket"
        )

    def _in_reach(self, left: DataFrame) -> DataFrame:
        """Explode each left row into the one or two buckets that its interval overlaps."""
        first = self._bucket_sql(
            f"coalesce(try_subtract({self.left_time}, {self.before // SECOND}), {-(2**63)})"
        )
        last = self._bucket_sql(
            f"coalesce(try_add({self.left_time}, {self.after // SECOND}), {2**63 - 1})"
        )
        valid_df = left.filter(
            f"{self.key} IS NOT NULL AND {self.left_time} IS NOT NULL"
        )
        return valid_df.selectExpr(
            "*", f"explode(array_distinct(array({first}, {last}))) AS _bucket"
        )


def mark_followed(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    within: dt.timedelta,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, true if an event with the same key occurs at the row's time or up to `within` later.

    This avoids a range join: with buckets of width `within`, only the last event in the row's bucket
    and the first event in the next bucket need to be checked.
    """
    seconds = within // SECOND
    bucket = floor_div_sql(time, max(seconds, 1))
    event_bounds = (
        events.filter(f"{key} IS NOT NULL AND {time} IS NOT NULL")
        .selectExpr(key, time, "explode(array(0, 1)) AS ahead")
        .groupBy(key, F.expr(f"{bucket} - ahead").alias("_bucket"))
        .agg(
            F.expr(f"max(IF(ahead = 0, {time}, NULL)) AS _last"),
            F.expr(f"min(IF(ahead = 1, {time}, NULL)) AS _next"),
        )
    )
    joined = lookup_join(
        df.selectExpr("*", f"{bucket} AS _bucket"), event_bounds, [key, "_bucket"]
    )
    is_followed = F.expr(
        f"coalesce(_last >= {time} OR _next - {time} <= {seconds}, false)"
    )
    return joined.select(*df.columns, is_followed.alias(output_col))


def min_over_active_intervals(
    intervals: DataFrame, key: str, start: str, end: str, value: str
) -> DataFrame:
    """Return the minimum `value` over each key's active intervals at every interval boundary (`since`).

    Uses a segment tree instead of a range join. Each key's boundaries are indexed, each interval is decomposed into
    aligned blocks of 1, 2, 4, ... indices, and each boundary looks up only the block containing it at each level.
    """
    window = Window.partitionBy(key)
    times = intervals.selectExpr(
        key, f"explode(array({start}, {end})) AS since"
    ).distinct()
    times = times.withColumns(
        {
            "place": F.row_number().over(window.orderBy("since")),
            "places": F.count("*").over(window),
        }
    )
    levels = F.expr("explode(sequence(0, int(log2(places)) + 1))")
    indexed = intervals.join(times.toDF(key, start, "low", "places"), [key, start])
    indexed = indexed.join(
        times.drop("places").toDF(key, end, "high"), [key, end]
    ).withColumn("level", levels)
    ranges = indexed.withColumns(
        {
            "low": F.expr("((low - 1) >> level) + 1"),
            "high": F.expr("(high >> level) - 1"),
        }
    )
    blocks = ranges.filter("low <= high").withColumn(
        "block", F.explode(F.array("low", "high"))
    )
    minima = blocks.groupBy(key, "level", "block").agg(F.min(value).alias(value))
    lookups = times.withColumn("level", levels).withColumn(
        "block", F.expr("place >> level")
    )
    return (
        lookups.join(minima, [key, "level", "block"], "left")
        .groupBy(key, "since")
        .agg(F.min(value).alias(value))
    )


def _with_watermark(
    df: DataFrame, time: str, watermark_col: str, delay: dt.timedelta
) -> DataFrame:
    """Watermark on `time` plus one second: Spark's initial watermark is the epoch, so a row at 0 would be late."""
    valid_df = df.filter(is_valid_epoch_seconds(time)).withColumn(
        watermark_col, F.expr(f"timestamp_seconds({time} + 1)")
    )
    return valid_df.withWatermark(watermark_col, format_interval(delay))
