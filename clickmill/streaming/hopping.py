"""Exact row and distinct counts over hopping windows, with a state row count independent of the overlap.

Spark's sliding window replicates a row into every window that contains it. Here, windows that start within one
window length are grouped into a block, so a row belongs to at most two blocks. One state row per block and
distinct value records, for each window in the block, the batch in which the value first appeared.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.numbers import floor_div_sql
from clickmill.functions.times import format_interval, to_micros
from clickmill.streaming.live import with_batch_time


@dataclass(frozen=True)
class HoppingCounts:
    """Counts rows and distinct non-null `value`s per key, in arrival-time windows that start every `slide`."""

    keys: tuple[str, ...]
    value: str
    size: dt.timedelta
    slide: dt.timedelta

    def __post_init__(self) -> None:
        if self.size % self.slide:
            raise ValueError(
                f"a window of {self.size} cannot be cut into slides of {self.slide}"
            )

    def states(self, stream: DataFrame, retention: dt.timedelta) -> DataFrame:
        """Aggregate `stream` in update mode. A block's state is evicted `retention` after its last window ends.

        Each row counts toward both its own value and the null `member`, which holds the totals.
        """
        last_window = floor_div_sql("unix_micros(arrived_at)", to_micros(self.slide))
        block_bounds = (
            floor_div_sql(window, self._overlap)
            for window in (f"_last - {self._overlap - 1}", "_last")
        )
        exploded_df = (
            with_batch_time(stream)
            .selectExpr(
                "*",
                f"{last_window} AS _last",
                f"explode(array_distinct(array(NULL, {self.value}))) AS member",
            )
            .selectExpr("*", f"explode(sequence({', '.join(block_bounds)})) AS _block")
            .withColumn(
                "block_start",
                F.timestamp_micros(F.col("_block") * to_micros(self.size)),
            )
            .withWatermark("block_start", format_interval(retention + 2 * self.size))
        )
        window_conditions = [
            f"_last - _block * {self._overlap} - {offset} BETWEEN 0 AND {self._overlap - 1}"
            for offset in range(self._overlap)
        ]
        return exploded_df.groupBy(*self.keys, "block_start", "member").agg(
            F.array(*(F.expr(f"count_if({cond})") for cond in window_conditions)).alias(
                "rows"
            ),
            F.array(
                *(
                    F.expr(f"min(IF({cond}, _batch_time, NULL))")
                    for cond in window_conditions
                )
            ).alias("since"),
            F.max("_batch_time").alias("batch_time"),
        )

    def windows(self, states_df: DataFrame) -> DataFrame:
        """Return the total `rows` and the count of `new_values` for each window affected by one batch of states."""
        start_sql = f"unix_micros(block_start) + place * {to_micros(self.slide)}L"
        return (
            states_df.selectExpr("*", "posexplode(rows) AS (place, window_rows)")
            .groupBy(
                *self.keys,
                F.expr(f"timestamp_micros({start_sql}) AS window_start"),
                F.expr(
                    f"timestamp_micros({start_sql} + {to_micros(self.size)}) AS window_end"
                ),
            )
            .agg(
                F.expr("max(IF(member IS NULL, window_rows, NULL)) AS rows"),
                F.expr(
                    "count_if(since[place] = batch_time AND member IS NOT NULL) AS new_values"
                ),
            )
            .filter("rows > 0")
        )

    @property
    def _overlap(self) -> int:
        return self.size // self.slide
