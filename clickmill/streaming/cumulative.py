"""Day-to-date metrics over cumulative windows that start at UTC midnight and grow by a fixed step."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.times import (
    DAY,
    arrival_day,
    floor_time,
    to_micros,
    add_duration,
)
from clickmill.operators.aggregates import Metrics
from clickmill.sinks.keyed import DELETED, KeyedTable


@dataclass(frozen=True)
class DailyCumulativeMetrics:
    """Cumulative metrics per key from midnight to each `step` of arrival time, stored under `path`.

    The totals in `figures` must be counts or integer sums. Rows are not replicated across windows: each row
    counts toward its own step, each distinct value toward the first step it appears in, and windows are running
    sums over the steps. With `changes_only`, windows that are unchanged from the previous one are omitted.
    """

    figures: Metrics
    key_schema: str
    step: dt.timedelta
    path: str
    changes_only: bool = False

    def __post_init__(self) -> None:
        if DAY % self.step:
            raise ValueError(f"a day cannot be cut into steps of {self.step}")

    @property
    def windows(self) -> KeyedTable:
        """The table of metrics per day, key and `window_end`, with the last step's delta in `new_<name>`."""
        metrics_ddl = ", ".join(
            f"{name} BIGINT, new_{name} BIGINT" for name in self._names
        )
        schema = f"day DATE, {self.key_schema}, window_end TIMESTAMP, {metrics_ddl}"
        return KeyedTable(schema, (*self._curve, "window_end")).at(
            f"{self.path}/windows"
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the windows affected by one micro-batch. Rows may arrive out of order."""
        window_end = add_duration(floor_time("arrived_at", self.step), self.step)
        df = df.select("*", arrival_day(), window_end.alias("window_end"))
        deltas = [f"new_{name}" for name in self._names]
        has_delta = " OR ".join(f"{col} <> 0" for col in deltas)
        stored_df = self.windows.read(
            df.sparkSession, before=batch_id, keys=df.select(*self._curve)
        )
        steps_df = (
            self._gains(df, batch_id)
            .filter(has_delta)
            .withColumn("touched", F.lit(True))
            .unionByName(
                stored_df.drop(*self._names).filter(has_delta), allowMissingColumns=True
            )
            .groupBy(*self._curve, "window_end")
            .agg(
                *(F.expr(f"coalesce(sum({col}), 0) AS {col}") for col in deltas),
                F.max("touched").alias("touched"),
            )
        )
        window_spec = Window.partitionBy(*self._curve).orderBy("window_end")
        changed_df = steps_df.withColumns(
            {name: F.sum(f"new_{name}").over(window_spec) for name in self._names}
            | {
                "touched": F.max("touched").over(window_spec),
                "next_end": F.lead("window_end").over(window_spec),
            }
        ).filter("touched")
        if self.changes_only:
            self.windows.write(
                changed_df.withColumn(DELETED, ~F.expr(has_delta)), batch_id
            )
        else:
            self.windows.write(self._carried_forward(changed_df, deltas), batch_id)

    @property
    def _curve(self) -> tuple[str, ...]:
        return ("day", *self.figures.keys)

    @property
    def _names(self) -> list[str]:
        return [*self.figures.totals, *self.figures.distinct]

    def _gains(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's deltas per step. A value seen in an earlier step is retracted from its previous one."""
        schema = f"day DATE, {self.key_schema}, measure INT, member BIGINT, window_end TIMESTAMP, earliness BIGINT"
        first_seen = KeyedTable(
            schema, (*self._curve, "measure", "member"), ("earliness",)
        ).at(f"{self.path}/first_seen")
        members_df = self.figures.members(df).filter("measure > 0")
        earliest_df = members_df.groupBy(*first_seen.key).agg(
            F.min("window_end").alias("window_end")
        )
        first_seen.write(
            earliest_df.withColumn("earliness", -F.unix_micros("window_end")), batch_id
        )
        measures = enumerate(self.figures.distinct, 1)
        distinct_aggs = (
            F.expr(f"sum(IF(measure = {n}, sign, 0)) AS new_{name}")
            for n, name in measures
        )
        delta_df = (
            first_seen.changes(df.sparkSession, batch_id)
            .groupBy(*self._curve, "window_end")
            .agg(*distinct_aggs)
        )
        if not self.figures.totals:
            return delta_df
        total_aggs = (
            F.expr(f"{agg_sql} AS new_{name}")
            for name, agg_sql in self.figures.totals.items()
        )
        return delta_df.unionByName(
            df.groupBy(*self._curve, "window_end").agg(*total_aggs),
            allowMissingColumns=True,
        )

    def _carried_forward(self, steps_df: DataFrame, deltas: list[str]) -> DataFrame:
        """Forward-fill each step's metrics up to the next step, or to the end of the day."""
        step_us = to_micros(self.step)
        last_end_sql = f"coalesce(unix_micros(next_end) - {step_us}, (unix_date(day) + 1L) * {to_micros(DAY)})"
        ends_sql = f"posexplode(sequence(unix_micros(window_end), {last_end_sql}, {step_us})) AS (later, end_us)"
        return steps_df.selectExpr("*", ends_sql).withColumns(
            {col: F.expr(f"IF(later = 0, {col}, 0)") for col in deltas}
            | {"window_end": F.timestamp_micros("end_us")}
        )
