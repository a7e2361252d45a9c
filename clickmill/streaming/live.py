"""Streaming metrics and deduplication backed by Spark's state store.

Both are streaming aggregations, so each task pre-aggregates by key before the shuffle and each key's state
is accessed once per batch. `dropDuplicates` would send every duplicate of a hot key to a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import DAY, format_interval, to_micros, add_duration
from clickmill.operators.aggregates import Metrics
from clickmill.sinks.keyed import KeyedTable
from clickmill.streaming.run import Run

_DAY_START = "_day_start"
IS_NEW = "min(_batch_time) = max(_batch_time) AS is_new"


def start_metrics_upsert(
    metrics: Metrics, stream: DataFrame, table: KeyedTable, run: Run
) -> StreamingQuery:
    """Start upserting the `metrics` of `stream` into `table`, writing one row per affected key in each batch."""
    return run.each_batch(
        aggregate_metric_states(metrics, stream),
        lambda df, batch_id: upsert_metrics(metrics, df, batch_id, table),
        "update",
    )


def with_day_watermark(stream: DataFrame, retention: dt.timedelta | None) -> DataFrame:
    """Add a watermark that evicts a `day`'s state at least `retention` after the day ends, or never if it is None.

    Rows for expired days are dropped, as are rows dated after tomorrow, which would push the watermark past valid days.
    Query progress reports both counts, as `too_old` and `too_new` in the observed metric `beyond_retention`.
    """
    if retention is None:
        return stream
    day_start = F.timestamp_micros(F.unix_date("day").cast("bigint") * to_micros(DAY))
    too_old = add_duration(day_start, retention + DAY) <= F.col("arrived_at")
    too_new = day_start > add_duration("arrived_at", DAY)
    counts = F.count_if(too_old).alias("too_old"), F.count_if(too_new).alias("too_new")
    observed_df = stream.observe("beyond_retention", *counts)
    valid_df = observed_df.withColumn(_DAY_START, day_start).filter(~too_new & ~too_old)
    return valid_df.withWatermark(_DAY_START, format_interval(retention + 2 * DAY))


def aggregate_metric_states(metrics: Metrics, stream: DataFrame) -> DataFrame:
    """Aggregate into one small state row for each key's totals and one per distinct value, avoiding unbounded sets."""
    keys = [*metrics.keys, _DAY_START] if _DAY_START in stream.columns else metrics.keys
    if not metrics.distinct:
        return stream.groupBy(*keys).agg(*metrics.total_columns())
    members_df = with_batch_time(metrics.members(stream))
    return members_df.groupBy(*keys, "measure", "member").agg(
        *metrics.total_columns(), F.expr(IS_NEW)
    )


def upsert_metrics(
    metrics: Metrics, states_df: DataFrame, batch_id: int, table: KeyedTable
) -> None:
    """Upsert one batch of `aggregate_metric_states` output, replacing totals and incrementing distinct counts."""
    if metrics.distinct:
        states_df = states_df.groupBy(*metrics.keys).agg(
            *(
                F.expr(f"max(IF(measure = 0, {name}, NULL)) AS {name}")
                for name in metrics.totals
            ),
            *(
                F.expr(f"count_if(measure = {n} AND is_new) AS {name}")
                for n, name in enumerate(metrics.distinct, 1)
            ),
        )
    table.add(states_df, batch_id, list(metrics.distinct))


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str]
) -> DataFrame:
    """Emit one row per key: the first by `order_by` in the batch where the key first appears. Requires update mode.

    Emitted rows are never updated. If a key column has a watermark, state is evicted as the watermark advances.
    """
    first_row = F.min_by(F.struct(*stream.columns), F.struct(*order_by)).alias("row")
    return (
        with_batch_time(stream)
        .groupBy(*keys)
        .agg(first_row, F.expr(IS_NEW))
        .filter("is_new")
        .select("row.*")
    )


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add `_batch_time` so aggregations can distinguish this batch from earlier ones. It is stable across retries."""
    return stream.withColumn("_batch_time", F.current_timestamp())
