"""Pre-aggregate rows by key within each task, so a hot key sends only a few rows to the stateful operator."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.functions.times import to_micros


def aggregate_time_segments(
    messages: DataFrame, key: Column | str, gap: dt.timedelta, **first_cols: Column
) -> DataFrame:
    """Aggregate messages into arrival-time segments too short to contain a session `gap`, without a shuffle.

    Each segment has a `key`, a count of `rows`, the `first` and `last` arrival in epoch microseconds (the latter
    also as `event_time`), and the first non-null value of each of `first_cols`. Segments may overlap.
    """
    gap_us = to_micros(gap)
    first_col_names = list(first_cols)
    columns = {
        "key": F.col(key) if isinstance(key, str) else key,
        "first": F.unix_micros("arrived_at"),
        **first_cols,
    }
    input_df = messages.select(
        *(column.alias(name) for name, column in columns.items()), "msg_id"
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = batch.sort_by(
                [(name, "ascending") for name in ("key", "first", "msg_id")]
            )
            times = ordered["first"].to_numpy()
            keys = pc.dictionary_encode(ordered["key"], "encode").indices.to_numpy()
            starts = np.flatnonzero(
                np.diff(keys, prepend=-1) | np.diff(times // gap_us, prepend=0)
            )
            ends = np.append(starts[1:], len(times))[: len(starts)]
            segments = ordered.select(["key", "first"]).take(starts)
            for name in first_col_names:
                non_null_idx = np.append(
                    pc.indices_nonzero(ordered[name].is_valid()).cast(pa.int64()),
                    len(times),
                )
                first_idx = non_null_idx[np.searchsorted(non_null_idx, starts)]
                segments = segments.append_column(
                    name,
                    ordered[name].take(pa.array(first_idx, mask=first_idx >= ends)),
                )
            yield segments.append_column("last", times[ends - 1]).append_column(
                "rows", ends - starts
            )

    schema = StructType(
        [
            *input_df.drop("msg_id").schema.toNullable(),
            *StructType.fromDDL("last long, rows long"),
        ]
    )
    return input_df.mapInArrow(aggregate_batches, schema).withColumn(
        "event_time", F.timestamp_micros("last")
    )


def sort_into_sessions(
    state_rows: np.ndarray, new_rows: np.ndarray, gap_us: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort segment records by key and time, placing each key's state row before its new rows.

    Also return the indices where sessions start: at each new key, and after each gap of at least `gap_us` microseconds.
    """
    rows = np.concatenate([state_rows, new_rows[np.argsort(new_rows["first"])]])
    rows = rows[np.argsort(rows["key"], kind="stable")]
    latest_end = (
        pd.Series(rows["last"]).groupby(rows["key"], sort=False).cummax().to_numpy()
    )
    is_start = np.ones(len(rows), bool)
    is_start[1:] = (rows["key"][1:] != rows["key"][:-1]) | (
        rows["first"][1:] - latest_end[:-1] >= gap_us
    )
    return rows, np.flatnonzero(is_start)


def last_index_per_key(sessions: np.ndarray) -> np.ndarray:
    """For each session, return the index of the last session with the same key. `sessions` must be sorted by key."""
    return np.searchsorted(sessions["key"], sessions["key"], side="right") - 1
