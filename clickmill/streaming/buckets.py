"""State and timers for high-cardinality keys, stored and updated per hash bucket.

Spark adds milliseconds of overhead for each group it passes to Python, however small, so rows are grouped by bucket.
A bucket's state is an array with one record per key, and its timeout is the earliest timer among those keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickmill.streaming.run import Clock, Run

# Each micro-batch calls Python once or twice per affected bucket and rewrites that bucket's state.
STATE_BUCKETS = 1024

StateUpdateFn = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def apply_bucketed_state(
    run: Run,
    df: DataFrame,
    update_fn: StateUpdateFn,
    clock: Clock = Clock.ARRIVAL,
    buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Apply `update_fn` to each bucket and stream the records it emits.

    `update_fn(old_state, input_records, now_ms)` returns the records to keep in state and the records to emit.
    Besides `event_time`, `df` must have a `key` and other integer columns, all non-null. Each record has these plus
    `wake`, a timer that `update_fn` sets later than `now_ms` to process the record again even without new input.
    Both `wake` and `now_ms` are epoch milliseconds, based on either the watermark or processing time.
    """
    if buckets < 1:
        raise ValueError("the state needs at least one bucket")
    run.pin(df.sparkSession, "buckets", buckets)
    columns = [name for name in df.columns if name != "event_time"]
    record_dtype = np.dtype([(name, "<i8") for name in (*columns, "wake")])
    use_wall_clock = clock is Clock.WALL

    def to_records(pdf: pd.DataFrame) -> np.ndarray:
        records = np.zeros(len(pdf), record_dtype)
        for name in columns:
            records[name] = pdf[name].to_numpy()
        return records

    def update_bucket(
        bucket: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old_state = np.frombuffer(state.get[0] if state.exists else b"", record_dtype)
        now_ms = (
            state.getCurrentProcessingTimeMs()
            if use_wall_clock
            else state.getCurrentWatermarkMs()
        )
        new_state, output = update_fn(
            old_state, np.concatenate([to_records(pdf) for pdf in pdf_iter]), now_ms
        )
        if len(new_state):
            state.update((new_state.tobytes(),))
            next_timer_ms = int(new_state["wake"].min())
            if use_wall_clock:
                state.setTimeoutDuration(next_timer_ms - now_ms)
            else:
                # Spark fires a timeout only once the watermark is strictly past it.
                state.setTimeoutTimestamp(max(next_timer_ms - 1, 1))
        else:
            state.remove()
        if len(output):
            yield pd.DataFrame(output)

    timeout_conf = (
        GroupStateTimeout.ProcessingTimeTimeout
        if use_wall_clock
        else GroupStateTimeout.EventTimeTimeout
    )
    grouped = df.withColumn(
        "bucket", F.pmod(F.xxhash64("key"), F.lit(buckets))
    ).groupBy("bucket")
    output_schema = ", ".join(f"{name} BIGINT" for name in record_dtype.names)
    return grouped.applyInPandasWithState(
        update_bucket, output_schema, "records BINARY", "append", timeout_conf
    )
