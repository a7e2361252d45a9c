"""Deduplication by key: keep the first row, the last row, or rows separated by a minimum time gap."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.sql_text import quoted
from clickmill.functions.times import to_micros
from clickmill.operators.lookup import lookup_join
from clickmill.workspace import Workspace

# Up to this rank, Spark applies the per-key limit in each task before the shuffle (window group limit).
_ROWS_PER_PASS = 1000


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`; nulls sort first.

    Uses an aggregation instead of a ranking window, so every task reduces a hot key to one row before
    the shuffle. It also works on streaming DataFrames in update mode.
    """
    return _deduplicate(F.min_by, rows, keys, order_by)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`; nulls sort first."""
    return _deduplicate(F.max_by, rows, keys, order_by)


def keep_spaced(
    rows: DataFrame,
    key: str,
    time: str,
    row_id: str,
    gap: dt.timedelta,
    workspace: Workspace,
    rows_per_pass: int = _ROWS_PER_PASS,
    *,
    by_key: bool = False,
) -> DataFrame:
    """Drop rows that occur less than `gap` after the last retained row with the same key.

    Returns the `key`, `time` and `row_id` columns. Dropped rows don't extend the gap, so each retained row depends
    on the previous one. Each pass scans the earliest `rows_per_pass` rows of every key in order. Keys with more
    rows resume in the next pass, from the end of their last gap.

    With `by_key`, returns one materialized row per key instead, whose `kept` array holds the other two columns.
    """
    rows = rows.select(key, time, row_id)
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(time, row_id))
    gap_end_sql = f"unix_micros(element_at(kept, -1).{time}) + {to_micros(gap)}"
    dedup_sql = f"""aggregate(earliest, slice(earliest, 1, 1),
        (kept, next) -> IF(unix_micros(next.{time}) >= {gap_end_sql}, array_append(kept, next), kept))"""
    pass_results: list[DataFrame] = []
    while True:
        pass_result, counts = workspace.save_counted(
            rows.withColumn("place", row_number)
            .filter(F.col("place") <= rows_per_pass)
            .groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(time, row_id))).alias("earliest"))
            .selectExpr(key, f"{dedup_sql} AS kept", "size(earliest) AS seen"),
            unfinished=f"seen = {rows_per_pass}",
        )
        pass_results.append(pass_result.select(key, "kept"))
        if not counts["unfinished"]:
            break
        pending_keys = pass_result.filter(F.col("seen") == rows_per_pass).selectExpr(
            key, f"{gap_end_sql} AS _reopens"
        )
        rows = workspace.save(
            lookup_join(
                rows,
                pending_keys,
                [key],
                "left_semi",
                f"unix_micros({time}) >= _reopens",
            )
        )
    deduped = reduce(DataFrame.unionByName, pass_results)
    if not by_key:
        return deduped.selectExpr(key, "inline(kept)")
    if len(pass_results) == 1:
        return deduped
    return workspace.save(
        deduped.groupBy(key).agg(F.flatten(F.collect_list("kept")).alias("kept"))
    )


def _deduplicate(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    value_columns = [quoted(name) for name in rows.columns if name not in keys]
    deduped = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_row")
    )
    return deduped.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in rows.columns
        )
    )
